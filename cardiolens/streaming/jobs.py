"""Streaming jobs over a landing folder of survey line files.

Each job reads the folder as a stream (oldest files first), keeps its
progress and state under ``root/_checkpoint`` and its outputs under ``root``,
and returns the result table once everything available has been processed.
Running a job again with the same ``root`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolens.operators.ingest import accepted_rows, rejected_lines
from cardiolens.schema import ENCODED_SCHEMA
from cardiolens.sources.codebook import Codebook
from cardiolens.streaming import profiles
from cardiolens.streaming.lines import batch_sink, classified_stream, read_line_stream, read_sink, run_to_completion
from pyspark.sql import types as T

ENCODED_ROW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("batch_id", T.LongType()), *ENCODED_SCHEMA.fields]
)


def _classified(spark, landing, manifest, codebook, files_per_trigger):
    cb = codebook if isinstance(codebook, Codebook) else Codebook.from_table(codebook)
    return classified_stream(read_line_stream(spark, landing, files_per_trigger), manifest, cb)


def stream_encode_lines(
    spark: SparkSession, landing: str, manifest: DataFrame, codebook, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Encode landed lines as they arrive; accepted rows to ``encoded``, rejects to ``rejected``."""
    sink = batch_sink(root, {"encoded": accepted_rows, "rejected": rejected_lines})
    run_to_completion(_classified(spark, landing, manifest, codebook, files_per_trigger), sink, f"{root}/_checkpoint")
    return read_sink(spark, root, "encoded", ENCODED_ROW_SCHEMA)


def stream_line_profiles(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    codebook,
    root: str,
    outputs=("rejects", "daily", "sliding"),
    files_per_trigger: int = 1,
) -> None:
    """Maintain the chosen streaming profiles (see ``streaming.profiles``) under ``root``."""
    lines = _classified(spark, landing, manifest, codebook, files_per_trigger).select(*profiles.used_columns(outputs))
    run_to_completion(lines, profiles.profile_sink(spark, root, outputs), f"{root}/_checkpoint")


def stream_rejects_by_hour(spark, landing, manifest, codebook, root, files_per_trigger=1) -> DataFrame:
    stream_line_profiles(spark, landing, manifest, codebook, root, ("rejects",), files_per_trigger)
    return profiles.rejects_by_hour(spark, root)


def stream_daily_class_balance(spark, landing, manifest, codebook, root, files_per_trigger=1) -> DataFrame:
    stream_line_profiles(spark, landing, manifest, codebook, root, ("daily",), files_per_trigger)
    return profiles.daily_class_balance(spark, root)


def stream_sliding_site_counts(spark, landing, manifest, codebook, root, files_per_trigger=1) -> DataFrame:
    stream_line_profiles(spark, landing, manifest, codebook, root, ("sliding",), files_per_trigger)
    return profiles.sliding_site_counts(spark, root)


def stream_collection_sessions(spark, landing, manifest, codebook, root, files_per_trigger=1) -> DataFrame:
    stream_line_profiles(spark, landing, manifest, codebook, root, ("sessions",), files_per_trigger)
    return profiles.collection_sessions(spark, root)
