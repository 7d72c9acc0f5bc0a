"""Loading the survey tables from a folder of Parquet files.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: ``survey_lines``, ``upload_files``, ``survey_answers``,
``encoded_parts``, ``codebook`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANSWER_KEY = ("response_id", "version")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_answers(answers: DataFrame) -> DataFrame:
    """One row per (response_id, version); repeated deliveries are identical copies."""
    return answers.dropDuplicates(list(ANSWER_KEY))


def with_row_filter(df: DataFrame, condition) -> DataFrame:
    return df.where(condition) if condition is not None else df


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per key, the whole row with the greatest ``order`` value (one aggregation, map-side combined)."""
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select(*[F.col("_row").getField(c).alias(c) for c in cols])
    )
