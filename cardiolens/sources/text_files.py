"""Reading raw text files into the tables the jobs take.

Sites upload plain comma-separated files, and the classifiers exchange plain
text part files of 18 numbers per line. These readers turn such files into
the landed-lines table (``survey_lines`` shape) and the interchange table
(``encoded_parts`` shape), so every job runs on files as well as on tables.

Each file is read whole (``wholetext``) and split into numbered lines inside
its task: line numbers need the file's own order, which a split file would
lose. An upload file is therefore one task's unit of work; many files spread
over the cluster. A file's modification time stands in for its arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upload paths look like uploads/site-<site>/<day>/batch-<batch_id>.csv.
_BATCH_IN_PATH = r"batch-([0-9]+)[^/]*$"
_SITE_IN_PATH = r"site-([0-9]+)/"


def _numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, modified, line_no, line) for every line of every file; a final newline ends the last line."""
    # The keyword matters: text() resets a wholetext option set earlier on the reader.
    files = spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (
        files.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1)).alias("_lines"),
        )
        .select("path", "modified", F.posexplode("_lines").alias("_pos", "line"))
        .withColumn("line_no", (F.col("_pos") + 1).cast("long"))
        .drop("_pos")
    )


def land_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Upload files as landed lines: line_id, batch_id, site_id, line_no, collected_at, received_at, line.

    batch_id and site_id come from the upload path when it names them (a hash
    of the path otherwise, and null for the site); collected_at is unknown
    (null); received_at is the file's modification time. Lines are unchanged,
    a trailing carriage return included.
    """
    lines = _numbered_lines(spark, paths)
    batch = F.regexp_extract("path", _BATCH_IN_PATH, 1)
    site = F.regexp_extract("path", _SITE_IN_PATH, 1)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.when(batch != "", batch.cast("long")).otherwise(F.abs(F.xxhash64("path"))).alias("batch_id"),
        F.when(site != "", site.cast("long")).alias("site_id"),
        "line_no",
        F.lit(None).cast("timestamp_ntz").alias("collected_at"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"),
        "line",
    )


def read_interchange_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Numeric interchange part files as point_id, part_name, line_no, line.

    point_id is unique across the files read together; part_name is the
    file's name without its folder or extension (``part-00000``).
    """
    lines = _numbered_lines(spark, paths)
    name = F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1)
    return lines.select(
        F.monotonically_increasing_id().alias("point_id"), name.alias("part_name"), "line_no", "line"
    )
