"""Landing and manifest monitoring: reconciliation, upload lag, distinct line texts.

Each report aggregates the landing table per file or per site first (map-side
combined), so only per-file summaries ever meet the manifest in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.timeutil import hours_between
from cardiolens.operators.ranks import lower_median
from cardiolens.session import checkpointed


def manifest_reconciliation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch in the manifest or the landing table: declared vs landed data lines and a status."""
    per_file = (
        lines.groupBy("batch_id")
        .agg(
            F.count_distinct("line_no").alias("_lines"),
            F.bool_or(F.col("line_no") == 1).alias("_first"),
            F.count_distinct("received_at").alias("deliveries"),
            F.min("site_id").alias("_line_site"),
        )
    )
    m = manifest.select(
        "batch_id", F.col("site_id").alias("_file_site"), "header", "declared_rows", F.lit(True).alias("_listed")
    )
    both = m.join(per_file, "batch_id", "full_outer")
    has_lines = F.col("_lines").isNotNull()
    header_landed = F.coalesce(F.col("header") & F.col("_first"), F.lit(False)).cast("int")
    landed = F.when(has_lines, F.col("_lines") - header_landed).otherwise(F.lit(0))
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(~has_lines, F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("unchecked"))
        .when(F.col("landed_lines") < F.col("declared_rows"), F.lit("short"))
        .when(F.col("landed_lines") > F.col("declared_rows"), F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    return (
        both.withColumn("landed_lines", landed.cast("bigint"))
        .select(
            "batch_id",
            F.coalesce(F.col("_file_site"), F.col("_line_site")).alias("site_id"),
            F.col("declared_rows").cast("bigint").alias("declared_rows"),
            "landed_lines",
            F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
            status.alias("status"),
        )
    )


def upload_lag_by_site(lines: DataFrame, manifest: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per site: files, lower-median and max lag (upload minus last collection, hours), late files."""
    last_collected = (
        lines.where(F.col("collected_at").isNotNull())
        .groupBy("batch_id")
        .agg(F.max("collected_at").alias("_last"))
    )
    # One row per file, read by several aggregations below: materialised once.
    lags = checkpointed(
        manifest.join(last_collected, "batch_id").select(
            "site_id", hours_between(F.col("uploaded_at"), F.col("_last")).alias("lag")
        )
    )
    stats = lags.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") > late_hours).alias("late_files"),
    )
    # The exact lower median without gathering a site's files into one task.
    median = lower_median(lags, "site_id", "lag").select("site_id", F.col("kth").alias("median_lag_hours"))
    return stats.join(median, "site_id").select(
        "site_id", "files", "median_lag_hours", "max_lag_hours", "late_files"
    )


def approx_distinct_lines(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per site: exact line count and HyperLogLog++ estimate of distinct line texts."""
    return lines.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("line", rsd).alias("distinct_lines"),
    )
