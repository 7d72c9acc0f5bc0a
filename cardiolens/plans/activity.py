"""Distinct respondents per site over any range of days, from small stored summaries.

Each delivery of answers leaves one mergeable sketch per site and day (at most
16 KB, whatever the number of respondents). A range of days is answered by
merging its sketches; the answers aren't read again. The standard error is 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.functions.timeutil import utc_date

#: Base-2 logarithm of a sketch's registers.
SKETCH_SIZE = 14


class RespondentSketches:
    """Sketches under ``root``, in one folder per delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, answers: DataFrame, delivery: str) -> None:
        """Add answers (response_id, site_id, submitted_at); a delivery added again replaces itself, others stay untouched."""
        daily = answers.groupBy("site_id", utc_date(F.col("submitted_at")).alias("day"))
        sketches = daily.agg(F.hll_sketch_agg("response_id", SKETCH_SIZE).alias("sketch"))
        sketches.write.mode("overwrite").parquet(f"{self.root}/delivery={delivery}")

    def daily(self) -> DataFrame:
        """(site_id, day, sketch), the deliveries merged."""
        parts = self.spark.read.schema("site_id long, day date, sketch binary").parquet(self.root)
        return parts.groupBy("site_id", "day").agg(F.hll_union_agg("sketch").alias("sketch"))

    def between(self, first: str, last: str) -> DataFrame:
        """(site_id, respondents) over the days from first to last, both included."""
        days = self.daily().where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        return days.groupBy("site_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("respondents"))

    def trailing(self, days: int = 28) -> DataFrame:
        """site_id, day, respondents, and respondents_<days>d over the days up to this one."""
        # A site's partition holds one sketch a day, however many respondents it has.
        recent = Window.partitionBy("site_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
        merged = self.daily().withColumn("recent", F.hll_union_agg("sketch").over(recent))
        return merged.select("site_id", "day", F.hll_sketch_estimate("sketch").alias("respondents"), F.hll_sketch_estimate("recent").alias(f"respondents_{days}d"))
