"""Exact order statistics per group without gathering a group into one task.

``kth_smallest`` finds, for every group, the value of rank k (1-based, in
ascending order) exactly. A mergeable quantile sketch per group cuts the value
range into about ``buckets`` slices; bucket counts give each slice its rank
offset, so only the rows of the one slice that holds rank k are sorted (about
n / buckets rows of the group), and a slice whose values are all equal needs
no sort at all. The sketches and bucket counts are bounded by groups x
buckets rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(
    df: DataFrame, group: str, value: str, k: Column, buckets: int = 64, accuracy: int = 10_000
) -> DataFrame:
    """(group, n, kth): per group the value of rank k, where k is an expression of the group size ``n``.

    Null values are ignored; a group whose k falls outside 1..n gets a null kth.
    """
    rows = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    qs = [i / buckets for i in range(1, buckets)]
    sketch = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", qs, accuracy).alias("_bounds")
    )
    targets = sketch.select("_g", "n", "_bounds", k.alias("_k"))
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_v")))
    # One sketch row per group; adaptive execution broadcasts them while they are few.
    placed = rows.join(targets, "_g").withColumn("_b", bucket)
    per_bucket = placed.groupBy("_g", "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        per_bucket.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .join(targets.select("_g", "_k"), "_g")
        .where((F.col("_off") < F.col("_k")) & (F.col("_k") <= F.col("_off") + F.col("_c")))
        .select("_g", "_b", "_off", "_lo", "_hi")
    )
    flat = located.where(F.col("_lo") == F.col("_hi")).select("_g", F.col("_lo").alias("kth"))
    mixed = located.where(F.col("_lo") != F.col("_hi"))
    within = Window.partitionBy("_g").orderBy("_v")
    sorted_slice = (
        placed.join(mixed, ["_g", "_b"])
        .withColumn("_r", F.col("_off") + F.row_number().over(within))
        .where(F.col("_r") == F.col("_k"))
        .select("_g", F.col("_v").alias("kth"))
    )
    found = flat.unionByName(sorted_slice)
    return targets.join(found, "_g", "left").select(F.col("_g").alias(group), "n", "kth")


def lower_median(df: DataFrame, group: str, value: str, buckets: int = 64) -> DataFrame:
    """(group, n, kth): the lower median, the value of rank ceil(n / 2)."""
    return kth_smallest(df, group, value, F.ceil(F.col("n") / F.lit(2)), buckets)
