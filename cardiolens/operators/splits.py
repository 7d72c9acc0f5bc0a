"""Repeatable shuffles and train/test splits.

Both splits hash the row id (``functions.hashing.tag_hash``), so a row's side
depends on nothing but its id: not on partitioning, file layout or re-runs.

The exact split needs ranks in hash order. A global sort or an unpartitioned
window would put every row in one task, so ranks come from hash-prefix
buckets instead: the hash is uniform, so 2^bits buckets hold about equal
numbers of rows; a tiny table of per-bucket counts (bounded by the bucket
count, so safe to broadcast) gives each bucket its offset, and rows are ranked
only within their bucket. ``split_exact`` goes further and ranks only the one
bucket that straddles the cut; every other row's side follows from its
bucket's offset alone, with no shuffle of the rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions.hashing import tag_hash

HASH_BITS = 32
DEFAULT_BUCKET_BITS = 12


def _bucketed(df: DataFrame, id_col: str, tag: str, bits: int) -> DataFrame:
    h = tag_hash(tag, F.col(id_col))
    return df.withColumn("h", h).withColumn("_bucket", F.shiftright(F.col("h"), HASH_BITS - bits).cast("int"))


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Per non-empty bucket: rows in it, rows in all earlier buckets, and the table total."""
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_count"))
    ordered = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # At most 2^bits rows: the single-partition window and the broadcast are bounded.
    return counts.select(
        "_bucket",
        "_count",
        F.coalesce(F.sum("_count").over(ordered), F.lit(0)).alias("_offset"),
        F.sum("_count").over(everything).alias("_total"),
    )


def shuffle_rows(df: DataFrame, id_col: str = "id", tag: str = "split", bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Adds h = tag_hash(tag, id) and position = 1-based rank in (h, id) order."""
    b = _bucketed(df, id_col, tag, bits)
    offsets = _bucket_offsets(b)
    within = Window.partitionBy("_bucket").orderBy("h", id_col)
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn("position", F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_count", "_offset", "_total")
    )


def split_exact(
    df: DataFrame,
    id_col: str = "id",
    test_fraction: float = 0.7,
    tag: str = "split",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Adds split: the first floor(n * test_fraction + 0.5) rows in (h, id) order are 'test'.

    The cut is computed in doubles (n = 15 gives 11 test rows at 0.7).
    """
    b = _bucketed(df, id_col, tag, bits)
    offsets = _bucket_offsets(b).withColumn(
        "_cut", F.floor(F.col("_total").cast("double") * F.lit(float(test_fraction)) + F.lit(0.5))
    )
    tagged = b.join(F.broadcast(offsets), "_bucket")
    straddles = (F.col("_offset") < F.col("_cut")) & (F.col("_offset") + F.col("_count") > F.col("_cut"))
    whole = tagged.where(~straddles).withColumn(
        "split", F.when(F.col("_offset") + F.col("_count") <= F.col("_cut"), F.lit("test")).otherwise(F.lit("train"))
    )
    within = Window.partitionBy("_bucket").orderBy("h", id_col)
    cut = (
        tagged.where(straddles)
        .withColumn("_pos", F.col("_offset") + F.row_number().over(within))
        .withColumn("split", F.when(F.col("_pos") <= F.col("_cut"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_pos")
    )
    return whole.unionByName(cut).drop("_bucket", "_count", "_offset", "_total", "_cut", "h")


def split_exact_within(df: DataFrame, group_col: str, id_col: str = "id", test_fraction: float = 0.7, tag: str = "split") -> DataFrame:
    """As split_exact, for each group by itself: adds split.

    Rows are ranked within 1024 hash ranges of a group, so a large group isn't sorted in one task.
    """
    b = df.withColumn("_h", tag_hash(tag, F.col(id_col))).withColumn("_range", F.shiftright("_h", 22))
    whole = Window.partitionBy(group_col)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = b.groupBy(group_col, "_range").agg(F.count("*").alias("_count")).select(
        group_col, "_range",
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"),
        F.floor(F.sum("_count").over(whole).cast("double") * F.lit(float(test_fraction)) + F.lit(0.5)).alias("_cut"),
    )
    within = Window.partitionBy(group_col, "_range").orderBy("_h", id_col)
    ranked = b.withColumn("_place", F.row_number().over(within)).join(ranges, [group_col, "_range"])
    is_test = F.col("_offset") + F.col("_place") <= F.col("_cut")
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).select(*df.columns, "split")


def split_random(df: DataFrame, id_col: str = "id", train_percent: int = 80, tag: str = "lr") -> DataFrame:
    """Adds split = 'train' when tag_hash(tag, id) mod 100 < train_percent, else 'test'."""
    h = tag_hash(tag, F.col(id_col))
    return df.withColumn(
        "split", F.when(F.pmod(h, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )
