"""Approximate k-nearest-neighbour classification for tables too large for exact search.

Random-projection hashing (locality-sensitive hashing for Euclidean
distance): each of ``tables`` hash tables projects a feature vector on
``projections`` random Gaussian directions and cuts each projection into
buckets of equal width. Points sharing a bucket key in any table are
candidates; the exact distance ranks them, and the k nearest candidates vote.

Scale: projections and keys are JVM-side array expressions. Work is grouped
by (table, bucket); a bucket holding more than ``max_group`` training rows
(say, many identical answer sets) is split into sub-blocks and its queries
are copied to each, so no group grows with the data. The bucket width
shrinks as the training set grows so that a bucket holds about
``target_bucket`` training rows. A query whose buckets hold fewer than k
candidates (an outlier in a sparse region) is searched again in wider buckets,
so every query gets its k neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.neighbours import FOUND, _ranked, knn_classify, majority_vote, search_group
from cardiolens.session import checkpointed


#: A query with too few candidates is searched again in buckets this many times as large.
WIDEN = 8


def _projection(features: str, direction: list[float]):
    weights = F.array(*[F.lit(float(w)) for w in direction])
    return F.aggregate(F.zip_with(F.col(features), weights, lambda x, w: x * w), F.lit(0.0), lambda a, v: a + v)


def approx_knn_classify(
    test: DataFrame,
    train: DataFrame,
    k: int = 21,
    tables: int = 8,
    projections: int = 2,
    target_bucket: int = 256,
    max_group: int = 4096,
    seed: int = 17,
    id_col: str = "id",
    features_col: str = "features",
    label_col: str = "label",
) -> DataFrame:
    """(id, label, prediction) for every test row from approximately nearest train rows."""
    q = test.select(F.col(id_col).alias("id"), F.col(features_col).cast("array<double>").alias("features"),
                    F.col(label_col).cast("double").alias("label"))
    t = train.select(F.col(id_col).alias("id"), F.col(features_col).cast("array<double>").alias("features"),
                     F.col(label_col).cast("double").alias("label"))
    stats = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("features")).alias("d"),
    ).first()
    n, d = int(stats["n"]), int(stats["d"] or 0)
    if n == 0:
        raise ValueError("k-nearest-neighbour classification needs at least one training row")
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(tables, projections, d))
    spreads = t.agg(
        *[F.stddev_pop(_projection("features", directions[l, j].tolist())).alias(f"s{l}_{j}")
          for l in range(tables) for j in range(projections)]
    ).first()
    bins_per_axis = max(1.0, (n / target_bucket) ** (1.0 / projections))
    keys = []
    for l in range(tables):
        parts = []
        for j in range(projections):
            spread = float(spreads[f"s{l}_{j}"] or 0.0) or 1.0
            width = 4.0 * spread / bins_per_axis
            offset = float(rng.uniform(0.0, width))
            parts.append(F.floor((_projection("features", directions[l, j].tolist()) + offset) / width))
        keys.append(F.struct(F.lit(l).alias("tbl"), F.xxhash64(*parts).alias("bucket")))
    q_keys = q.select("id", "features", F.explode(F.array(*keys)).alias("_k")).select("id", "features", "_k.*")
    t_keys = t.select("id", "features", "label", F.explode(F.array(*keys)).alias("_k")).select(
        "id", "features", "label", "_k.*"
    )
    sizes = t_keys.groupBy("tbl", "bucket").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_chunks", F.ceil(F.col("_n") / F.lit(max_group)).cast("int")
    )
    # Queries of a full bucket are split too, so a group is at most max_group rows of either side.
    asked = q_keys.groupBy("tbl", "bucket").agg(F.ceil(F.count(F.lit(1)) / F.lit(max_group)).cast("int").alias("_parts"))
    sizes = sizes.join(asked, ["tbl", "bucket"])
    t_side = (
        t_keys.join(sizes, ["tbl", "bucket"])
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("_sub", (F.col("_part") * F.col("_chunks") + F.pmod(F.xxhash64("id"), F.col("_chunks"))).cast("int"))
        .select("id", "features", "label", "tbl", "bucket", "_sub", F.lit(1).alias("_side"))
    )
    q_side = (
        q_keys.join(sizes, ["tbl", "bucket"])
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("_sub", (F.pmod(F.xxhash64("id"), F.col("_parts")) * F.col("_chunks") + F.col("_chunk")).cast("int"))
        .select("id", "features", F.lit(None).cast("double").alias("label"), "tbl", "bucket", "_sub",
                F.lit(0).alias("_side"))
    )

    def search(table: pa.Table) -> pa.Table:
        asked, _, found, _ = search_group(table, k)
        return pa.table({"query_id": asked["id"], "found": found})

    # One list per query and bucket goes through the shuffle, not a row per candidate.
    lists = q_side.unionByName(t_side).groupBy("tbl", "bucket", "_sub").applyInArrow(search, f"query_id long, {FOUND}")
    nearest = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k)
    full = lists.groupBy("query_id").agg(nearest.alias("found")).where(F.size("found") >= min(k, n))
    # Votes of queries with a full candidate list; the others are searched again in wider buckets.
    votes = checkpointed(majority_vote(_ranked(full)).select(F.col("query_id").alias("id"), "prediction"))
    short = q.join(votes, "id", "left_anti")
    found = q.select("id", "label").join(votes, "id")
    if short.isEmpty():
        return found
    if WIDEN * target_bucket < n:
        rest = approx_knn_classify(short, t, k, tables, projections, WIDEN * target_bucket, max_group, seed)
    else:  # buckets as wide as the training rows: few queries come this far
        rest = knn_classify(short, t, k)
    return found.unionByName(rest.select(found.columns))

