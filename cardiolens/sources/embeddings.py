"""Labelled embedding vectors as classifier input (id, label, features).

Usable rows have a label, and an embedding free of null or non-finite
elements whose length is the most common one (the shorter on a tie). The
length vote is one aggregation over the distinct lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.numbers import is_finite


def usable_embeddings(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label") -> DataFrame:
    vec = F.col(vec_col).cast("array<double>")
    clean = df.select(
        F.col(id_col).alias("id"), vec.alias("features"), F.col(label_col).alias("label")
    ).where(
        F.col("label").isNotNull()
        & F.col("features").isNotNull()
        & F.forall("features", lambda x: x.isNotNull() & is_finite(x))
    )
    common = (
        clean.groupBy(F.size("features").alias("n"))
        .count()
        .orderBy(F.desc("count"), F.asc("n"))
        .first()
    )
    if common is None:
        return clean
    return clean.where(F.size("features") == common["n"])
