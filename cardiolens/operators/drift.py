"""How far newly collected answers have moved from those a model was trained on, column by column.

The measure is the greatest distance between two cumulative distributions
(0: equal, 1: no overlap), exact and for all columns at once: each distinct
value of each column becomes one row with its old and new counts, and running
sums over these rows give both distributions at every value. The sums are taken
in buckets of values (see ``evaluation.cumulative_below``), so no column is
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.evaluation import cumulative_below
from cardiolens.schema import FIELDS
from cardiolens.session import checkpointed


def feature_drift(old: DataFrame, new: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Per column: feature, position, old_rows, new_rows, old_mean, new_mean and distance.

    Repeated rows count each time. A side without rows has a null mean, and the
    distance is then null. Null values are left out.
    """
    spark = old.sparkSession

    def values(df: DataFrame, is_new: int) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])
        return df.select(F.inline(cells)).where("value is not null").withColumns({"old": F.lit(1 - is_new), "new": F.lit(is_new)})

    counts = values(old, 0).unionByName(values(new, 1)).groupBy("position", "value")
    counts = checkpointed(counts.agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    mean = lambda side: F.sum(F.col("value") * F.col(side)) / F.when(F.sum(side) > 0, F.sum(side))
    totals = counts.groupBy("position").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), mean("old").alias("old_mean"), mean("new").alias("new_mean")
    )
    reached = cumulative_below(counts, "value", ["old", "new"], by=["position"]).join(totals, "position")
    share = lambda side: (F.col(f"{side}_below") + F.col(side)) / F.when(F.col(f"{side}_rows") > 0, F.col(f"{side}_rows"))
    distance = reached.groupBy("position").agg(F.max(F.abs(share("old") - share("new"))).alias("distance"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, position int")
    rows = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return names.join(totals, "position", "left").join(distance, "position", "left").select(
        "feature", "position", rows("old_rows"), rows("new_rows"), "old_mean", "new_mean", "distance"
    )
