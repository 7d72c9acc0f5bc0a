"""Evaluation of binary classifiers: outcomes, confusion counts, metrics, ROC.

Confusion counts and the ten metrics are one aggregation. The exact area
under ROC and the ROC curve need, for every distinct score, the number of
negatives (and positives) with a smaller score: a running sum in score order.
An unpartitioned window would pull every distinct score into one task, so the
running sums are built the scalable way: distinct scores are cut into
quantile buckets (one sketch pass; the cut points are bounded by the bucket
count), bucket totals give each bucket its offset, and rows are summed only
within their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions.metrics import metric_columns, ratio
from cardiolens.session import checkpointed

OUTCOMES = {"TP": (1.0, 1.0), "TN": (0.0, 0.0), "FP": (0.0, 1.0), "FN": (1.0, 0.0)}


def outcome(label: Column, prediction: Column) -> Column:
    """'TP', 'TN', 'FP' or 'FN'; any other (label, prediction) pair raises an error."""
    expr = None
    for name, (lab, pred) in OUTCOMES.items():
        cond = (label == lab) & (prediction == pred)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    bad = F.concat(
        F.lit("label and prediction must be 0 or 1, got "),
        F.coalesce(label.cast("string"), F.lit("null")),
        F.lit(", "),
        F.coalesce(prediction.cast("string"), F.lit("null")),
    )
    return expr.otherwise(F.raise_error(bad))


def tag_outcomes(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.withColumn("outcome", outcome(F.col(label), F.col(prediction)))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row (tp, tn, fp, fn); an outcome that never occurs counts 0."""
    L, P = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((L == 1.0) & (P == 1.0)).alias("tp"),
        F.count_if((L == 0.0) & (P == 0.0)).alias("tn"),
        F.count_if((L == 0.0) & (P == 1.0)).alias("fp"),
        F.count_if((L == 1.0) & (P == 0.0)).alias("fn"),
    )


def binary_metrics(counts: DataFrame) -> DataFrame:
    """The counts plus accuracy, precision, recall, f1, specificity, npv, fpr, fdr, fnr and mcc."""
    return counts.select("tp", "tn", "fp", "fn", *metric_columns())


def cumulative_below(
    df: DataFrame, key: str, value_cols: Sequence[str], buckets: int = 1024, by: Sequence[str] = ()
) -> DataFrame:
    """Adds ``<v>_below`` = sum of v over rows whose key is smaller, for rows with distinct keys.

    With ``by``, keys are distinct and sums are taken within each group of these
    columns. All groups share the cut points, so no bucket of a group is larger
    than a bucket of the whole table.
    """
    qs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(key, qs, 10 * buckets)).first()[0] or []
    inner = sorted({float(b) for b in bounds if b is not None and b == b and abs(b) != float("inf")})
    splits = [float("-inf"), *(inner or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=key, outputCol="_bucket", handleInvalid="keep").transform(df)
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most buckets + 1 rows a group.
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    within = Window.partitionBy(*by, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(offsets if by else F.broadcast(offsets), [*by, "_bucket"])
    for v in value_cols:
        out = out.withColumn(f"{v}_below", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{v}" for v in value_cols])


def _score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )


def area_under_roc(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row (auc): P(positive's score > negative's), ties counting half; null for one class."""
    return area_under_counts(_score_counts(df, label, score))


def area_under_roc_by(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """area_under_roc within each group of the given columns, all groups at once."""
    return area_under_counts(checkpointed(_score_counts(df, label, score, by)), by)


def area_under_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same from the positives (pos) and negatives (neg) of every distinct score."""
    ranked = cumulative_below(counts, "score", ["pos", "neg"], by=by)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / F.col("_p").cast("double") / F.col("_n"))
    return agg.select(*by, auc.cast("double").alias("auc"))


def binary_auc(counts) -> float | None:
    """Area under ROC of 0/1 predictions from their confusion counts: (recall + specificity) / 2; None for one class."""
    positives, negatives = counts["tp"] + counts["fn"], counts["tn"] + counts["fp"]
    return (counts["tp"] / positives + counts["tn"] / negatives) / 2 if positives and negatives else None


def roc_curve(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """(threshold, tpr, fpr) for every distinct score t: shares of each class scoring >= t."""
    counts = _score_counts(df, label, score)
    # The two class totals are one aggregated row: bring them to the driver as numbers.
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = int(totals["p"] or 0), int(totals["n"] or 0)
    ranked = cumulative_below(counts, "score", ["pos", "neg"])
    return ranked.select(
        F.col("score").alias("threshold"),
        ratio(F.lit(p) - F.col("pos_below"), F.lit(p)).alias("tpr"),
        ratio(F.lit(n) - F.col("neg_below"), F.lit(n)).alias("fpr"),
    )


def threshold_sweep(
    df: DataFrame, thresholds: Sequence[float], label: str = "label", score: str = "probability"
) -> DataFrame:
    """Per threshold t: confusion counts and the ten metrics of predicting 1 when score > t.

    Each row is paired with every threshold inside its task and the counts are
    one aggregation keyed by threshold, combined map-side, so the cost is one
    pass whatever the number of thresholds.
    """
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    paired = df.select(F.col(label).alias("_l"), F.col(score).alias("_s"), F.explode(ts).alias("threshold"))
    L, P = F.col("_l"), F.col("_s") > F.col("threshold")
    counts = paired.groupBy("threshold").agg(
        F.count_if((L == 1.0) & P).alias("tp"),
        F.count_if((L == 0.0) & ~P).alias("tn"),
        F.count_if((L == 0.0) & P).alias("fp"),
        F.count_if((L == 1.0) & ~P).alias("fn"),
    )
    # Thresholds with no rows at all still get a row of zero counts.
    grid = df.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    full = F.broadcast(grid).join(counts, "threshold", "left").select(
        "threshold", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")]
    )
    return full.select("threshold", "tp", "tn", "fp", "fn", *metric_columns())
