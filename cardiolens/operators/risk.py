"""What goes with heart disease: odds ratios within strata, and probabilities calibrated to observed rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.schema import LABEL

FACTORS = ("smoking", "alcohol", "stroke", "diffWalking", "diabetic", "activity", "asthma", "kidneyDisease", "skinCancer")
STRATA = ("age", "sex", "race")


def adjusted_odds_ratios(points: DataFrame, factors: Sequence[str] = FACTORS, strata: Sequence[str] = STRATA) -> DataFrame:
    """Per factor: exposed points, crude odds ratio, and the Mantel-Haenszel ratio over all strata with its 95 % limits.

    Points are counted once, per stratum and for all factors together; the rest
    works on one small row per stratum and factor. A ratio with denominator 0 is
    null, and so are the limits where either sum of the ratio is 0. Without
    points, every factor has 0 exposed ones.
    """
    case = F.col(LABEL) == 1
    exposed = [F.struct(F.lit(f).alias("factor"), F.count_if((F.col(f) == 1) & case).alias("a"), F.count_if((F.col(f) == 1) & ~case).alias("b")) for f in factors]
    counts = points.groupBy(*strata).agg(F.count("*").alias("n"), F.count_if(case).alias("cases"), F.array(*exposed).alias("exposed"))
    cells = counts.select("n", "cases", F.inline("exposed")).selectExpr("factor", "n", "a", "b", "cases - a as c", "n - cases - b as d")
    cells = cells.selectExpr("*", "a / n * d as r", "b / n * c as s", "(a + d) / n as p", "(b + c) / n as q")
    sums = cells.groupBy("factor").agg(
        *[F.sum(x).alias(x) for x in "abcdrs"], F.expr("sum(p * r)").alias("pr"), F.expr("sum(p * s + q * r)").alias("mixed"), F.expr("sum(q * s)").alias("qs")
    )
    variance = F.expr("try_divide(pr, 2 * r * r) + try_divide(mixed, 2 * r * s) + try_divide(qs, 2 * s * s)")
    adjusted, width = F.try_divide("r", "s"), 1.96 * F.sqrt(variance)
    every = points.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return every.join(sums, "factor", "left").select(
        "factor",
        F.expr("coalesce(a + b, 0)").alias("exposed"),
        F.expr("try_divide(double(a) * d, double(b) * c)").alias("crude"),
        adjusted.alias("adjusted"),
        (adjusted * F.exp(-width)).alias("low"),
        (adjusted * F.exp(width)).alias("high"),
    )


def fit_risk_curve(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The never-falling function of probability closest to the labels of rows (label, probability); None without rows.

    Rows of equal probability are one weighted point, and each task reduces its
    range of probabilities to the steps of its own curve before they are put together.
    """
    points = scored.groupBy("probability").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight").fit(points)


def with_risk(scored: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """Adds risk: the curve at the row's probability, on a straight line between its points; null without a curve."""
    if curve is None:
        return scored.withColumn("risk", F.lit(None).cast("double"))
    return curve.setFeaturesCol("probability").setPredictionCol("risk").transform(scored)
