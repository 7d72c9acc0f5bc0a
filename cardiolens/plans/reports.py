"""The classifier jobs: nearest-neighbour report, logistic report, model comparison.

Each job takes valid points (id, label, features array) and returns result
tables; none prints or collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions.hashing import tag_hash
from cardiolens.functions.metrics import metric_columns
from cardiolens.operators.encoding import with_codes_and_errors
from cardiolens.operators.evaluation import area_under_roc, binary_auc, binary_metrics, confusion_counts
from cardiolens.operators.logistic import coefficient_table, fit_logistic, score_logistic
from cardiolens.operators.neighbours import knn_classify, knn_votes_within_groups, standardize_features
from cardiolens.operators.risk import fit_risk_curve, with_risk
from cardiolens.operators.splits import split_exact, split_exact_within, split_random
from cardiolens.operators.tuning import cross_validate
from cardiolens.schema import FEATURES
from cardiolens.session import checkpointed, stored
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.tables import latest_by_key


def knn_predictions(points: DataFrame, k: int = 21, test_fraction: float = 0.7) -> DataFrame:
    """(id, label, prediction) for the test side of the exact split."""
    split = stored(split_exact(stored(points, "points"), "id", test_fraction), "split")
    test = split.where(F.col("split") == "test").drop("split")
    train = split.where(F.col("split") == "train").drop("split")
    return knn_classify(test, train, k)


def knn_report_standardized(points: DataFrame, k: int = 21, test_fraction: float = 0.7) -> DataFrame:
    """As knn_report, with every feature scaled by the train side's mean and sample deviation.

    Unscaled distances are dominated by the widest columns (bmi, sleep, the
    health-day counts); scaling gives every answer the same weight.
    """
    split = stored(split_exact(stored(points, "points"), "id", test_fraction), "split")
    test = split.where(F.col("split") == "test").drop("split")
    train = split.where(F.col("split") == "train").drop("split")
    train, test = standardize_features(train, test)
    return binary_metrics(confusion_counts(knn_classify(test, train, k)))


def knn_report(points: DataFrame, k: int = 21, test_fraction: float = 0.7) -> DataFrame:
    """One row: tp, tn, fp, fn and the ten metrics of the exact-split k-NN classifier."""
    return binary_metrics(confusion_counts(knn_predictions(points, k, test_fraction)))


def knn_report_by_site(points: DataFrame, k: int = 21, test_fraction: float = 0.7) -> DataFrame:
    """knn_report within each site's own respondents: site_id, points, the four counts and the ten metrics.

    points: (id, site_id, label, features). A site too small to have train
    points keeps its row, with null counts and metrics.
    """
    split = stored(split_exact_within(stored(points, "points"), "site_id", "id", test_fraction), "split")
    votes = knn_votes_within_groups(split, "site_id", k).select(F.col("query_id").alias("id"), "prediction")
    L, P = F.col("label"), F.col("prediction")
    outcomes = {"tp": (1.0, 1.0), "tn": (0.0, 0.0), "fp": (0.0, 1.0), "fn": (1.0, 0.0)}
    counts = split.join(votes, "id", "left").groupBy("site_id").agg(
        F.count("*").alias("points"),
        F.count_if(F.col("split") == "train").alias("_train"),
        *[F.count_if((L == label) & (P == predicted)).alias(name) for name, (label, predicted) in outcomes.items()],
    )
    figures = counts.select("site_id", "points", "_train", *outcomes, *metric_columns())
    return figures.select("site_id", "points", *[F.when(F.col("_train") > 0, F.col(c)).alias(c) for c in figures.columns[3:]])


@dataclass
class LogisticRun:
    model: LogisticRegressionModel
    train: DataFrame
    test: DataFrame
    scored: DataFrame
    coefficients: DataFrame


def logistic_run(
    spark: SparkSession,
    points: DataFrame,
    train_percent: int = 80,
    reg_param: float = 0.3,
    model_path: str | None = None,
) -> LogisticRun:
    """Split by hash, fit on the train side, score the test side.

    The split and the scored test rows are materialised once: the fit and the
    reports read them several times.
    """
    split = checkpointed(split_random(points, "id", train_percent))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = fit_logistic(train, reg_param=reg_param, model_path=model_path)
    scored = checkpointed(score_logistic(model, test))
    return LogisticRun(model, train, test, scored, coefficient_table(spark, model))


def score_respondents(points: DataFrame, answers: DataFrame, codebook: Codebook) -> DataFrame:
    """Probability of heart disease for every respondent's latest answers, by the model fitted on the points' train side.

    Result: response_id, version, status, probability, prediction. status is
    'error' for a bad number or an answer without a code, else 'incomplete' where
    a feature is missing, else 'scored'; only scored rows have the last two.
    """
    model = fit_logistic(split_random(points).where(F.col("split") == "train"))
    latest = latest_by_key(answers.select("response_id", "version", *FEATURES), "response_id", "version")
    coded = with_codes_and_errors(latest, codebook, {f: F.col(f) for f in FEATURES}, keep=["response_id", "version"])
    whole = reduce(Column.__and__, [F.col(f).isNotNull() for f in FEATURES])
    status = F.when(F.col("error_reason").isNotNull(), "error").when(~whole, "incomplete").otherwise("scored")
    zero = F.lit(0.0)
    ready = coded.select("response_id", "version", status.alias("status"), F.array(*[F.coalesce(F.col(f), zero) for f in FEATURES]).alias("features"))
    shown = lambda c: F.when(F.col("status") == "scored", F.col(c)).alias(c)
    return score_logistic(model, ready).select("response_id", "version", "status", shown("probability"), shown("prediction"))


def tune_logistic(spark: SparkSession, points: DataFrame, out_dir: str, penalties: Sequence[float] = (0.001, 0.01, 0.1, 0.3, 1.0), folds: int = 5, train_percent: int = 80) -> DataFrame:
    """Choose the penalty by cross-validation on the train side: reg_param, mean_auc, best.

    The best setting is fitted again on all train points and saved under
    ``out_dir/model``; ``out_dir/report`` gets its penalty and its area under ROC
    on the test points, which play no part in the choice.
    """
    split = checkpointed(split_random(points, "id", train_percent).withColumn("fold", F.pmod(tag_hash("fold", "id"), F.lit(folds))))
    train = split.where(F.col("split") == "train")
    table = cross_validate(train.select("label", "features", "fold"), penalties, folds)
    best = table.where("best").first()
    if best:
        model = fit_logistic(train, reg_param=best["reg_param"], model_path=f"{out_dir}/model")
        test_auc = area_under_roc(score_logistic(model, split.where(F.col("split") == "test")))
        test_auc.select(F.lit(best["reg_param"]).alias("reg_param"), F.col("auc").alias("test_auc")).write.parquet(f"{out_dir}/report")
    return table


def calibrated_risk(spark: SparkSession, points: DataFrame, out_dir: str) -> DataFrame:
    """The model's probabilities turned into observed rates: id, label, probability and risk of half the test points.

    The other half of the test points, chosen by a hash of id, gives the curve
    from probability to risk, so no reported label has a part in its own risk.
    ``out_dir`` gets the model, the curve (if there are points for one) and a
    report of both mean squared errors.
    """
    run = logistic_run(spark, points, model_path=f"{out_dir}/model")
    calibrates = tag_hash("cal", "id") % 2 == 0
    curve = fit_risk_curve(run.scored.where(calibrates))
    if curve:
        curve.write().save(f"{out_dir}/curve")
    found = with_risk(run.scored.where(~calibrates).select("id", "label", "probability"), curve)
    error = lambda c: F.avg((F.col(c) - F.col("label")) ** 2).alias(f"{c}_error")
    found.agg(error("probability"), error("risk")).write.parquet(f"{out_dir}/report")
    return found


def preview_positives(scored: DataFrame, n: int = 50) -> DataFrame:
    """The n predicted positives with the smallest ids: id, label, features, probability, prediction."""
    return (
        scored.where(F.col("prediction") == 1.0)
        .select("id", "label", "features", "probability", "prediction")
        .orderBy("id")
        .limit(n)
    )


def logistic_report(run: LogisticRun) -> DataFrame:
    """One row: train_rows, test_rows, predicted_positives, auc_prediction, auc_score.

    Each figure is one aggregation; the five numbers are gathered on the
    driver and returned as a one-row table.
    """
    train_rows = run.train.count()
    counts = confusion_counts(run.scored).first()
    auc_s = area_under_roc(run.scored, "label", "probability").first()["auc"]
    schema = "train_rows bigint, test_rows bigint, predicted_positives bigint, auc_prediction double, auc_score double"
    return run.scored.sparkSession.createDataFrame(
        [(train_rows, sum(counts), counts["tp"] + counts["fp"], binary_auc(counts), auc_s)], schema
    )


def model_comparison(spark: SparkSession, points: DataFrame, k: int = 21, test_fraction: float = 0.7) -> DataFrame:
    """Both classifiers on the same exact split: model, counts, accuracy, mcc, auc of 0/1 predictions."""
    split = stored(split_exact(stored(points, "points"), "id", test_fraction), "split")
    test = split.where(F.col("split") == "test").drop("split")
    train = split.where(F.col("split") == "train").drop("split")
    knn = knn_classify(test, train, k)
    model = fit_logistic(train)
    logit = score_logistic(model, test).select("id", "label", "prediction")
    parts = []
    for name, preds in (("knn", knn), ("logistic", logit)):
        # The predictions are made once, for these four counts; everything else follows from them.
        counts = confusion_counts(preds).first()
        parts.append((name, *counts, binary_auc(counts)))
    table = spark.createDataFrame(parts, "model string, tp bigint, tn bigint, fp bigint, fn bigint, auc double")
    every = table.select("*", *metric_columns())
    return every.select("model", "tp", "tn", "fp", "fn", "accuracy", "mcc", "auc")
