"""Ready-made jobs over a data folder: one function per report, each ``(spark, folder)``.

Each function reads the survey tables from ``folder`` (see
``sources.tables``), runs one job of the library and returns its result as a
DataFrame. Jobs that must persist something (a quarantine, a saved model, a
state table) write it under the session's shared checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cardiolens.operators import drift, evaluation, filling, ingest, monitoring, profiling, risk, splits, uploads
from cardiolens.functions.timeutil import utc_month, with_instants
from cardiolens.operators.encoding import code_of, encode_columns
from cardiolens.plans import activity, answer_store, backtest, incremental, prepare, recovery, repair, reports
from cardiolens.schema import FEATURES, FLAG_FIELDS, HISTOGRAM_BINS, NUMBER_FIELDS
from cardiolens.session import stored, work_path
from cardiolens.sources import encoded_text as etext
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.survey_lines import drop_redelivered_lines as _drop_redelivered
from cardiolens.sources.survey_lines import read_survey_lines as _read_survey_lines
from cardiolens.sources.tables import distinct_answers, table

# ---------------------------------------------------------------- inputs


def _codebook(spark: SparkSession, folder: str) -> Codebook:
    return Codebook.from_table(table(spark, folder, "codebook"))


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_answers(table(spark, folder, "survey_answers"))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.classify_lines(
        table(spark, folder, "survey_lines"), table(spark, folder, "upload_files"), _codebook(spark, folder)
    )


def _encoded_lines(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    return ingest.accepted_rows(_classified(spark, folder), extra)


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return etext.read_encoded(table(spark, folder, "encoded_parts"))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return etext.read_points(table(spark, folder, "encoded_parts"))


def _saved(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write a result under the shared work folder and return it read back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


# ---------------------------------------------------------------- answer encoding


def encode_flags(spark: SparkSession, folder: str) -> DataFrame:
    return encode_columns(_answers(spark, folder), Codebook.default(), FLAG_FIELDS, keep=["response_id", "version"])


def encode_sex(spark: SparkSession, folder: str) -> DataFrame:
    return encode_columns(_answers(spark, folder), Codebook.default(), ["sex"], keep=["response_id", "version"])


def _encode_one(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return encode_columns(_answers(spark, folder), _codebook(spark, folder), [column], keep=["response_id", "version"])


def encode_age(spark: SparkSession, folder: str) -> DataFrame:
    return _encode_one(spark, folder, "age")


def encode_race(spark: SparkSession, folder: str) -> DataFrame:
    return _encode_one(spark, folder, "race")


def encode_general_health(spark: SparkSession, folder: str) -> DataFrame:
    return _encode_one(spark, folder, "generalHealth")


def encode_diabetic(spark: SparkSession, folder: str) -> DataFrame:
    from cardiolens.operators.encoding import error_of

    coding = _codebook(spark, folder).by_name("diabetic")
    c = F.col("diabetic")
    return _answers(spark, folder).select(
        "response_id", "version", code_of(coding, c).alias("diabetic"), (~error_of(coding, c)).alias("valid")
    )


# ---------------------------------------------------------------- answer state


def active_respondents(spark: SparkSession, folder: str) -> DataFrame:
    sketches = activity.RespondentSketches(spark, work_path(spark, "respondent_sketches"))
    sketches.add(table(spark, folder, "survey_answers"), "all")
    return sketches.trailing(28)


def fill_missing_answers(spark: SparkSession, folder: str) -> DataFrame:
    return filling.fill_missing_answers(table(spark, folder, "survey_answers"), _codebook(spark, folder))


def merge_answers_into_encoded(spark: SparkSession, folder: str) -> DataFrame:
    store = answer_store.AnswerStore(spark, work_path(spark, "encoded_answers"), _codebook(spark, folder))
    store.merge(table(spark, folder, "survey_answers"))
    return store.current()


# ---------------------------------------------------------------- line ingest


def read_survey_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read_survey_lines(table(spark, folder, "survey_lines"), table(spark, folder, "upload_files"))


def drop_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return with_instants(_drop_redelivered(table(spark, folder, "survey_lines")), ("collected_at", "received_at"))


def rejected_survey_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejected_lines(_classified(spark, folder))


def site_ingest_quality(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.site_ingest_quality(_classified(spark, folder))


def class_balance_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.class_balance_by_site(_encoded_lines(spark, folder, extra=("site_id",)))


def site_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.site_label_drift(_encoded_lines(spark, folder, extra=("site_id", "received_at")))


def prepare_and_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.prepare_and_profile(
        spark,
        table(spark, folder, "survey_lines"),
        table(spark, folder, "upload_files"),
        table(spark, folder, "codebook"),
        work_path(spark, "prepared"),
    )


def write_encoded_text(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.write_encoded_text(_encoded_lines(spark, folder), work_path(spark, "encoded_text"))


def incremental_ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.ingest_in_steps(
        spark,
        table(spark, folder, "survey_lines"),
        table(spark, folder, "upload_files"),
        table(spark, folder, "codebook"),
        work_path(spark, "incremental"),
        steps=4,
    )


def recover_borderline_lines(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "recovered")
    prepare.save_lines(stored(_classified(spark, folder), "classified-lines"), root)
    job = recovery.BorderlineRecovery(spark, root, _codebook(spark, folder))
    job.run(table(spark, folder, "survey_lines"), table(spark, folder, "upload_files"))
    return job.recovered()


def repair_answer_text(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_lines(read_survey_lines(spark, folder), _codebook(spark, folder), work_path(spark, "repaired"))


def check_uploads_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    yes = code_of(_codebook(spark, folder).by_name("heartDisease"), F.col("heartDisease")) == 1.0
    manifest, answers = table(spark, folder, "upload_files"), table(spark, folder, "survey_answers")
    return uploads.check_uploads_on_arrival(_encoded_lines(spark, folder), manifest, answers, yes)


def overlapping_uploads(spark: SparkSession, folder: str) -> DataFrame:
    lines, manifest = table(spark, folder, "survey_lines").withColumn("digest", F.md5("line")), table(spark, folder, "upload_files")
    classified = ingest.classify_lines(lines, manifest, _codebook(spark, folder), keep=("digest",))
    rows = classified.where(F.col("status") == "accepted").select("batch_id", "collected_at", "received_at", "digest")
    return uploads.overlapping_uploads(stored(rows, "accepted-digests"), manifest)


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.manifest_reconciliation(table(spark, folder, "survey_lines"), table(spark, folder, "upload_files"))


def upload_lag_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.upload_lag_by_site(table(spark, folder, "survey_lines"), table(spark, folder, "upload_files"))


def approx_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.approx_distinct_lines(table(spark, folder, "survey_lines"))


# ---------------------------------------------------------------- interchange text


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return _points(spark, folder)


def read_encoded(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def encoded_parts_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(etext.encoded_parts_rejects(table(spark, folder, "encoded_parts")), "encoded_parts_rejects")


# ---------------------------------------------------------------- profiles


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histograms(_wide(spark, folder), HISTOGRAM_BINS)


def _hist(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return profiling.histogram(_wide(spark, folder), column, HISTOGRAM_BINS[column])


def hist_bmi(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "bmi")


def hist_physical_health(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "physicalHealth")


def hist_mental_health(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "mentalHealth")


def hist_sleep(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "sleep")


def hist_age(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "age")


def hist_race(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "race")


def hist_general_health(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "generalHealth")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_balance(_wide(spark, folder))


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_correlations(_wide(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(_wide(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_summary(_wide(spark, folder))


def label_rate_by_answer(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_rate_by_answer(_wide(spark, folder))


def duplicate_respondents(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_groups(_wide(spark, folder))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_quantiles(_wide(spark, folder), NUMBER_FIELDS)


def feature_standardization(spark: SparkSession, folder: str) -> DataFrame:
    train = splits.split_random(_wide(spark, folder)).where(F.col("split") == "train")
    return profiling.feature_moments(train, FEATURES)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.feature_drift(_wide(spark, folder), _encoded_lines(spark, folder))


def adjusted_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    return risk.adjusted_odds_ratios(_wide(spark, folder))


def label_rate_cube(spark: SparkSession, folder: str) -> DataFrame:
    rows = _encoded_lines(spark, folder, extra=("site_id", "collected_at"))
    return profiling.label_rate_cube(rows.withColumn("month", utc_month(F.col("collected_at"))))


# ---------------------------------------------------------------- splits


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    return splits.shuffle_rows(_points(spark, folder).select("id")).select("id", "h", "position")


def split_exact(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_exact(_points(spark, folder).select("id")).select("id", "split")


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_random(_points(spark, folder).select("id")).select("id", "split")


# ---------------------------------------------------------------- nearest neighbours


def _exact_sides(spark: SparkSession, folder: str):
    split = stored(splits.split_exact(stored(_points(spark, folder), "points")), "split")
    return (
        split.where(F.col("split") == "test").drop("split"),
        split.where(F.col("split") == "train").drop("split"),
    )


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    return reports.knn_predictions(_points(spark, folder))


def tag_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.tag_outcomes(reports.knn_predictions(_points(spark, folder)))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_counts(reports.knn_predictions(_points(spark, folder)))


def knn_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.knn_report(_points(spark, folder))


def knn_report_standardized(spark: SparkSession, folder: str) -> DataFrame:
    return reports.knn_report_standardized(_points(spark, folder))


def approx_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    from cardiolens.operators.approx_neighbours import approx_knn_classify as _approx

    test, train = _exact_sides(spark, folder)
    return _approx(test, train, k=21)


# ---------------------------------------------------------------- logistic regression


def _logistic(spark: SparkSession, folder: str, model_path: str | None = None) -> reports.LogisticRun:
    return reports.logistic_run(spark, _points(spark, folder), model_path=model_path)


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _logistic(spark, folder, model_path=work_path(spark, "logistic_model")).coefficients


def score_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _logistic(spark, folder).scored.select("id", "label", "probability", "prediction")


def predicted_positives(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _logistic(spark, folder)
        .scored.where(F.col("prediction") == 1.0)
        .select("id", "label", "features", "probability", "prediction")
    )


def preview_positives(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_positives(_logistic(spark, folder).scored)


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    scored = _logistic(spark, folder).scored
    return evaluation.binary_metrics(evaluation.confusion_counts(scored))


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.area_under_roc(_logistic(spark, folder).scored, "label", "prediction")


def area_under_roc_scores(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.area_under_roc(_logistic(spark, folder).scored, "label", "probability")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(_logistic(spark, folder).scored, "label", "probability")


def logistic_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    thresholds = [i / 20 for i in range(1, 20)]
    return evaluation.threshold_sweep(_logistic(spark, folder).scored, thresholds)


def logistic_report(spark: SparkSession, folder: str) -> DataFrame:
    out = work_path(spark, "logistic_report")
    run = _logistic(spark, folder, model_path=f"{out}/model")
    reports.preview_positives(run.scored).write.parquet(f"{out}/preview")
    run.coefficients.select("term", "coefficient").write.parquet(f"{out}/coefficients")
    return reports.logistic_report(run)


def score_respondents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_respondents(_points(spark, folder), table(spark, folder, "survey_answers"), _codebook(spark, folder))


def tune_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tune_logistic(spark, _points(spark, folder), work_path(spark, "tuned_logistic"))


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.backtest_by_month(table(spark, folder, "survey_answers"), _codebook(spark, folder))


def calibrated_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calibrated_risk(spark, _points(spark, folder), work_path(spark, "calibrated_risk"))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_comparison(spark, _points(spark, folder))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F"}]
