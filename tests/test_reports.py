"""Report queries agree with each other on the small tables."""

from __future__ import annotations

import pytest

from cardiolens import queries
from cardiolens.plans import reports


def test_threshold_sweep_at_one_half_is_the_binary_report(spark, small):
    sweep = {r.threshold: r for r in queries.logistic_threshold_sweep(spark, small).collect()}
    assert len(sweep) == 19
    at_half = sweep[0.5].asDict()
    report = queries.binary_metrics(spark, small).collect()[0].asDict()
    for name, value in report.items():
        assert at_half[name] == pytest.approx(value)


def test_model_comparison_knn_row_is_the_knn_report(spark, small):
    rows = {r.model: r for r in queries.model_comparison(spark, small).collect()}
    knn = queries.knn_report(spark, small).collect()[0]
    assert (rows["knn"].tp, rows["knn"].tn, rows["knn"].fp, rows["knn"].fn) == (knn.tp, knn.tn, knn.fp, knn.fn)
    assert rows["knn"].mcc == pytest.approx(knn.mcc)
    assert set(rows) == {"knn", "logistic"}


def test_logistic_report_counts_add_up(spark, small):
    report = queries.logistic_report(spark, small).collect()[0]
    points = queries.read_points(spark, small).count()
    assert report.train_rows + report.test_rows == points
    scored = queries.score_logistic(spark, small)
    assert scored.count() == report.test_rows
    assert scored.where("prediction = 1.0").count() == report.predicted_positives


def test_predicted_positives_and_their_preview(spark, small, monkeypatch):
    """At the usual cut-off hardly anyone is positive, so a lower one is used here."""
    usual = reports.score_logistic
    monkeypatch.setattr(reports, "score_logistic", lambda model, df: usual(model, df, threshold=0.05))
    scored = {r.id: r for r in queries.score_logistic(spark, small).collect()}
    want = sorted(i for i, r in scored.items() if r.probability > 0.05)
    points = {r.id: r.features for r in queries.read_points(spark, small).collect()}
    found = {r.id: r for r in queries.predicted_positives(spark, small).collect()}
    assert len(want) > 5 and sorted(found) == want
    assert all(r.features == points[i] and r.probability == pytest.approx(scored[i].probability) for i, r in found.items())
    assert [r.id for r in queries.preview_positives(spark, small).collect()] == want[:50]


def test_prepared_profiles_equal_the_profile_operators(spark, small):
    import tempfile

    from cardiolens.operators import profiling
    from cardiolens.plans.prepare import HIST_OUTPUTS, prepare_and_profile
    from cardiolens.schema import HISTOGRAM_BINS
    from cardiolens.sources.tables import table
    from frames import differences

    out = tempfile.mkdtemp(prefix="prepared-")
    encoded = prepare_and_profile(
        spark, table(spark, small, "survey_lines"), table(spark, small, "upload_files"),
        table(spark, small, "codebook"), out,
    )
    def read(name):
        return spark.read.parquet(f"{out}/{name}").toPandas()

    assert differences(read("class_balance"), profiling.class_balance(encoded).toPandas()) == []
    assert differences(read("label_correlations"), profiling.label_correlations(encoded).toPandas(), rel=1e-9) == []
    assert differences(read("histograms"), profiling.histograms(encoded, HISTOGRAM_BINS).toPandas()) == []
    for column, name in HIST_OUTPUTS.items():
        want = profiling.histogram(encoded, column, HISTOGRAM_BINS[column]).toPandas()
        assert differences(read(name), want) == []
    # A second run over the same input replaces the files with the same table.
    first = encoded.toPandas()
    again = prepare_and_profile(
        spark, table(spark, small, "survey_lines"), table(spark, small, "upload_files"),
        table(spark, small, "codebook"), out,
    )
    assert differences(again.toPandas(), first) == []
