"""Cross-validated regularisation against models fitted one by one in plain NumPy, on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from cardiolens.functions.hashing import tag_hash
from cardiolens.operators.tuning import cross_validate
from cardiolens.plans.reports import tune_logistic
from cardiolens.session import work_path

PENALTIES = (0.001, 0.1, 1.0)


def _points(seed: int = 4, n: int = 400):
    """Made-up points: a feature of large values, a 0/1 one, one that never changes, and repeated rows."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(5000, 3, n), rng.integers(0, 2, n), np.full(n, 7.0), rng.integers(1, 4, n)]).astype(float)
    x[::7] = x[0]
    y = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 5000) / 2 + 1))).astype(float)
    return x, y, rng.integers(0, 5, n)


def _plain_auc(x, y, fold, penalty):
    """Gradient descent on the stated objective for each fold, then all pairs of its points."""
    areas = []
    for k in range(5):
        use, own = fold != k, fold == k
        if len(set(y[use])) < 2 or len(set(y[own])) < 2:
            continue
        mean, dev = x[use].mean(0), x[use].std(0, ddof=1)
        z = np.divide(x - mean, dev, out=np.zeros_like(x), where=dev > 0)
        w, b = np.zeros(x.shape[1]), 0.0
        for _ in range(20_000):
            gap = 1 / (1 + np.exp(-(z[use] @ w + b))) - y[use]
            w, b = w - 0.5 * (z[use].T @ gap / use.sum() + penalty * w), b - 0.5 * gap.mean()
        score = z[own] @ w + b
        yes, no = score[y[own] == 1][:, None], score[y[own] == 0]
        areas.append(((yes > no + 1e-9).sum() + 0.5 * (abs(yes - no) <= 1e-9).sum()) / (yes.size * no.size))
    return np.mean(areas) if areas else None


def _frame(spark, x, y, fold):
    rows = [(float(a), b.tolist(), int(c)) for a, b, c in zip(y, x, fold, strict=True)]
    return spark.createDataFrame(rows, "label double, features array<double>, fold long").repartition(3)


def test_cross_validation_equals_separate_fits(spark):
    x, y, fold = _points()
    y[fold == 2] = 0.0  # a fold of one class is left out
    got = {r["reg_param"]: r for r in cross_validate(_frame(spark, x, y, fold), PENALTIES).collect()}
    want = {p: _plain_auc(x, y, fold, p) for p in PENALTIES}
    assert {p: r["mean_auc"] for p, r in got.items()} == pytest.approx(want, abs=1e-9)
    assert [p for p, r in got.items() if r["best"]] == [max(want, key=lambda p: (round(want[p], 12), p))]


def test_one_class_and_no_points_have_no_best(spark):
    x, y, fold = _points(n=30)
    for points in (_frame(spark, x, np.zeros(30), fold), _frame(spark, x[:0], y[:0], fold[:0])):
        rows = cross_validate(points, PENALTIES).collect()
        assert [(r["reg_param"], r["mean_auc"], r["best"]) for r in rows] == [(p, None, False) for p in PENALTIES]


def test_best_model_is_saved_and_test_points_have_no_say(spark):
    from pyspark.ml.classification import LogisticRegressionModel

    x, y, _ = _points()
    x = np.tile(x, (1, 5))[:, :17]
    points = spark.createDataFrame([(i, float(a), b.tolist()) for i, (a, b) in enumerate(zip(y, x, strict=True))], "id long, label double, features array<double>")
    is_test = tag_hash("lr", "id") % 100 >= 80
    changed = points.withColumn("label", (is_test.cast("double") + points.label) % 2)
    out = work_path(spark, "tuned")
    first, second = tune_logistic(spark, points, out).collect(), tune_logistic(spark, changed, work_path(spark, "tuned")).collect()
    assert first == second
    best = next(r["reg_param"] for r in first if r["best"])
    report = spark.read.parquet(f"{out}/report").first()
    assert report["reg_param"] == best and 0 <= report["test_auc"] <= 1
    assert LogisticRegressionModel.load(f"{out}/model").numFeatures == 17
