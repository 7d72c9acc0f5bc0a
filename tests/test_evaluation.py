"""Confusion counts, the ten metrics, exact AUC and the ROC curve on made-up predictions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardiolens.operators import evaluation


def _counts(spark, tp, tn, fp, fn):
    return spark.createDataFrame([(tp, tn, fp, fn)], "tp long, tn long, fp long, fn long")


def test_mcc_does_not_overflow(spark):
    r = evaluation.binary_metrics(_counts(spark, 200, 200, 16, 16)).collect()[0]
    assert r.mcc == pytest.approx(0.8518518518, rel=1e-9)
    big = evaluation.binary_metrics(_counts(spark, 3_000_000_000, 3_000_000_000, 1, 1)).collect()[0]
    assert -1.0 <= big.mcc <= 1.0 and big.mcc == pytest.approx(1.0)


def test_zero_denominators_give_zero(spark):
    r = evaluation.binary_metrics(_counts(spark, 0, 5, 0, 0)).collect()[0]
    assert (r.precision, r.recall, r.f1, r.npv, r.fdr, r.fnr, r.mcc) == (0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0)
    assert r.accuracy == 1.0 and r.specificity == 1.0
    empty = evaluation.binary_metrics(_counts(spark, 0, 0, 0, 0)).collect()[0]
    assert all(getattr(empty, m) == 0.0 for m in ("accuracy", "precision", "recall", "f1", "mcc"))


def test_confusion_counts_and_bad_outcome(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 0.0), (0.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    assert tuple(evaluation.confusion_counts(df).collect()[0]) == (1, 1, 2, 0)
    bad = spark.createDataFrame([(2.0, 1.0)], "label double, prediction double")
    with pytest.raises(Exception):
        evaluation.tag_outcomes(bad).collect()


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_roc_match_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 2000).astype(float)
    scores = np.round(rng.random(2000) * 0.3 + labels * 0.2, 3)  # rounding makes ties
    df = spark.createDataFrame([(float(l), float(s)) for l, s in zip(labels, scores)], "label double, probability double")
    auc = evaluation.area_under_roc(df).collect()[0].auc
    assert auc == pytest.approx(_brute_auc(labels, scores), rel=1e-12)
    roc = {r.threshold: (r.tpr, r.fpr) for r in evaluation.roc_curve(df).collect()}
    assert len(roc) == len(set(scores))
    for t in list(roc)[:50]:
        tpr = np.mean(scores[labels == 1] >= t)
        fpr = np.mean(scores[labels == 0] >= t)
        assert roc[t] == pytest.approx((tpr, fpr))


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.2), (1.0, 0.9)], "label double, probability double")
    assert evaluation.area_under_roc(df).collect()[0].auc is None


def test_auc_of_hard_predictions_is_mean_of_recall_and_specificity(spark):
    pairs = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4 + [(0.0, 1.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    auc = evaluation.area_under_roc(df, "label", "prediction").collect()[0].auc
    assert math.isclose(auc, (3 / 5 + 4 / 5) / 2)


def test_threshold_sweep_matches_counting(spark):
    rng = np.random.default_rng(9)
    labels = rng.integers(0, 2, 500).astype(float)
    scores = np.round(rng.random(500), 2)
    df = spark.createDataFrame([(float(l), float(s)) for l, s in zip(labels, scores)], "label double, probability double")
    ts = [0.0, 0.25, 0.5, 0.99, 1.0]
    rows = {r.threshold: r for r in evaluation.threshold_sweep(df, ts).collect()}
    assert sorted(rows) == ts
    for t in ts:
        pred = scores > t
        want = (int(np.sum(pred & (labels == 1))), int(np.sum(~pred & (labels == 0))),
                int(np.sum(pred & (labels == 0))), int(np.sum(~pred & (labels == 1))))
        assert (rows[t].tp, rows[t].tn, rows[t].fp, rows[t].fn) == want
    empty = spark.createDataFrame([], "label double, probability double")
    assert [tuple(r)[1:5] for r in evaluation.threshold_sweep(empty, [0.5]).collect()] == [(0, 0, 0, 0)]


def test_area_under_roc_of_very_many_rows_and_of_none(spark):
    """Class totals whose product is beyond a 64-bit integer; and an empty test set."""
    many = spark.createDataFrame([(0.1, 0, 40_000_000_000), (0.9, 20_000_000_000, 0)], "score double, pos bigint, neg bigint")
    assert evaluation.area_under_counts(many).first()["auc"] == 1.0
    empty = spark.createDataFrame([], "label double, probability double")
    assert evaluation.area_under_roc(empty).first()["auc"] is None
    assert evaluation.roc_curve(empty).count() == 0
