"""Histograms, class balance, correlations and sketches on made-up columns."""

from __future__ import annotations

import numpy as np
import pytest

from cardiolens.operators import profiling
from cardiolens.operators.monitoring import approx_distinct_lines


def test_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 2, 3, 4]], "x double")
    rows = profiling.histogram(df, "x", 4).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [
        (0, 0.0, 1.0, 2), (1, 1.0, 2.0, 2), (2, 2.0, 3.0, 1), (3, 3.0, 4.0, 1),
    ]
    left = profiling.histogram(df, "x", 4, closed="left").orderBy("bin").collect()
    assert [r["count"] for r in left] == [1, 1, 2, 2]


def test_constant_column_and_empty_bins(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    rows = profiling.histogram(df, "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0]


def test_class_balance_always_has_both_classes(spark):
    empty = spark.createDataFrame([], "heartDisease double")
    assert {r["class"]: r["count"] for r in profiling.class_balance(empty).collect()} == {"Yes": 0, "No": 0}
    some = spark.createDataFrame([(1.0,), (0.0,), (0.0,)], "heartDisease double")
    assert {r["class"]: r["count"] for r in profiling.class_balance(some).collect()} == {"Yes": 1, "No": 2}


def test_correlations_match_numpy_and_constant_is_null(spark):
    rng = np.random.default_rng(1)
    a = rng.random(500)
    b = 3 * a + rng.random(500)
    rows = [(float(x), float(y), 2.0) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = profiling.pearson_matrix(df, ["a", "b", "c"])
    assert m[0][1] == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-12)
    assert m[0][2] is None and m[1][2] is None


def test_quantile_rank_error_is_bounded(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.gamma(2.0, 10.0, 20000), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "bmi double")
    srt = np.sort(values)
    n = len(values)
    for r in profiling.approx_quantiles(df, ["bmi"]).collect():
        lo, hi = np.searchsorted(srt, r.value, "left") + 1, np.searchsorted(srt, r.value, "right")
        target = int(np.ceil(r.q * n))
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_distinct_estimate_within_two_percent(spark):
    rows = [(1 + i % 3, f"line {i % 7000}") for i in range(30000)]
    df = spark.createDataFrame(rows, "site_id long, line string")
    exact = {s: len({f"line {i % 7000}" for i in range(30000) if 1 + i % 3 == s}) for s in (1, 2, 3)}
    for r in approx_distinct_lines(df).collect():
        assert r.lines == 10000
        assert abs(r.distinct_lines - exact[r.site_id]) <= 0.02 * exact[r.site_id]


def test_duplicate_groups_treat_equal_numbers_as_equal(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (5, 1.0, 2.0), (3, 1.0, 2.0), (4, 0.0, 2.0)], "id long, heartDisease double, bmi double")
    rows = profiling.duplicate_groups(df, ["heartDisease", "bmi"]).collect()
    assert [(r.first_id, r.points, list(r.ids), r.label) for r in rows] == [(1, 3, [1, 3, 5], 1.0)]


def test_kth_smallest_matches_sorting(spark):
    from pyspark.sql import functions as F

    from cardiolens.operators.ranks import kth_smallest, lower_median

    rng = np.random.default_rng(4)
    # Group 1 holds most rows, with long runs of repeated values; group 3 has one row.
    rows = [(1, float(v)) for v in np.round(rng.exponential(5.0, 6000), 1)]
    rows += [(1, 7.0)] * 3000 + [(2, float(v)) for v in rng.normal(0, 1, 301)] + [(3, 4.5), (3, None)]
    df = spark.createDataFrame(rows, "g long, x double")
    med = {r.g: (r.n, r.kth) for r in lower_median(df, "g", "x", buckets=16).collect()}
    for g in (1, 2, 3):
        vals = sorted(x for gg, x in rows if gg == g and x is not None)
        assert med[g] == (len(vals), vals[(len(vals) + 1) // 2 - 1])
    firsts = {r.g: r.kth for r in kth_smallest(df, "g", "x", F.lit(1)).collect()}
    assert firsts == {g: min(x for gg, x in rows if gg == g and x is not None) for g in (1, 2, 3)}
    beyond = {r.g: r.kth for r in kth_smallest(df, "g", "x", F.col("n") + 1).collect()}
    assert beyond == {1: None, 2: None, 3: None}
