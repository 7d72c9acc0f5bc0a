"""Calibrated risks and repaired answers against plain Python, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from cardiolens.operators.risk import adjusted_odds_ratios, fit_risk_curve, with_risk
from cardiolens.plans.repair import repair_lines
from cardiolens.plans.reports import calibrated_risk
from cardiolens.schema import FIELDS
from cardiolens.session import work_path
from cardiolens.sources.codebook import Codebook


def test_risk_curve_is_the_closest_rising_one(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.random(200), 2)
    y = (rng.random(200) < x**2).astype(float)
    scored = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y, strict=True)], "probability double, label double").repartition(4)
    places = np.unique(x)
    n, total = np.array([(x == p).sum() for p in places]), np.array([y[x == p].sum() for p in places])
    mean = lambda i, j: total[i : j + 1].sum() / n[i : j + 1].sum()
    best = [max(min(mean(i, j) for j in range(k, len(places))) for i in range(k + 1)) for k in range(len(places))]
    asked = [-1.0, *rng.random(50).tolist(), *places.tolist(), 2.0]
    found = with_risk(spark.createDataFrame([(a,) for a in asked], "probability double"), fit_risk_curve(scored)).collect()
    assert [r.risk for r in found] == pytest.approx(np.interp(asked, places, best).tolist())


def test_risk_without_calibrating_points(spark):
    scored = spark.createDataFrame([(0.5, 1.0)], "probability double, label double")
    assert with_risk(scored, fit_risk_curve(scored.limit(0))).first().risk is None


def test_calibration_is_saved_and_closer_to_the_labels(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.random() < 0.9 * (f[0] > 1)), f) for i, f in enumerate(rng.normal(size=(2000, 17)).tolist())]
    out = work_path(spark, "risk")
    found = calibrated_risk(spark, spark.createDataFrame(rows, "id long, label double, features array<double>"), out).toPandas()
    ordered = found.sort_values("probability").risk
    assert ordered.is_monotonic_increasing and ordered.between(0, 1).all()
    report = spark.read.parquet(f"{out}/report").first()
    assert report.risk_error == pytest.approx(((found.risk - found.label) ** 2).mean()) and report.risk_error < report.probability_error


def test_odds_ratios_without_points_or_contrast(spark):
    schema = "heartDisease double, smoking double, age double"
    empty = adjusted_odds_ratios(spark.createDataFrame([], schema), ["smoking"], ["age"]).first()
    assert tuple(empty) == ("smoking", 0, None, None, None, None)
    rows = [(1.0, 1.0, 3.0), (0.0, 0.0, 3.0), (1.0, 0.0, 4.0)]
    assert tuple(adjusted_odds_ratios(spark.createDataFrame(rows, schema), ["smoking"], ["age"]).first())[:4] == ("smoking", 1, None, None)


def test_answers_are_repaired(spark):
    good = dict.fromkeys(FIELDS, "No") | {"bmi": "20", "physicalHealth": "0", "mentalHealth": "0", "sleep": "8", "sex": "Male", "age": "80 or older", "race": "White", "generalHealth": "Good"}
    made_up = [
        {},
        {"smoking": " YES ", "bmi": "２1.5", "age": "80+"},  # wide digit; an age that no codebook lists
        {"diabetic": "no\u200b", "sleep": "\t7"},
        {"diabetic": "Unsure", "sex": "MALE", "race": None},
        {"bmi": "", "alcohol": "ＹＥＳ"},
    ]
    lines = spark.createDataFrame([(i, 7, *(good | r).values()) for i, r in enumerate(made_up)], "id long, batch_id long, " + ", ".join(f"{f} string" for f in good))
    out = work_path(spark, "repair")
    found = {(r.id, r.column): (r.old_code, r.new_code) for r in repair_lines(lines, Codebook.default(), out).collect()}
    assert found == {
        (1, "smoking"): (0.0, 1.0), (1, "bmi"): (None, 21.5), (2, "diabetic"): (None, 0.0), (2, "sleep"): (None, 7.0),
        (3, "sex"): (0.0, 1.0), (4, "alcohol"): (0.0, 1.0),
    }
    assert {r.id: (r.bmi, r.smoking) for r in spark.read.parquet(f"{out}/encoded").collect()} == {0: (20.0, 0.0), 1: (21.5, 1.0), 2: (20.0, 0.0)}
    assert {(r.id, r.column, r.value) for r in spark.read.parquet(f"{out}/rejected").collect()} == {(3, "diabetic", "Unsure"), (4, "bmi", "")}
