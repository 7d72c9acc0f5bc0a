"""The logistic fit solves its stated problem: zero gradient of mean log loss plus 0.15 * sum of squared standardised weights."""

from __future__ import annotations

import numpy as np

from cardiolens.operators.logistic import coefficient_table, fit_logistic, score_logistic


def test_fit_reaches_the_optimum_and_scores_consistently(spark):
    rng = np.random.default_rng(5)
    n, d = 3000, 4
    x = np.column_stack([rng.normal(30, 6, n), rng.integers(0, 2, n), rng.integers(1, 14, n), np.full(n, 2.0)])
    logit = -4 + 0.08 * x[:, 0] + 0.9 * x[:, 1] + 0.15 * x[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    df = spark.createDataFrame([(i, float(y[i]), [float(v) for v in x[i]]) for i in range(n)],
                               "id long, label double, features array<double>")
    model = fit_logistic(df)
    coefs = {r.term: r.coefficient for r in coefficient_table(spark, model, ["a", "b", "c", "k"]).collect()}
    w = np.array([coefs[t] for t in ["a", "b", "c", "k"]])
    b = coefs["intercept"]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    sd = x.std(axis=0, ddof=1)
    assert abs(np.mean(p - y)) < 1e-6
    grad = (x.T @ (p - y)) / n + 0.3 * w * sd**2
    assert np.all(np.abs(grad[sd > 0]) < 1e-5)
    assert w[3] == 0.0  # the constant feature gets no weight

    scored = {r.id: (r.probability, r.prediction) for r in score_logistic(model, df).collect()}
    probs = np.array([scored[i][0] for i in range(n)])
    assert np.allclose(probs, p, atol=1e-9)
    assert all((scored[i][1] == 1.0) == (scored[i][0] > 0.5) for i in range(n))
