"""Choosing the logistic model's regularisation by cross-validation.

Every combination of fold and penalty is a model of its own, fitted on the rows
outside the fold. All of them are fitted together: one pass over the points
gives the loss, gradient and curvature of every model, and Newton's method needs
few passes. Tasks send back sums of fixed size (models x features squared),
which Spark adds up; no row leaves its task, and no model is fitted in one.

The models minimise what ``operators.logistic`` does: mean log loss plus half
the penalty times the squared weights of standardised features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.evaluation import area_under_roc_by

#: Newton stops when no model's expected gain in loss is above this.
TOLERANCE = 1e-14
MAX_PASSES = 60


def _batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, label, fold) of a batch of points."""
    flat = batch["features"].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1), batch["label"].to_numpy(zero_copy_only=False), batch["fold"].to_numpy(zero_copy_only=False)


def _summed(points: DataFrame, sums, size: int) -> np.ndarray:
    """The given figures of all batches added up on the cluster: sums(features, label, fold) -> array of ``size``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += sums(*_batch(batch))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size), "part": total})

    rows = points.mapInArrow(work, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    out = np.zeros(size)
    for r in rows:
        out[r["place"]] = r["part"]
    return out


def fold_moments(points: DataFrame, folds: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the points outside each fold: rows, positives, and mean and sample deviation of every feature."""

    def per_fold(values: np.ndarray, fold: np.ndarray) -> np.ndarray:
        return np.stack([values[fold == k].sum(0) for k in range(folds)])

    def first(x, y, fold):
        return np.concatenate([np.ones(len(y))[:, None], y[:, None], x], 1), fold

    sums = _summed(points, lambda x, y, fold: per_fold(*first(x, y, fold)).ravel(), folds * (width + 2)).reshape(folds, -1)
    outside = sums.sum(0) - sums
    rows, positives = outside[:, 0], outside[:, 1]
    with np.errstate(all="ignore"):
        mean = outside[:, 2:] / rows[:, None]
        centre = sums[:, 2:].sum(0) / sums[:, 0].sum()
        # Squares around the common mean, so that large values don't cancel each other out.
        squares = _summed(points, lambda x, y, fold: per_fold((x - centre) ** 2, fold).ravel(), folds * width).reshape(folds, -1)
        spread = squares.sum(0) - squares - rows[:, None] * (mean - centre) ** 2
        deviation = np.sqrt(np.maximum(spread, 0) / (rows[:, None] - 1))
    # What rounding leaves of a constant feature's spread is no deviation.
    constant = ~(deviation > 1e-12 * np.maximum(1, np.abs(mean)))
    return rows, positives, mean, np.where(constant, 0, deviation)


def _standardised(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Features in deviations from the mean (0 where there is no deviation), and a 1 for the intercept."""
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    return np.append((x - mean) * scale, np.ones((len(x), 1)), 1)


def fit_folds(points: DataFrame, folds: Sequence[int], penalties: Sequence[float], rows: np.ndarray, positives: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Weights [fold, penalty, feature + intercept] of all models at their minimum, by damped Newton steps."""
    width = mean.shape[1] + 1
    models, shape = len(folds) * len(penalties), (len(folds), len(penalties))
    ridge = np.asarray(penalties)[:, None] * np.append(np.ones(width - 1), 0)

    def figures(weights: np.ndarray):
        def sums(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
            out = []
            for k, w in zip(folds, weights, strict=True):
                use = fold != k
                z = _standardised(x[use], mean[k], deviation[k])
                for own in w:
                    score = z @ own
                    p = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
                    loss = np.logaddexp(0, score).sum() - score @ y[use]
                    out += [[loss], (p - y[use]) @ z, ((p * (1 - p))[:, None] * z).T.dot(z).ravel()]
            return np.concatenate(out)

        total = _summed(points, sums, models * (1 + width + width * width)).reshape(*shape, -1) / rows[list(folds), None, None]
        loss = total[..., 0] + (ridge * weights**2).sum(-1) / 2
        slope = total[..., 1 : 1 + width] + ridge * weights
        curve = total[..., 1 + width :].reshape(*shape, width, width) + ridge[:, :, None] * np.eye(width)
        return loss, slope, curve

    weights = np.zeros((*shape, width))
    weights[..., -1] = np.log(positives[list(folds)] / (rows[list(folds)] - positives[list(folds)]))[:, None]
    loss, slope, curve = figures(weights)
    step, length = -(np.linalg.pinv(curve, hermitian=True) @ slope[..., None])[..., 0], np.ones(shape)
    for _ in range(MAX_PASSES):
        gain = -(slope * step).sum(-1)
        if (gain <= TOLERANCE).all():
            return weights
        tried = weights + length[..., None] * step
        new_loss, new_slope, new_curve = figures(tried)
        better = new_loss <= loss + 1e-13 * np.abs(loss)
        weights, loss = np.where(better[..., None], tried, weights), np.where(better, new_loss, loss)
        slope, curve = np.where(better[..., None], new_slope, slope), np.where(better[..., None, None], new_curve, curve)
        length = np.where(better, 1, length / 2)
        step = -(np.linalg.pinv(curve, hermitian=True) @ slope[..., None])[..., 0]
    raise RuntimeError("the cross-validated models didn't settle")


def cross_validate(points: DataFrame, penalties: Sequence[float], folds: int = 5) -> DataFrame:
    """(reg_param, mean_auc, best): how well each penalty ranks points it wasn't fitted on.

    points: (label, features, fold). For each fold the models fitted on the others
    score its points; mean_auc is the plain mean of the folds' areas under ROC. A
    fold is left out when it or the rest holds one class only, and mean_auc is null
    when all are. best marks the greatest mean_auc, of equal ones the greatest
    penalty.
    """
    spark = points.sparkSession
    grid = spark.createDataFrame([(float(p),) for p in penalties], "reg_param double")
    first = points.select(F.size("features").alias("width")).first()
    width = first["width"] if first else 0
    usable: list[int] = []
    if first:
        rows, positives, mean, deviation = fold_moments(points, folds, width)
        own_rows, own_positives = rows.sum() / (folds - 1) - rows, positives.sum() / (folds - 1) - positives
        mixed = lambda n, yes: (yes > 0.5) & (n - yes > 0.5)
        usable = np.flatnonzero(mixed(rows, positives) & mixed(own_rows, own_positives)).tolist()
    if not usable:
        return grid.select("reg_param", F.lit(None).cast("double").alias("mean_auc"), F.lit(False).alias("best"))
    weights = fit_folds(points, usable, penalties, rows, positives, mean, deviation)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y, fold = _batch(batch)
            for k, w in zip(usable, weights, strict=True):
                own = fold == k
                p = 1 / (1 + np.exp(-(_standardised(x[own], mean[k], deviation[k]) @ w.T)))
                n = len(p)
                yield pa.RecordBatch.from_pydict({"fold": np.full(n * len(penalties), k), "reg_param": np.tile(np.asarray(penalties, float), n), "label": np.repeat(y[own], len(penalties)), "probability": p.ravel()})

    scored = points.mapInArrow(score, "fold long, reg_param double, label double, probability double")
    found = area_under_roc_by(scored, ["fold", "reg_param"]).groupBy("reg_param").agg(F.avg("auc").alias("mean_auc"))
    found = {r["reg_param"]: r["mean_auc"] for r in found.collect()}  # one row per penalty
    best = max(found, key=lambda p: (found[p], p))
    return spark.createDataFrame([(float(p), found[p], p == best) for p in map(float, penalties)], "reg_param double, mean_auc double, best boolean")
