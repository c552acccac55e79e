"""L2 logistic regressions of many penalties and folds, fitted together by Newton's method.

Every pass over the rows gives the loss, gradient and curvature of all models at
once, so nine models cost as many jobs as one. Tasks add up their own rows and
send one matrix a model; the solver on the driver sees only those sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A model is done when no weight moves further in a step.
TOLERANCE = 1e-7
MAX_PASSES = 100
#: Curvature is a square matrix; wider inputs are better served by gradient methods.
MAX_FEATURES = 500


def _sums(points: np.ndarray, rows: np.ndarray, labels: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Per model: gradient and curvature of the summed log-loss, with the loss in the last column's first cell."""
    odds = rows @ points.T
    chance = 0.5 * (1 + np.tanh(odds / 2))
    loss = (np.logaddexp(0, odds) - labels[:, None] * odds) * used
    gradient = ((chance - labels[:, None]) * used).T @ rows
    bend = chance * (1 - chance) * used
    out = np.zeros((len(points), rows.shape[1], rows.shape[1] + 2))
    for i in range(len(points)):
        out[i, :, 2:] = (rows * bend[:, i : i + 1]).T @ rows
    out[:, :, 1] = gradient
    out[:, 0, 0] = loss.sum(axis=0)
    return out


def _pass(data: DataFrame, points: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """The sums of all rows at the models' current weights."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), points.shape[1], points.shape[1] + 2))
        for batch in batches:
            if batch.num_rows:
                labels, folds = batch.column(1).to_numpy(), batch.column(2).to_numpy()
                rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                total += _sums(points, rows, labels, folds[:, None] != left_out)
        models = pa.array(np.arange(len(points)))
        part = pa.array(np.full(len(points), TaskContext.get().partitionId()))
        yield pa.RecordBatch.from_arrays([models, part, pa.array([m.tobytes() for m in total])], ["model", "part", "sums"])

    def added(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")  # always in the same order, so that equal input gives equal weights
        total = sum(np.frombuffer(s.as_buffer()) for s in group["sums"])
        return pa.table({"model": group["model"][:1], "sums": pa.array([total.tobytes()])})

    found = data.mapInArrow(read, "model bigint, part bigint, sums binary").groupBy("model").applyInArrow(added, "model bigint, sums binary")
    return np.stack([np.frombuffer(r["sums"]) for r in sorted(found.collect())]).reshape(len(points), points.shape[1], -1)


def fit_logistics(rows: DataFrame, label: str, fits: list[tuple[float, int | None]], features: str = "features", fold: str = "fold") -> np.ndarray:
    """Weights of each (C, left-out fold), intercept first: the least of C * sum(log-loss) + |w|^2 / 2.

    Rows of the left-out fold don't count; None leaves out none. The intercept
    is not penalised. Every model takes Newton steps, halved while they don't
    lower its loss.
    """
    data = rows.select(vector_to_array(features).alias("x"), F.col(label).cast("double"), F.coalesce(F.col(fold), F.lit(-1)).cast("bigint"))
    width = data.select(F.max(F.size("x"))).first()[0]
    if width is None:
        raise ValueError("no rows to fit a logistic regression on")
    factor = np.array([c for c, _ in fits])
    left_out = np.array([-2 if k is None else k for _, k in fits])
    penalised = np.r_[0.0, np.ones(width)]
    best, trial = np.zeros((2, len(fits), width + 1))
    lowest, step = np.full(len(fits), np.inf), np.zeros_like(best)
    active = np.arange(len(fits))
    for _ in range(MAX_PASSES):
        for i, sums in zip(active, _pass(data, trial[active], left_out[active])):
            loss = factor[i] * sums[0, 0] + (penalised * trial[i] ** 2).sum() / 2
            if loss <= lowest[i]:
                best[i], lowest[i] = trial[i], loss
                gradient = factor[i] * sums[:, 1] + penalised * trial[i]
                step[i] = -np.linalg.lstsq(factor[i] * sums[:, 2:] + np.diag(penalised), gradient, rcond=None)[0]
            else:
                step[i] /= 2
            trial[i] = best[i] + step[i]
        active = active[np.abs(step[active]).max(axis=1) > TOLERANCE]
        if not len(active):
            break
    return best


def logistic_probabilities(rows: DataFrame, weights: np.ndarray, features: str = "features"):
    """One column with each model's probability of class 1, as an array."""
    x = vector_to_array(features)
    scores = []
    for own in weights:
        terms = F.zip_with(x, F.lit([float(w) for w in own[1:]]), lambda a, b: a * b)
        scores.append(1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(own[0])), lambda total, term: total + term))))
    return F.array(*scores)
