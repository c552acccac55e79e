"""K-means segmentation of customers on standardised RFM.

All seeded starts advance together: one aggregation by start and cluster moves
every start's centres a step. Starts are seeded like k-means++, each next centre
drawn with a chance that follows the squared distance to the centres so far; the
draws are hashes of customer and start, so a seed always gives the same result.
The start with the lowest within-cluster sum of squares is kept and polished
until it is a fixed point: every customer is nearest (ties to the lower id) to
the mean of its own cluster. Clusters are finally numbered by ascending mean
recency, then ascending mean frequency.

Only the starts' centres (k x 3 numbers each) ever reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.operators.segments import RFM, RfmScaling, fit_scaling, nearest_center, with_clusters, segmentable
from riskbeam.session import ensure_checkpoint_dir, materialize

log = logging.getLogger(__name__)

ROWS_PER_TASK = 50_000
#: A start stands still once no coordinate of its centres moves further.
TOLERANCE = 1e-4

Centers = list[tuple[int, tuple[float, float, float]]]


@dataclass(frozen=True)
class RfmSegmentation:
    """Fitted segmentation: scaling, centres in scaled units (renumbered), cost."""

    scaling: RfmScaling
    centers_scaled: Centers
    cost: float

    def centers_rfm(self) -> Centers:
        return [(cid, self.scaling.unscale_point(p)) for cid, p in self.centers_scaled]

    def with_clusters(self, rfm: DataFrame) -> DataFrame:
        """``rfm`` with cluster and distance (scaled units), NULL without a latest time."""
        return with_clusters(rfm, self.centers_scaled, self.scaling, centers_in_rfm_units=False)


def _scaled_points(rfm: DataFrame, scaling: RfmScaling) -> DataFrame:
    cols = [F.coalesce(scaling.scaled(c), F.lit(0.0)).alias(f"z_{c}") for c in RFM]
    return segmentable(rfm).select("CustomerId", *cols)


def _means(points: DataFrame, centers: Centers) -> tuple[Centers, dict[int, int]]:
    """Means of the points nearest to each centre, and cluster sizes."""
    nearest = nearest_center([F.col(f"z_{c}") for c in RFM], centers)
    rows = (
        points.select(nearest["cluster"].alias("cluster"), *[f"z_{c}" for c in RFM])
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"z_{c}").alias(c) for c in RFM])
        .collect()
    )
    found = {int(r["cluster"]): (float(r["recency"]), float(r["frequency"]), float(r["monetary"])) for r in rows}
    sizes = {int(r["cluster"]): int(r["n"]) for r in rows}
    # An emptied cluster keeps its previous centre.
    return [(cid, found.get(cid, p)) for cid, p in centers], sizes


def _moved(points: DataFrame, old: Centers, new: Centers) -> int:
    a = nearest_center([F.col(f"z_{c}") for c in RFM], old)["cluster"]
    b = nearest_center([F.col(f"z_{c}") for c in RFM], new)["cluster"]
    return points.where(a != b).count()


def _cost(points: DataFrame, centers: Centers) -> float:
    d = nearest_center([F.col(f"z_{c}") for c in RFM], centers)["distance"]
    return float(points.agg(F.sum(d * d)).first()[0] or 0.0)


def polish(points: DataFrame, centers: Centers) -> Centers:
    """Exact Lloyd steps until assignments stop changing; returns member means.

    Every step lowers the cost or keeps the assignment, so it always ends.
    """
    current = centers
    while True:
        means, _sizes = _means(points, current)
        if _moved(points, current, means) == 0:
            return means
        current = means


def renumber(points: DataFrame, centers: Centers) -> Centers:
    """Number clusters by ascending mean recency, then ascending mean frequency."""
    order = sorted(centers, key=lambda c: (c[1][0], c[1][1], c[0]))
    return [(new_id, p) for new_id, (_, p) in enumerate(order)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the final steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _squares(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of points to the centres of several starts: (starts, centres, points)."""
    return ((rows - centers[:, :, None]) ** 2).sum(axis=-1)


def _batches(points: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to the ids and coordinates of each batch of points.

    Centres travel with the task instead of standing in the query, so that
    every step runs the same compiled plan.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            if batch.num_rows:
                ids, *coords = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in run(ids, np.stack(coords, axis=1))], names)

    return points.select("CustomerId", *(f"z_{c}" for c in RFM)).mapInArrow(read, schema)


def _seed_centers(points: DataFrame, k: int, seed: int, starts: int) -> np.ndarray:
    """The first centres of every start, one pass for each of the ``k``.

    The least -ln(u) / weight over all points, with u drawn evenly from 0 to 1,
    picks a point with a chance in proportion to its weight.
    """
    centers = np.empty((starts, 0, len(RFM)))
    for step in range(k):

        def picks(ids: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
            numbers = np.arange(starts, dtype=np.int64)
            mixed = _mixed(_mixed(ids.astype(np.uint64)) + _mixed((numbers + seed).astype(np.uint64) * np.uint64(k) + np.uint64(step))[:, None])
            wait = -np.log(((mixed >> np.uint64(12)).astype(float) + 0.5) / 2**52)
            weight = _squares(rows, centers).min(axis=1) if step else np.ones((starts, len(rows)))
            wait = np.divide(wait, weight, out=np.full_like(wait, np.inf), where=weight > 0)
            first = np.lexsort((np.broadcast_to(ids, wait.shape), wait), axis=-1)[:, 0]
            return [numbers, wait[numbers, first], ids[first], *rows[first].T]

        found = _batches(points, picks, "start bigint, wait double, id bigint, x double, y double, z double")
        best = found.groupBy("start").agg(F.min(F.struct("wait", "id", "x", "y", "z")).alias("best")).collect()
        centers = np.concatenate([centers, [[tuple(r["best"])[2:]] for r in sorted(best)]], axis=1)
    return centers


def _step(points: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One Lloyd step of several starts: their new centres, and the cost of the old ones."""
    starts, k, _ = centers.shape

    def sums(ids: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        squares = _squares(rows, centers)
        nearest = squares.argmin(axis=1) + np.arange(starts)[:, None] * k  # the lower id wins a tie

        def total(weights: np.ndarray | float) -> np.ndarray:
            return np.bincount(nearest.ravel(), np.broadcast_to(weights, nearest.shape).ravel(), starts * k)

        return [np.arange(starts * k), total(1.0), total(squares.min(axis=1)), *(total(c) for c in rows.T)]

    found = _batches(points, sums, "cluster bigint, n double, cost double, x double, y double, z double")
    rows = found.groupBy("cluster").agg(*(F.sum(c) for c in ("n", "cost", "x", "y", "z"))).collect()
    n, cost, *coords = np.array([tuple(r)[1:] for r in sorted(rows)]).T
    means = np.stack(coords, axis=1) / np.maximum(n, 1)[:, None]
    # An emptied cluster keeps its previous centre.
    moved = np.where(n[:, None] > 0, means, centers.reshape(-1, len(RFM)))
    return moved.reshape(centers.shape), cost.reshape(starts, k).sum(axis=1)


def fit_rfm_kmeans(rfm: DataFrame, k: int = 3, seed: int = 42, starts: int = 10, max_iter: int = 300) -> RfmSegmentation:
    """Best of ``starts`` seeded starts, advanced together and polished to a fixed point."""
    ensure_checkpoint_dir(rfm.sparkSession)
    scaling = fit_scaling(rfm)
    points = materialize(_scaled_points(rfm, scaling))
    customers = points.count()
    if not customers:
        raise ValueError("no customer has a valid transaction time to segment by")
    # Many short steps follow: no more tasks than the points are worth.
    points = points.coalesce(-(-customers // ROWS_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = _seed_centers(points, k, seed, starts)
        costs, moving = np.full(starts, np.inf), np.arange(starts)
        for _ in range(max_iter):
            moved, costs[moving] = _step(points, centers[moving])
            far = np.abs(moved - centers[moving]).max(axis=(1, 2)) > TOLERANCE
            centers[moving] = moved
            moving = moving[far]
            if not len(moving):
                break
        # Lowest cost wins; the earlier start wins a tie.
        best = [(i, tuple(map(float, c))) for i, c in enumerate(centers[int(costs.argmin())])]
        fixed = renumber(points, polish(points, best))
        return RfmSegmentation(scaling=scaling, centers_scaled=fixed, cost=_cost(points, fixed))
    finally:
        points.unpersist()
