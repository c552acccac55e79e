"""Random forests and boosted trees for two classes, grown level by level over all rows.

Feature values are replaced once by the number of their bin, one byte each, and
kept in blocks of rows. A pass over the blocks sums the targets by node, feature
and bin; tasks send only these sums, and the best split of every node is found
where the sums of a tree meet. Targets are rounded to multiples of 2^-17, so that
all sums are exact and a model doesn't depend on how its rows are spread.

Splits, leaves and boosting follow MLlib's RandomForestClassifier and
GBTClassifier, and a fitted model is one of theirs: it scores, explains and saves
itself in the usual way.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.session import fresh_dir

BINS = 32
#: Features are counted together as long as their bins have no more combinations than this.
CELLS = BINS * BINS
#: Points that describe the values of a feature in one partition; fewer distinct values are kept as they are.
SUMMARY_POINTS = 2048
#: Rows of a block: few enough for exact sums of counts and targets in one number.
BLOCK_ROWS, SLICE_ROWS = 50_000, 10_000
TASK_BLOCKS = 5
COUNT, STEP = 2.0**18, 2.0**17
#: Bytes of sums that a task holds at once for the trees of a forest.
SUM_BYTES = 64 << 20
#: Sums of all tasks that are small enough to be added up without a shuffle.
DIRECT_BYTES = 4 << 20
#: Boosted scores are added up anew from the rows after this many rounds, which keeps their history short.
RESTART = 20

NODE = np.dtype([("feature", "i4"), ("cut", "i4"), ("gain", "f8"), ("rows", "f8"), ("total", "f8")])
NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


# ------------------------------------------------------------------- binning


def _summary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct finite values with their counts, or as many evenly spaced ones that stand for their neighbours."""
    values, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    if len(values) <= SUMMARY_POINTS:
        return values, counts
    ends = np.cumsum(counts)
    kept = np.unique(np.searchsorted(ends, np.linspace(0, ends[-1], SUMMARY_POINTS + 1)[1:]).clip(max=len(ends) - 1))
    return values[kept], np.diff(ends[kept], prepend=0)


def _thresholds(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Midpoints that part the rows into about equal bins, or all midpoints of few values."""
    values, own = np.unique(values, return_inverse=True)
    between = (values[:-1] + values[1:]) / 2
    if len(between) < BINS:
        return between
    ends = np.cumsum(np.bincount(own, counts))
    stride = target = ends[-1] / BINS
    found = []
    for i in range(1, len(values)):
        if abs(ends[i - 1] - target) < abs(ends[i] - target):
            found.append(between[i - 1])
            target += stride
    return np.array(found[: BINS - 1])


def fit_thresholds(features: DataFrame) -> list[np.ndarray]:
    """The bin borders of each feature, from all rows of the array column ``x``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b.column("x").flatten().to_numpy().reshape(b.num_rows, -1) for b in batches if b.num_rows]
        for i, values in enumerate(np.concatenate(rows).T if rows else ()):
            points, counts = _summary(values)
            yield pa.RecordBatch.from_pydict({"feature": np.full(len(points), i), "value": points, "n": counts})

    def merged(group: pa.Table) -> pa.Table:
        found = _thresholds(group["value"].to_numpy(), group["n"].to_numpy())
        return pa.table({"feature": group["feature"][:1], "borders": pa.array([found], pa.list_(pa.float64()))})

    points = features.select("x").mapInArrow(read, "feature bigint, value double, n bigint")
    found = {r[0]: np.array(r[1], float) for r in points.groupBy("feature").applyInArrow(merged, "feature bigint, borders array<double>").collect()}
    width = features.select(F.max(F.size("x"))).first()[0]
    if width is None:
        raise ValueError("no rows to grow trees on")
    return [found.get(i, np.empty(0)) for i in range(width)]


def _binned(batch: pa.RecordBatch, borders: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, by feature and row."""
    x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.stack([np.searchsorted(b, x[:, i]).astype(np.uint8) for i, b in enumerate(borders)])


def _blocks(rows: DataFrame, borders: list[np.ndarray]) -> RDD:
    """(bins by feature and row, labels as -1 or 1, mixed row ids, folds) of blocks of rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def block() -> pa.RecordBatch:
            joined = [np.concatenate(part, axis=-1).tobytes() for part in zip(*waiting)]
            waiting.clear()
            return pa.RecordBatch.from_pydict({name: pa.array([part]) for name, part in zip(("bins", "labels", "ids", "folds"), joined)})

        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                labels = np.where(batch.column("y").to_numpy() > 0, 1.0, -1.0)
                waiting.append((_binned(batch, borders), labels, batch.column("id").to_numpy(), batch.column("fold").to_numpy()))
                if sum(len(w[1]) for w in waiting) >= BLOCK_ROWS:
                    yield block()
        if waiting:
            yield block()

    def arrays(row) -> tuple[np.ndarray, ...]:
        labels = np.frombuffer(row["labels"])
        return np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels)), labels, np.frombuffer(row["ids"], np.uint64), np.frombuffer(row["folds"], np.int32)

    found = rows.mapInArrow(read, "bins binary, labels binary, ids binary, folds binary").rdd.map(arrays)
    parts = found.getNumPartitions()
    # Fewer tasks send fewer sums, but all cores should have one.
    each = min(TASK_BLOCKS, -(-parts // rows.sparkSession.sparkContext.defaultParallelism))
    return found.coalesce(-(-parts // each))


# ------------------------------------------------------------------- growing


def _reached(tree: np.ndarray, bins: np.ndarray, levels: int, place: np.ndarray | None = None) -> np.ndarray:
    """The node where each row, or each one in ``place``, stands after ``levels`` splits; the children of node i are 2i + 1 and 2i + 2."""
    own, split = np.arange(len(tree)), tree["gain"] > 0
    place = np.arange(bins.shape[1]) if place is None else place
    left = np.where(split, 2 * own + 1, own)
    start = np.where(split, tree["feature"], 0).astype(np.int64) * bins.shape[1]
    cut = np.where(split, tree["cut"], BINS).astype(np.uint8)
    node = np.zeros(len(place), np.int64)
    for _ in range(levels):
        node = left.take(node) + (bins.ravel().take(start.take(node) + place) > cut.take(node))
    return node


def _bundles(sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of features that are counted together, given how many bins each has.

    A group is the factor of each feature in the number of a combination, the
    places of the features' bins among all, and the combinations that each bin is in.
    """
    groups: list[list[int]] = []
    for i in np.argsort(sizes, kind="stable"):
        if groups and math.prod(sizes[j] for j in groups[-1]) * sizes[i] <= CELLS:
            groups[-1].append(i)
        else:
            groups.append([i])
    found = []
    for own in groups:
        factors, step = np.zeros(len(sizes), np.uint16), 1
        places, marks = [], []
        for i in own:
            digit = np.arange(CELLS) // step % sizes[i]
            marks.append(digit[:, None] == np.arange(sizes[i]))
            places.append(i * BINS + np.arange(sizes[i]))
            factors[i], step = step, step * sizes[i]
        found.append((factors, np.concatenate(places), np.concatenate(marks, axis=1).astype(float)))
    return found


def _combinations(bins: np.ndarray, bundles: list[tuple]) -> list[np.ndarray]:
    """The number of each row's combination of bins in every group of features."""
    return [sum(bins[i] * factors[i] for i in np.flatnonzero(factors)) for factors, _, _ in bundles]


def _standing(bins: np.ndarray, weights: np.ndarray, tree: np.ndarray, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that count for ``nodes``, the place of each one's node among them, and their weights."""
    slots, place = np.full(len(tree), -1), np.flatnonzero(weights)
    slots[nodes] = np.arange(len(nodes))
    slot = slots.take(_reached(tree, bins, level, place))
    if len(nodes) < 2**level:
        used = np.flatnonzero(slot >= 0)
        slot, place = slot.take(used), place.take(used)
    return place, slot, weights.take(place)


def _parted(both: np.ndarray) -> np.ndarray:
    counts = np.rint(both / COUNT)
    return np.stack([counts, both - counts * COUNT])


def _chosen_sums(bins: np.ndarray, weights: np.ndarray, tree: np.ndarray, level: int, nodes: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Row counts and target sums by feature, node and bin; ``choice`` names the features of each node."""
    place, slot, weights = _standing(bins, weights, tree, level, nodes)
    first, found = slot * BINS, []
    for features in choice.T:
        own = bins.ravel().take((features * bins.shape[1]).take(slot) + place)
        found.append(np.bincount(first + own, weights, len(nodes) * BINS))
    return _parted(np.stack(found).reshape(len(found), -1, BINS))


def _all_sums(
    bins: np.ndarray, combinations: list[np.ndarray], bundles: list[tuple], weights: np.ndarray, tree: np.ndarray, level: int, nodes: np.ndarray
) -> np.ndarray:
    """Row counts and target sums of all features by feature, node and bin."""
    place, slot, used = _standing(bins, weights, tree, level, nodes)
    first, found = slot * CELLS, np.zeros((len(nodes), len(bins) * BINS))
    for own, (_, places, marks) in zip(combinations, bundles):
        own = own if len(place) == len(weights) else own.take(place)
        found[:, places] = np.bincount(first + own, used, len(nodes) * CELLS).reshape(-1, CELLS) @ marks
    return _parted(found.reshape(len(nodes), -1, BINS).transpose(1, 0, 2))


def _best_splits(sums: np.ndarray) -> np.ndarray:
    """Per node: place of the feature, cut, gain, rows, target sum, and both of the left side."""
    left = np.cumsum(sums.transpose(0, 2, 1, 3), axis=-1)
    whole = left[:, :, :1, -1:]
    (n, s), (rest, other), (rows, total) = left, whole - left, whole
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n > 0) & (rest > 0), (s * s / n + other * other / rest - total * total / rows) / rows, 0.0)
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    node, (place, cut) = np.arange(len(gain)), np.divmod(best, BINS)
    return np.stack([place, cut, gain[node, place, cut], rows[:, 0, 0], total[:, 0, 0], n[node, place, cut], s[node, place, cut]], axis=1)


def _grow(depths: list[int], best: Callable) -> list[np.ndarray]:
    """Grow a tree of each depth together, level by level.

    ``best(level, grown, growing)`` gives the best splits of the nodes that each tree in ``growing`` names.
    """
    grown = [np.zeros(2 ** (depth + 1) - 1, NODE) for depth in depths]
    growing = {t: np.zeros(1, np.int64) for t in range(len(depths))}
    for level in range(max(depths)):
        now, growing = growing, {}
        for t, splits in best(level, grown, now) if now else ():
            nodes, tree, (gain, rows, total, n, s) = now[t], grown[t], splits[:, 2:].T
            tree["feature"][nodes], tree["cut"][nodes] = splits[:, :2].astype(int).T
            tree["rows"][nodes], tree["total"][nodes] = rows, total
            tree["gain"][nodes] = np.where(gain > 1e-12, gain, 0.0)
            for child, own, part in ((1, n, s), (2, rows - n, total - s)):
                tree["rows"][2 * nodes + child], tree["total"][2 * nodes + child] = own, part
            split = nodes[gain > 1e-12]
            after = np.sort(np.concatenate([2 * split + 1, 2 * split + 2]))
            # Rows of one class, or a single row, can't be parted any better.
            after = after[np.abs(tree["total"][after]) < tree["rows"][after]]
            if len(after) and level + 1 < depths[t]:
                growing[t] = after
    return grown


def _merged(sums: RDD, trees: int) -> RDD:
    tasks = sums.getNumPartitions()
    return sums.reduceByKey(np.add, min(trees, tasks)) if tasks > 1 else sums


def _splits_by_choice(blocks: RDD, weigh: Callable, choose: Callable) -> Callable:
    """Splits for trees whose nodes may each use the features that ``choose(tree, level)`` names.

    ``weigh(block, tree)`` gives each row's count times (target + COUNT).
    """

    def summed(level: int, work: dict[int, tuple]) -> RDD:
        def read(partition: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
            own = list(partition)
            for t, (tree, nodes, choice) in work.items() if own else ():
                yield t, sum(_chosen_sums(b[0], weigh(b, t), tree, level, nodes, choice) for b in own)

        return _merged(blocks.mapPartitions(read), len(work))

    def best(level: int, grown: list[np.ndarray], growing: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        work = [(t, nodes, choose(t, level)[nodes - 2**level + 1]) for t, nodes in growing.items()]
        while work:
            size, now = 0, {}
            while work and (not now or size < SUM_BYTES):
                t, nodes, choice = work.pop()
                now[t] = grown[t], nodes, choice
                size += choice.size * BINS * 16
            for t, splits in summed(level, now).mapValues(_best_splits).collect():
                choice = now[t][2]
                splits[:, 0] = choice[np.arange(len(choice)), splits[:, 0].astype(int)]
                yield t, splits

    return best


def _splits_by_sibling(blocks: RDD, weigh: Callable, bundles: list[tuple]) -> Callable:
    """Splits for trees whose nodes use all features: of two siblings the smaller one is summed, the other is the rest of their parent."""
    last: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def summed(level: int, work: dict[int, tuple]) -> RDD:
        def read(partition: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
            own = [(b, _combinations(b[0], bundles)) for b in partition]
            for t, (tree, nodes) in work.items() if own else ():
                yield t, sum(_all_sums(b[0], c, bundles, weigh(b, t), tree, level, nodes) for b, c in own)

        sums, width = blocks.mapPartitions(read), len(bundles[0][0])
        size = sum(len(nodes) for _, nodes in work.values()) * width * BINS * 16
        return sums if size * blocks.getNumPartitions() <= DIRECT_BYTES else _merged(sums, len(work))

    def best(level: int, grown: list[np.ndarray], growing: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        work = {}
        for t, nodes in growing.items():
            if level:
                left = np.unique(nodes - 1 + nodes % 2)
                nodes = left + (grown[t]["rows"][left + 1] < grown[t]["rows"][left])
            work[t] = grown[t], nodes
        found: dict[int, np.ndarray] = {}
        for t, own in summed(level, work).collect():
            found[t] = found[t] + own if t in found else own
        for t, own in found.items():
            nodes = work[t][1]
            if level:
                above, whole = last[t]
                rest = whole[:, :, np.searchsorted(above, (nodes - 1) // 2)] - own
                nodes = np.concatenate([nodes, nodes - 1 + 2 * (nodes % 2)])
                order = nodes.argsort()
                nodes, own = nodes[order], np.concatenate([own, rest], axis=2)[:, :, order]
            last[t] = nodes, own
            yield t, _best_splits(own[:, :, np.searchsorted(nodes, growing[t])])

    return best


# -------------------------------------------------------------------- models


def _bootstrap_table() -> np.ndarray:
    """How often a row is drawn, by 16 random bits: Poisson with mean 1."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(chances, (np.arange(65536) + 0.5) / 65536).astype(float)


@dataclass(frozen=True)
class TreeClassifier:
    """Fits ``trees`` trees of ``depth`` levels: boosted ones if ``rate`` is given, else a forest."""

    trees: int
    depth: int
    label: str
    key: str
    rate: float | None = None
    seed: int = 42
    features: str = "features"

    def fit(self, rows: DataFrame) -> GBTClassificationModel | RandomForestClassificationModel:
        return self.fit_part(rows, self.trees, self.depth)

    def fit_part(self, rows: DataFrame, trees: int, depth: int) -> GBTClassificationModel | RandomForestClassificationModel:
        """The model of the first ``trees`` trees; those of a forest can be cut at a lower ``depth``."""
        grown, borders = self._grown(self._inputs(rows, F.lit(-1)), [(self.depth, None)])
        return self._model(grown[0][:trees], depth, borders)

    def held_out_chances(
        self, rows: DataFrame, sizes: list[tuple[int, int]], folds: int, fold: str = "fold", refit: bool = False
    ) -> tuple[DataFrame, Callable | None]:
        """candidate, fold, label and probability of every row, from models fitted on the other folds.

        A candidate is a place in ``sizes``, which name (trees, depth). All models
        are grown in the same passes, and smaller ones are parts of larger ones.
        With ``refit``, so are those fitted on all rows; the function that comes
        along gives the one of a (trees, depth).
        """
        inputs, boosted = self._inputs(rows, F.col(fold)), self.rate is not None
        depths = sorted({d for _, d in sizes}) if boosted else [self.depth]
        fits = [(d, k) for d in depths for k in range(folds)]
        grown, borders = self._grown(inputs, fits + [(d, None) for d in depths if refit])
        models, whole = dict(zip(fits, grown)), dict(zip(depths, grown[len(fits) :]))

        def refitted(trees: int, depth: int) -> GBTClassificationModel | RandomForestClassificationModel:
            return self._model(whole[depth if boosted else self.depth][:trees], depth, borders)

        def chance(bins: np.ndarray, trees: int, depth: int, left_out: int) -> np.ndarray:
            own = models[depth if boosted else self.depth, left_out][:trees]
            weights = [self._weight(i) if boosted else 1 / trees for i in range(trees)]
            score = sum(w * _means(t).take(_reached(t, bins, depth)) for w, t in zip(weights, own))
            return (1 + (np.tanh(score) if boosted else score)) / 2

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(folds):
                    own = batch.filter(pa.array(batch.column("fold").to_numpy() == k))
                    bins = _binned(own, borders) if own.num_rows else None
                    for i, size in enumerate(sizes if own.num_rows else ()):
                        columns = [np.full(own.num_rows, i), own.column("fold"), own.column("y"), chance(bins, *size, k)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["candidate", "fold", "label", "chance"])

        return inputs.mapInArrow(read, "candidate bigint, fold int, label double, chance double"), refitted if refit else None

    def _inputs(self, rows: DataFrame, fold: Column) -> DataFrame:
        row_id = F.xxhash64(F.lit(self.seed), self.key)
        return rows.select(vector_to_array(self.features).alias("x"), F.col(self.label).cast("double").alias("y"), row_id.alias("id"), fold.cast("int").alias("fold"))

    def _grown(self, inputs: DataFrame, fits: list[tuple[int, int | None]]) -> tuple[list[list[np.ndarray]], list[np.ndarray]]:
        """The trees of each (depth, left-out fold), and the bin borders."""
        borders = fit_thresholds(inputs)
        blocks = _blocks(inputs, borders).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return (self._forests if self.rate is None else self._boosted)(blocks, [len(b) + 1 for b in borders], fits), borders
        finally:
            blocks.unpersist()

    def _forests(self, blocks: RDD, sizes: list[int], fits: list[tuple[int, int | None]]) -> list[list[np.ndarray]]:
        drawn, trees, width = _bootstrap_table(), self.trees, len(sizes)
        odd = np.random.default_rng(self.seed).integers(0, 2**63, trees, np.uint64) * np.uint64(2) + np.uint64(1)

        def weigh(block: tuple, tree: int) -> np.ndarray:
            times = drawn.take((block[2] * odd[tree % trees] >> np.uint64(48)).astype(np.int64))
            return times * (block[1] + COUNT) * (block[3] != fits[tree // trees][1])

        def choose(tree: int, level: int) -> np.ndarray:
            order = np.random.default_rng([self.seed, tree % trees, level]).random((2**level, width)).argsort(axis=1)
            return order[:, : math.ceil(math.sqrt(width))]

        grown = _grow([depth for depth, _ in fits for _ in range(trees)], _splits_by_choice(blocks, weigh, choose))
        return [grown[i * trees : (i + 1) * trees] for i in range(len(fits))]

    def _boosted(self, blocks: RDD, sizes: list[int], fits: list[tuple[int, int | None]]) -> list[list[np.ndarray]]:
        rounds: list[list[np.ndarray]] = []
        bundles = _bundles(sizes)

        def scored(new: list[tuple[float, list[np.ndarray]]]) -> Callable:
            def add(block: tuple) -> tuple:
                bins, labels, _, folds, *before = block
                scores = before[0].copy() if before else np.zeros((len(fits), len(labels)))
                for weight, trees in new:
                    for score, tree, (depth, _) in zip(scores, trees, fits):
                        score += weight * _means(tree).take(_reached(tree, bins, depth))
                return bins, labels, None, folds, scores

            return add

        def aimed(block: tuple) -> tuple:
            """The bins and, for each fit, a quarter of the log-loss gradient, which lies between -1 and 1; -COUNT for rows left out."""
            bins, labels, _, folds, scores = block
            targets = np.rint(labels * (1 - np.tanh(labels * scores)) / 2 * STEP) / STEP
            return bins, np.where(np.stack([folds != k for _, k in fits]), targets, -COUNT).astype(np.float32)

        def grow(rows: RDD, weigh: Callable) -> list[np.ndarray]:
            return _grow([depth for depth, _ in fits], _splits_by_sibling(rows, weigh, bundles))

        state = blocks
        for i in range(self.trees):
            if not i:
                rounds.append(grow(blocks, lambda block, t: (block[1] + COUNT) * (block[3] != fits[t][1])))
                continue
            before, anew = state, i % RESTART == 0
            new = [(self._weight(k), rounds[k]) for k in range(0 if anew else i - 1, i)]
            state = (blocks if anew else before).map(scored(new)).persist(StorageLevel.MEMORY_AND_DISK)
            # Every level reads the rows again, so scores are kept apart from them.
            targets = state.map(aimed).persist(StorageLevel.MEMORY_AND_DISK)
            rounds.append(grow(targets, lambda block, t: block[1][t].astype(float) + COUNT))
            targets.unpersist()
            if before is not blocks:
                before.unpersist()
        if state is not blocks:
            state.unpersist()
        return [list(own) for own in zip(*rounds)]

    def _weight(self, tree: int) -> float:
        """What a boosted tree's mean targets count: the first learns the labels, later ones a quarter of the gradient."""
        return 4 * self.rate if tree else 1.0

    def _model(self, grown: list[np.ndarray], depth: int, borders: list[np.ndarray]):
        """The trees as a model of MLlib, handed over in the form in which it saves its models."""
        spark, boosted = SparkSession.active(), self.rate is not None
        kind = "GBTClassificationModel" if boosted else "RandomForestClassificationModel"
        single = "regression.DecisionTreeRegressionModel" if boosted else "classification.DecisionTreeClassificationModel"
        impurity = "variance" if boosted else "gini"

        def described(name: str, **more) -> str:
            known = {"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
            params = {"featuresCol": self.features, "labelCol": self.label, "impurity": impurity, "maxDepth": depth}
            uid = f"{name.rpartition('.')[2]}_{uuid.uuid4().hex[:12]}"
            return json.dumps(known | {"uid": uid, "paramMap": params, "defaultParamMap": {}, "numFeatures": len(borders), "numClasses": 2} | more)

        path = fresh_dir(spark, "grown-trees")
        nodes = [(t, node) for t, tree in enumerate(grown) for node in _described_nodes(tree, depth, borders, 4.0 if boosted and t else 1.0, boosted)]
        spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/data")
        trees = [(t, described(single), self.rate if boosted and t else 1.0) for t in range(len(grown))]
        spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        whole = described(f"classification.{kind}", numTrees=len(grown))
        spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        return (GBTClassificationModel if boosted else RandomForestClassificationModel).load(path)


def _means(tree: np.ndarray) -> np.ndarray:
    return tree["total"] / np.maximum(tree["rows"], 1)


def _described_nodes(tree: np.ndarray, depth: int, borders: list[np.ndarray], unit: float, boosted: bool) -> Iterator[tuple]:
    """The nodes of a tree down to ``depth`` as MLlib saves them, parents before their children."""
    order, split = [0], {}
    for node in order:
        if tree["gain"][node] > 0 and node < 2**depth - 1:
            split[node] = len(order)
            order += [2 * node + 1, 2 * node + 2]
    for i, node in enumerate(order):
        _, _, gain, rows, total = tree[node].item()
        mean = total / rows if rows else 0.0
        if boosted:
            # The spread inside a node isn't known; scores and importances don't use it.
            value, spread, stats = unit * mean, 0.0, [rows, unit * total, 0.0]
        else:
            value, spread, stats = float(mean > 0), (1 - mean * mean) / 2, [(rows - total) / 2, (rows + total) / 2]
        if node in split:
            feature, cut = int(tree["feature"][node]), int(tree["cut"][node])
            gain *= unit * unit if boosted else 0.5
            yield i, value, spread, stats, int(rows), gain, split[node], split[node] + 1, (feature, [float(borders[feature][cut])], -1)
        else:
            yield i, value, spread, stats, int(rows), -1.0, -1, -1, (-1, [], -1)
