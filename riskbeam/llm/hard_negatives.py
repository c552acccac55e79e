"""Hard negatives for contrastive training: other labels' vectors that score nearly as high as a positive.

Scores are exact integer inner products by the method of Four Russians. For
each anchor and each group of eight dimensions, a table holds the sums of all
256 subsets of the anchor's components. A candidate's components are cut into
bit planes, eight dimensions to a byte, so each byte looks up one sum; the
planes' sums are doubled and added from the sign bit down.

Anchors and candidates are dealt out in blocks of bounded size, and every task
scores one block of each and returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.llm.common import saved

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of its positive.
LOWEST, HIGHEST = 50, 95

ANCHOR_BLOCK = 4096
CANDIDATE_BLOCK = 8192
#: Anchors and candidates scored at once, so that tables and sums stay in the processor's cache.
ANCHOR_STEP, CANDIDATE_STEP = 64, 2048


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Planes of two's complement bits, sign first: (planes, groups of eight dimensions, vectors)."""
    width = int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((vectors >> bit) & 1, axis=1, bitorder="little").T for bit in reversed(range(width))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of all subsets: (groups, 256, anchors)."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for i in range(8):
        sums = np.concatenate([sums, sums + groups[:, i : i + 1]], axis=1)
    return sums


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of every candidate with every anchor: (candidates, anchors)."""
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for place, plane in enumerate(planes):
        total += total
        for table, subsets in zip(tables, plane):
            if place:
                total += table[subsets]
            else:  # the sign bit counts negatively
                total -= table[subsets]
    return total


def _matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def scored_steps(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores for some anchors at a time: (anchors, candidates)."""
    if not len(anchors) or not len(candidates):
        return
    planes = bit_planes(candidates)
    # Half the numbers' width where no sum can outgrow it.
    bound = int(np.abs(anchors).max()) * anchors.shape[1] << len(planes)
    anchors = anchors.astype(np.int32 if 0 <= bound < 2**31 else np.int64)
    for at in range(0, len(anchors), ANCHOR_STEP):
        some = slice(at, min(at + ANCHOR_STEP, len(anchors)))
        tables = subset_sums(anchors[some])
        parts = [scores(tables, planes[:, :, c : c + CANDIDATE_STEP]) for c in range(0, len(candidates), CANDIDATE_STEP)]
        yield some, np.ascontiguousarray(np.concatenate(parts).T)


def _best(found: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores among some candidates; earlier ones win ties."""
    if len(among) > 8 * count:
        among = among[found[among] >= np.partition(found[among], -count)[-count]]
    return among[np.argsort(-found[among], kind="stable")[:count]]


def _sides(anchors: pa.Table, candidates: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    candidates = candidates.sort_by("id")
    longest = max((t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1) for t in (anchors, candidates)), default=1)
    return anchors, candidates, _matrix(anchors["vector"], longest), _matrix(candidates["vector"], longest)


def block_positives(anchors: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """The best other rows with an anchor's own label, within two blocks."""
    anchors, candidates, left, right = _sides(anchors, candidates)
    own, other = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    anchor_ids, ids = anchors["id"].to_numpy(), candidates["id"].to_numpy()
    out = []
    for label in np.unique(own):
        rows, members = np.flatnonzero(own == label), np.flatnonzero(other == label)
        for some, found in scored_steps(left[rows], right[members]):
            for anchor, line in zip(anchor_ids[rows[some]], found):
                best = _best(line, np.flatnonzero(ids[members] != anchor), count)
                out += [(anchor, ids[members[i]], line[i]) for i in best]
    return _columns(out, ["anchor_id", "positive_id", "positive_score"])


def block_negatives(anchors: pa.Table, candidates: pa.Table, count: int, lowest: int, highest: int) -> pa.Table:
    """The best rows of other labels in the range that each positive sets, within two blocks."""
    anchors, candidates, left, right = _sides(anchors, candidates)
    own, other = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    ids, anchor_ids, positives = candidates["id"].to_numpy(), anchors["id"].to_pylist(), anchors["positives"].to_pylist()
    out = []
    for some, found in scored_steps(left, right):
        for row, line in zip(range(some.start, some.stop), found):
            # Whole numbers that satisfy lowest * positive <= 100 * score <= highest * positive.
            ranges = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in positives[row]]
            least, most = min(r[0] for r in ranges), max(r[1] for r in ranges)
            near = np.flatnonzero((line >= least) & (line <= most) & (other != own[row]))
            for positive, (low, high) in zip(positives[row], ranges):
                inside = near[(line[near] >= low) & (line[near] <= high)]
                out += [(anchor_ids[row], positive["id"], positive["score"], ids[i], line[i]) for i in _best(line, inside, count)]
    return _columns(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _columns(rows: list[tuple], names: list[str]) -> pa.Table:
    values = np.array(rows, np.int64).reshape(-1, len(names))
    return pa.table({name: values[:, i] for i, name in enumerate(names)})


def _top(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The ``count`` highest scores per key with their ``rank``; smaller ids win ties."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and integer ``vector`` of the rows that can be scored, one per id."""
    plain = rows.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("label"), F.col(f"`{vector_col}`").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return plain.dropna().where(usable).select("id", "label", vector.alias("vector")).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    anchor_block: int = ANCHOR_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score a little lower.

    ``is_anchor`` is a condition on ``id``. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores; pairs
    without a negative in range have no row, so a positive that scores below
    zero has none. Ids and labels are whole numbers. Rows with a missing id,
    label, vector or component, or a component that isn't finite, take no part.
    Of rows that share an id, the one of smallest label, then vector counts.
    Shorter vectors count as filled up with zeros. Scores are 64-bit numbers.
    """
    vectors = saved(whole_vectors(rows, id_col, label_col, vector_col, scale), "whole-vectors")
    anchors = saved(vectors.where(is_anchor), "anchors")
    anchor_blocks, blocks = -(-anchors.count() // anchor_block), -(-vectors.count() // candidate_block)
    if not anchor_blocks:
        anchor_blocks = blocks = 1
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (anchor_blocks, blocks)]
    place = F.xxhash64("id")
    candidates = vectors.select("id", "label", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every[0].alias("anchors"))
    anchors = anchors.withColumn("anchors", F.pmod(place, F.lit(anchor_blocks)).cast("int"))

    def in_blocks(asking: DataFrame, search, schema: str) -> DataFrame:
        asking = asking.withColumn("block", every[1])
        return asking.groupBy("block", "anchors").cogroup(candidates.groupBy("block", "anchors")).applyInArrow(search, schema)

    found = in_blocks(anchors, lambda a, c: block_positives(a, c, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _top(found, ["anchor_id"], "positive_score", "positive_id", positives)
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asking = saved(anchors.join(ranges, "id"), "anchor-positives")
    columns = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = in_blocks(asking, lambda a, c: block_negatives(a, c, negatives, lowest, highest), columns)
    best = _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
