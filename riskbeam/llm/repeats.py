"""Removal of passages that an earlier document already has, by hashed anchors.

Sorting every suffix of a large corpus is out of reach, so only the hashes of
anchors are sorted. Of any passage of 50 bytes, the 24-byte run of smallest
hash is its anchor. The anchor depends on those 50 bytes alone, so equal
passages have equal anchors wherever they stand, and about one position in
fourteen is one. Tasks turn batches of documents into sorted arrays, cut by
hash range. For each range, a family of levels takes up batch after batch:
two levels of equal size merge into one of twice the size, so every entry is
merged a logarithmic number of times. Scanning the batches against the levels
tells which stretches an earlier document holds in full, and which ones only
share their anchor. The 50-byte strings of the latter are hashed one by one and
go through levels of their own. So are those of anchors that are frequent in a
batch, such as a common phrase with other words around it each time: only a mark
of theirs goes to the hash range, which would otherwise fill with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, id_and_text, portions, saved

PASSAGE = 50
RUN = 24
RUNS_PER_PASSAGE = PASSAGE - RUN + 1
#: Entries of one hash range, about, and the fewest ranges.
RANGE_ENTRIES, RANGES = 1 << 21, 32
#: Text bytes of one batch, and of one step when texts are hashed.
BATCH_BYTES, STEP_BYTES = 1 << 23, 1 << 16
BASE = 0x5851F42D4C957F2D

#: Where an anchor stands: document (by place in the batch), start of the first
#: passage that it stands for and their number.
PLACE = np.dtype([("doc", "<u4"), ("start", "<u4"), ("n", "<u1")])
#: An anchor: hash of its run, hash of all passages it stands for, and its place.
#: Passages that are compared one by one have their own hash in both.
ANCHOR = np.dtype([("run", "<u8"), ("stretch", "<u8"), *((name, PLACE[name]) for name in PLACE.names)])
#: What a hash range gets of an anchor, next to its place: 32 bits tell runs apart
#: there, since two that share them are only compared one by one for nothing.
ENTRY = np.dtype([("run", "<u4"), ("stretch", "<u8")])
#: Passages that begin at ``start`` and the ``n - 1`` bytes after.
STRETCH = np.dtype([("start", "<u4"), ("n", "<u1")])
LEVEL = np.dtype([("run", "<u4"), ("stretch", "<u8"), ("id", "<i8")])

_POWERS: list[np.ndarray] = []


def _packed(rows: np.ndarray) -> bytes:
    """The rows' first bytes, then their second ones and so on: high bytes are mostly alike, so these compress well."""
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def _unpacked(data: pa.Scalar, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind)[:, 0]


KEY = np.dtype([("id", "<i8"), ("row", "<i8")])


def _keys(data: pa.Scalar) -> np.ndarray:
    """Id and row key of each document, from their packed steps."""
    return np.cumsum(_unpacked(data, KEY).view("<i8").reshape(-1, 2), axis=0)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, kept for later calls."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for factor in (BASE, pow(BASE, -1, 1 << 64)):
            out = np.full(max(2 * n, 1 << 16), factor, np.uint64)
            out[0] = 1
            _POWERS.append(np.multiply.accumulate(out))
    return _POWERS[0][:n], _POWERS[1][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ h >> np.uint64(29)


class Hashes:
    """Hashes of any substring of ``data``."""

    def __init__(self, data: bytes):
        up, self.down = _powers(len(data) + 1)
        values = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


def _least_of_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each ``width`` neighbours, from windows of doubled width."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def anchors(texts: list[bytes]) -> np.ndarray:
    """The anchors of all passages of some texts, in order."""
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < PASSAGE:
        return np.zeros(0, ANCHOR)
    hashes = Hashes(data)
    places = np.arange(len(data) - RUN + 1)
    runs = hashes.of(places, places + RUN)
    least = _least_of_windows(runs, RUNS_PER_PASSAGE)
    # A passage has a new anchor if its smallest hash differs or the one before began with its anchor.
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (runs[: len(least) - 1] == least[:-1])
    # Passages end where their text does, and the next ones begin with the next text.
    for end in ends[:-1].tolist():
        new[max(0, end - PASSAGE + 1) : end + 1] = True
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(least)))
    doc = np.searchsorted(ends, first, "right")
    inside = first + PASSAGE <= ends[doc]
    first, n, doc = first[inside], n[inside], doc[inside]
    at = first + np.lib.stride_tricks.sliding_window_view(runs, RUNS_PER_PASSAGE)[first].argmin(axis=1)
    found = np.empty(len(first), ANCHOR)
    found["run"], found["doc"], found["n"] = runs[at], doc, n
    found["start"] = first - (ends[doc] - np.array([len(t) for t in texts])[doc])
    # Equal runs with equal text around them, at the same distance, stand for equal passages.
    shift = ((at - first) * 64 + n).astype(np.uint64)
    found["stretch"] = _mixed(hashes.of(first, first + n + PASSAGE - 1) + shift)
    return found


def passages(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Entries for the single passages of a text that begin at ``starts``."""
    found = np.zeros(len(starts), ANCHOR)
    found["run"] = found["stretch"] = Hashes(text).of(starts, starts + PASSAGE)
    found["start"], found["n"] = starts, 1
    return found


def _order(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Order by ``first``, then by the others, which are only looked at where the first ones are equal."""
    order = np.argsort(first)
    equal = np.diff(first[order]) == 0
    tied = np.append(equal, False) | np.append(False, equal) if len(order) else equal
    rows = order[tied]
    order[tied] = rows[np.lexsort([key[rows] for key in (*others[::-1], first)])]
    return order


def _first_ids(entries: np.ndarray) -> np.ndarray:
    """Sorted entries with one row for each stretch, of the smallest id."""
    leading = entries["run"].astype(np.uint64) << np.uint64(32) | entries["stretch"] >> np.uint64(32)
    entries = entries[_order(leading, entries["stretch"], entries["id"])]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["run"][1:] != entries["run"][:-1]) | (entries["stretch"][1:] != entries["stretch"][:-1])
    return entries[new]


class Levels:
    """Sorted arrays whose sizes at least double from one to the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> None:
        batch = _first_ids(batch)
        while self.levels and len(self.levels[-1]) <= 2 * len(batch):
            batch = _first_ids(np.concatenate([self.levels.pop(), batch]))
        self.levels.append(batch)

    def closed(self) -> np.ndarray:
        """All levels as one, once the last batch is in."""
        return _first_ids(np.concatenate(self.levels))


def scan(level: dict[str, np.ndarray], batch: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an earlier document has each entry's stretch, and whether only others' stretches share its run.

    ``changes`` counts the changes of id along the level: they tell whether a
    run has entries of several documents.
    """
    low, high = (np.searchsorted(level["run"], batch["run"], side) for side in ("left", "right"))
    at = _find_stretch(level, batch, low, high)
    earlier = (at >= 0) & (level["id"][at] < batch["id"])
    shared = (level["id"][low] != batch["id"]) | (changes[low] != changes[high - 1])
    return earlier, shared & ~earlier


def _find_stretch(level: dict[str, np.ndarray], batch: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Row of each entry's stretch between ``low`` and ``high`` (a binary search of all at once), or -1."""
    end = high.copy()
    while (open_ := low < end).any():
        middle = (low + end) // 2
        below = np.zeros(len(batch), bool)
        below[open_] = level["stretch"][middle[open_]] < batch["stretch"][open_]
        low, end = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, end)
    found = np.full(len(batch), -1)
    inside = low < high
    inside[inside] = level["stretch"][low[inside]] == batch["stretch"][inside]
    found[inside] = low[inside]
    return found


def _set_frequent_apart(entries: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Entries with a mark (``n`` is 0) in place of each run that more than ``most`` have, and the entries of those runs."""
    most = max(1, int(most))
    runs = np.sort(entries["run"])
    runs = np.unique(runs[most:][runs[most:] == runs[:-most]])
    if not len(runs):
        return entries, entries[:0]
    frequent = np.isin(entries["run"], runs)
    marks = np.zeros(len(runs), ANCHOR)
    marks["run"], marks["doc"] = runs, entries["doc"][0]
    return np.concatenate([entries[~frequent], marks]), entries[frequent]


def _batches(rows: Iterator[pa.RecordBatch], ranges: int, per_byte: float) -> Iterator[pa.RecordBatch]:
    """Sorted arrays of the entries of batches of documents, one row for each hash range.

    ``rows`` have an id, a row key, a text, and the stretches to compare one by
    one if it isn't the anchors that are wanted. What an earlier document of the
    same batch has is settled here and goes to ranges of its own, so a passage in
    very many documents reaches its hash range once for each batch. Anchors of a
    run with more than ``per_byte`` entries for each byte of the batch go to
    further ranges, to be compared one by one.
    """
    names = ["hash_range", "ids", "entries", "places"]
    for batch in rows:
        texts = [t.as_buffer().to_pybytes() for t in batch.column(2)]
        keys = np.stack([np.asarray(batch.column(i), np.int64) for i in (0, 1)], axis=1)
        single = batch.num_columns > 3
        # Single passages are many times the anchors.
        for a, b in portions(texts, BATCH_BYTES // 8 if single else BATCH_BYTES):
            if single:
                steps = [(i, passages(texts[i], _starts(b"".join(batch.column(3)[i].as_py())))) for i in range(a, b)]
            else:
                steps = [(a + i, anchors(texts[a + i : a + j])) for i, j in portions(texts[a:b], STEP_BYTES)]
            for first, own in steps:
                own["doc"] += first - a
            entries = np.concatenate([own for _, own in steps])
            ids = keys[a:b, 0][entries["doc"]]
            order = _order(entries["stretch"].copy(), ids)
            entries, ids = entries[order], ids[order]
            group = np.flatnonzero(np.append(True, entries["stretch"][1:] != entries["stretch"][:-1])) if len(entries) else order
            least = np.repeat(ids[group], np.diff(np.append(group, len(ids))))
            known, entries = entries[least < ids], entries[least == ids]
            frequent = entries[:0]
            if not single:
                entries, frequent = _set_frequent_apart(entries, per_byte * sum(map(len, texts[a:b])))
            number = (entries["run"] % np.uint64(ranges)).astype(np.int64)
            entries = entries[np.argsort(number, kind="stable")]
            counts = np.bincount(number, minlength=ranges)
            spread = hash(tuple(keys[a].tolist())) % ranges
            parts = [*enumerate(np.split(entries, np.cumsum(counts)[:-1])), (ranges + spread, known), (2 * ranges + spread, frequent)]
            for r, part in parts:
                if len(part):
                    hashes, places = np.empty(len(part), ENTRY), np.empty(len(part), PLACE)
                    hashes["run"], hashes["stretch"] = _mixed(part["run"]) >> np.uint64(32), part["stretch"]
                    docs, places["doc"] = np.unique(part["doc"], return_inverse=True)
                    places["start"], places["n"] = part["start"], part["n"]
                    steps = np.diff(keys[a:b][docs], axis=0, prepend=0)
                    columns = [pa.array([x]) for x in (r, _packed(steps), hashes.tobytes(), _packed(places))]
                    yield pa.RecordBatch.from_arrays(columns, names)


SETTLED = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("known", pa.bool_()), ("stretches", pa.binary())])


def _settle(group: pa.Table, ranges: int, single: bool) -> pa.Table:
    """Per document: stretches an earlier one has, and (``known`` is false) stretches still to compare."""
    kind = group["hash_range"][0].as_py() // ranges  # 0: to compare here, 1: known, 2: to compare one by one
    batches, marks = [], []
    levels = Levels()
    for ids, entries, places in zip(group["ids"], group["entries"], group["places"]):
        keys, entries, places = _keys(ids), np.frombuffer(entries.as_buffer(), ENTRY), _unpacked(places, PLACE)
        marks.append(entries["run"][places["n"] == 0])
        entries, places = entries[places["n"] > 0], places[places["n"] > 0]
        order = np.argsort(entries["run"])  # neighbours are then looked up near each other
        entries, places = entries[order], places[order]
        own = np.empty(len(entries), LEVEL)
        own["run"], own["stretch"], own["id"] = entries["run"], entries["stretch"], keys[places["doc"], 0]
        batches.append((keys, places, own))
        if not kind and len(own):
            levels.add(own)
    marked = np.unique(np.concatenate(marks))
    if levels.levels:
        closed = levels.closed()
        level = {name: closed[name].copy() for name in LEVEL.names}  # searches would copy a column of rows each time
        changes = np.cumsum(np.append(0, level["id"][1:] != level["id"][:-1]))
    out = []
    for keys, places, own in batches:
        if kind or not len(own):
            known, open_ = np.full(len(own), kind == 1), np.full(len(own), kind == 2)
        else:
            known, open_ = scan(level, own, changes)
            if len(marked):
                open_ |= np.isin(own["run"], marked) & ~known
        open_ &= not single  # single passages leave nothing to compare
        for flag, chosen in ((True, places[known]), (False, places[open_])):
            out.append(_by_document(keys, chosen, flag))
    return pa.Table.from_batches(out, SETTLED)


def _by_document(keys: np.ndarray, places: np.ndarray, known: bool) -> pa.RecordBatch:
    """The stretches at some places, one row for each document."""
    places = places[np.argsort(places["doc"], kind="stable")]
    docs, firsts = np.unique(places["doc"], return_index=True)
    part = np.empty(len(places), STRETCH)
    part["start"], part["n"] = places["start"], places["n"]
    ends = (np.append(firsts, len(places)) * STRETCH.itemsize).astype(np.int32)
    stretches = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(ends), pa.py_buffer(part.tobytes())])
    columns = [pa.array(keys[docs, 0]), pa.array(keys[docs, 1]), pa.array(np.full(len(docs), known)), stretches]
    return pa.RecordBatch.from_arrays(columns, schema=SETTLED)


def _starts(stretches: bytes) -> np.ndarray:
    """Start of every passage of the stretches."""
    found = np.frombuffer(stretches, STRETCH)
    n = found["n"].astype(np.int64)
    return np.repeat(found["start"].astype(np.int64) - np.cumsum(n) + n, n) + np.arange(n.sum())


def covered(stretches: bytes) -> list[tuple[int, int]]:
    """Start and end of the maximal runs of bytes that the stretches' passages cover."""
    found = np.sort(np.frombuffer(stretches, STRETCH), order="start")
    if not len(found):
        return []
    starts = found["start"].astype(np.int64)
    reach = np.maximum.accumulate(starts + found["n"] + PASSAGE - 1)
    gaps = np.flatnonzero(starts[1:] > reach[:-1])
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), reach[np.append(gaps, len(found) - 1)].tolist()))


def _removed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for whole in rows:
        for first in range(0, whole.num_rows, 256):  # few rows at a time, so that a task holds few texts at once
            batch = whole.slice(first, 256)
            spans, kept = [], []
            for text, known in zip(batch.column(2), batch.column(3).to_pylist()):
                data, at, parts = text.as_buffer().to_pybytes(), 0, []
                own = covered(b"".join(known or []))
                for start, end in own:
                    parts.append(data[at:start])
                    at = end
                spans.append([{"start": a, "end": b} for a, b in own])
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())], ["id", "removed", "kept"])


def _settled(rows: DataFrame, entries: int, size: int) -> DataFrame:
    """Compare the rows' anchors or single passages, of which there are about ``entries`` in ``size`` bytes of text."""
    ranges = max(RANGES, -(-entries // RANGE_ENTRIES))
    per_byte = RANGE_ENTRIES / max(1, size)  # so all batches together leave no run more than a range's entries
    single = "open" in rows.columns
    arrays = rows.mapInArrow(lambda it: _batches(it, ranges, per_byte), "hash_range bigint, ids binary, entries binary, places binary")
    return arrays.groupBy("hash_range").applyInArrow(
        lambda group: _settle(group, ranges, single), "id bigint, row bigint, known boolean, stretches binary"
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove all bytes of 50-byte passages that a document of smaller id has too.

    Returns one row per input row: the id column, ``removed`` (array of start and
    end, in bytes of the UTF-8 text) and ``kept`` (the remaining bytes). Ids must
    be integers. Passages are judged on the texts as given and never cross
    documents. Rows of equal id don't affect each other. Rows without an id lose
    nothing and count as no one's earlier document; missing texts are empty.
    """
    texts = id_and_text(docs.withColumn(id_col, F.col(f"`{id_col}`").cast("long")), id_col, text_col)
    # Every hash range names the documents of its entries, so a row only gets a hash as its key where ids repeat.
    repeated = texts.where("id is not null").groupBy("id").count().where("count > 1").take(1)
    row = F.xxhash64("text") if repeated else F.col("id")
    rows = texts.select("id", row.alias("row"), F.col("text").cast("binary").alias("text"))
    named = rows.where("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    of = lambda known: F.collect_list(F.when(F.col("known") == known, F.col("stretches")))
    by_anchor = _settled(named, 2 * size // (RUNS_PER_PASSAGE + 1), size)
    by_doc = saved(by_anchor.groupBy("id", "row").agg(of(True).alias("known"), of(False).alias("open")), "stretches")

    unsure = by_doc.where(F.size("open") > 0).select("id", "row", "open")
    n_open = F.aggregate("open", F.lit(0).cast("long"), lambda n, b: n + F.octet_length(b)) / STRETCH.itemsize
    most = int(unsure.agg(F.sum(n_open)).first()[0] or 0) * RUNS_PER_PASSAGE
    distinct = named.join(unsure, ["id", "row"]).dropDuplicates(["id", "row"]).select("id", "row", "text", "open")
    one_by_one = _settled(distinct, most, size).select("id", "row", "stretches")

    known = by_doc.select("id", "row", F.explode("known").alias("stretches")).union(one_by_one)
    covers = known.groupBy("id", "row").agg(F.collect_list("stretches").alias("known"))
    # Both joins read ``named`` alike, so the texts are shuffled once.
    whole = named.join(covers, ["id", "row"], "left").select("id", "row", "text", "known")
    whole = whole.union(rows.where("id is null").withColumn("known", F.lit(None).cast("array<binary>")))
    spans = "array<struct<start: bigint, end: bigint>>"
    return whole.mapInArrow(_removed, f"id bigint, removed {spans}, kept binary").withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    result = remove_repeats(corpus_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return result.select(
        "doc_id",
        (removed + F.octet_length("kept")).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
