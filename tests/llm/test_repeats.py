"""Repeated passages against a dictionary of all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from riskbeam.llm import repeats


def plain(rows):
    """Kept bytes and number of removed runs of every row."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for s in range(len(t) - 49) if i is not None else ():
            first[t[s : s + 50]] = min(i, first.get(t[s : s + 50], i))
    out = []
    for i, t in data:
        gone = [False] * len(t)
        for s in range(len(t) - 49) if i is not None else ():
            if first[t[s : s + 50]] < i:
                gone[s : s + 50] = [True] * 50
        runs = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(t, gone) if not g), runs))
    return sorted(out, key=str)


def check(documents, rows):
    docs = documents(rows).withColumnRenamed("lang", "row").withColumnRenamed("source", "known")
    got = [(r.doc_id, bytes(r.kept), len(r.removed)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == plain(rows)


def test_planted_passages_of_all_lengths(documents):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choices("abcdeé ", k=n))
    passages = [text(n) for n in (30, 44, 50, 60, 90, 300)]
    rows = []
    for i in range(120):
        parts = [text(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts += [p[a:], text(rng.choice([0, 1, 40]))]
        rows.append((rng.randrange(100) - 20, "".join(parts)))
    rows += [(500, "ab" * 200), (501, "ab" * 300), (502, "a" * 49), (503, "a" * 50), (504, "a" * 51)]
    check(documents, [*rows, rows[5], (None, rows[5][1]), (900, None), (901, "")])
    assert repeats.remove_repeats(documents([])).count() == 0


def common_phrase():
    """Documents with one 49-byte phrase in different words; every fourth pair of neighbours also shares those."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    phrase, rows = text(49), []
    for i in range(400):
        around = (text(60), text(60)) if i % 4 != 1 else around
        rows.append((i, around[0][-rng.randint(20, 60) :] + phrase + around[1][: rng.randint(20, 60)]))
    return rows


def test_common_phrase_in_different_words(documents, monkeypatch):
    rows = common_phrase()
    for most in (20, 200, 1000):
        monkeypatch.setattr(repeats, "RANGE_ENTRIES", most)
        check(documents, rows)


def test_common_phrase_does_not_fill_a_hash_range():
    rows = common_phrase()
    size = sum(len(t) for _, t in rows)
    columns = [pa.array([i for i, _ in rows]), pa.array([i for i, _ in rows]), pa.array([t.encode() for _, t in rows])]
    whole = pa.RecordBatch.from_arrays(columns, ["id", "row", "text"])
    largest = {}
    for part in repeats._batches((whole.slice(at, 100) for at in range(0, 400, 100)), 32, 40 / size):
        r, entries = part.column(0)[0].as_py(), np.frombuffer(part.column(2)[0].as_buffer(), repeats.ENTRY)
        for run in entries["run"].tolist() if r < 32 else ():
            largest[run] = largest.get(run, 0) + 1
    assert 0 < max(largest.values()) <= 40 + 4


def test_levels_double_in_size():
    rng = np.random.default_rng(0)
    levels = repeats.Levels()
    for _ in range(40):
        batch = np.empty(100, repeats.LEVEL)
        for name in repeats.LEVEL.names:
            batch[name] = rng.integers(0, 1 << 40, 100)
        levels.add(batch)
    sizes = [len(level) for level in levels.levels]
    assert sum(sizes) == 4000 and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))


def test_hash_ranges_get_few_bytes_an_anchor():
    """However many ranges there are: at worst, every entry names a document of its own."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=1000)).encode() for _ in range(2000)]
    ids = pa.array(range(5_000_000, 5_002_000))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["id", "row", "text"])
    parts = list(repeats._batches(iter([batch]), 150, 1.0))
    n = sum(len(part.column(2)[0].as_py()) for part in parts) // repeats.ENTRY.itemsize
    sent = sum(len(pa.compress(cell[0].as_py(), "lz4", asbytes=True)) for part in parts for cell in part.columns[1:])
    assert sent < 20 * n
