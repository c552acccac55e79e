"""Exact duplicates against grouping by the squeezed text itself."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from riskbeam.llm import exact_dedup


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {
        (i, min(g)[1], len(g), (n, i) == min(g)) for g in groups.values() for n, i in g
    }


def result(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()}


ROWS = [None, "", " \n", "a b", "ab", "a  b", "ab", "ä b", "äb", "a b", "x" * 70_000, "x" * 69_999 + " x", "x" * 69_999 + "y"]


def test_groups_and_survivors(spark, documents):
    rng = random.Random(1)
    rows = list(enumerate(ROWS + ["".join(rng.choices("ab \t", k=rng.randint(0, 6))) for _ in range(300)]))
    docs = documents(rows).withColumnRenamed("source", "row").withColumnRenamed("lang", "h1")
    assert result(exact_dedup.exact_duplicates(docs)) == expected(rows)
    assert exact_dedup.exact_duplicates(documents([])).count() == 0


def test_texts_that_share_a_fingerprint_stay_apart(spark, documents, monkeypatch):
    rows = list(enumerate(ROWS))
    real = exact_dedup._fingerprints
    same = {"h1": F.lit(1).cast("long"), "h2": F.lit(1).cast("long"), "n_bytes": F.lit(1).cast("long")}
    monkeypatch.setattr(exact_dedup, "_fingerprints", lambda df: real(df).withColumns(same))
    assert result(exact_dedup.exact_duplicates(documents(rows))) == expected(rows)


def test_spread_texts_hash_alike(spark, documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SPREAD_CHARS", 1000)
    rows = list(enumerate(ROWS))
    assert result(exact_dedup.exact_duplicates(documents(rows))) == expected(rows)
    rows += [rows[10], rows[10], (50, rows[10][1]), (51, rows[12][1])]
    assert result(exact_dedup.exact_duplicates(documents(rows))) == expected(rows)
    repeated = [(None, "y" * 2500), (None, "y" * 2500), (1, "y" * 2500)]
    got = exact_dedup.exact_duplicates(documents(rows + repeated)).collect()
    assert len(got) == len(rows) + 3 and [r.group_size for r in got if r.doc_id is None] == [3, 3]


def test_repeated_rows_and_missing_ids(documents):
    got = exact_dedup.exact_duplicates(documents([(1, "a b"), (1, "a b"), (None, "c"), (2, "ab")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 3, True),
        ("1", "1", 3, True),
        ("2", "1", 3, False),
        ("None", "None", 1, True),
    ]


def test_rows_that_differ_in_white_space_only_leave_one(documents):
    got = exact_dedup.exact_duplicates(documents([(1, "a b"), (1, "a\tb"), (2, "ab")])).collect()
    assert sorted(r.kept for r in got) == [False, False, True]


def test_large_and_small_groups_together(documents):
    rows = [(i, "same text" if i % 3 == 0 else f"pair {i // 6}") for i in range(6000)]
    assert result(exact_dedup.exact_duplicates(documents(rows))) == expected(rows)


def test_fingerprints_combine():
    data = random.Random(2).randbytes(100_000)
    whole = exact_dedup.fingerprint(data)
    for cut in (0, 1, 32_768, 50_001, 100_000):
        assert exact_dedup.combine(exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])) == whole
    assert exact_dedup.fingerprint(b"") == (0, 0, 0)
