"""Groups by shared shingles equal a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskbeam.llm.minhash import shared_word_pair_groups, signature, similar_documents


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(rows, n, percent=80):
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (key, _), own, members in zip(rows, group, sets):
        least = min(k for (k, _), g in zip(rows, group) if g == own)
        out.append((key, len(members), least, key == least))
    return sorted(out)


def edited_texts(count, seed):
    """Made-up texts: copies of a few bases with some words replaced, so that many pairs lie near the threshold."""
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 12, 60, 200]))] for _ in range(6)]
    texts = []
    for _ in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(1 + len(words) // 12)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block_shingles", [1_000_000, 400])
def test_equals_all_pairs(spark, documents, block_shingles):
    rows = list(enumerate(edited_texts(250, seed=block_shingles)))
    for n in (2, 5):
        found = similar_documents(documents(rows), words_per_shingle=n, block_shingles=block_shingles)
        assert sorted(map(tuple, found.collect())) == plain_groups(rows, n)


def test_odd_texts(spark, documents):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One"), (5, "one"), (6, "two"), (7, "a b"), (8, "A\nb"), (9, "a b " * 30_000), (10, "b a"), (8, "a b")]
    found = similar_documents(documents(rows), words_per_shingle=2)
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, 2)


def test_missing_ids_and_empty_tables(spark, documents):
    found = similar_documents(documents([(None, "a b c"), (3, "a b c"), (None, "x y z")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 3, False), (3, 3, True)]
    assert similar_documents(documents([])).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 120).astype(np.uint64)
        errors.append((signature(pool[:100]) == signature(pool[20:])).mean() - 80 / 120)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.04


def test_query_columns(spark, small_dir):
    found = shared_word_pair_groups(spark, small_dir)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert found.where("kept <> (doc_id = component_id)").count() == 0
