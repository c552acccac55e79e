"""Mined negatives equal a full sort of all scores."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from riskbeam.llm.hard_negatives import mine_hard_negatives, scored_steps

VECTORS = "vec_id bigint, embedding array<float>, label int, id string"


def plain_negatives(rows, every):
    usable = {}
    for key, vector, label, _ in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            usable[key] = min(whole, usable.get(key, whole))
    out = []
    for anchor in (k for k in usable if k % every == 0):
        label, own = usable[anchor]
        score = {k: sum(a * b for a, b in zip(own, v)) for k, (_, v) in usable.items() if k != anchor}
        best = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in best if usable[k][0] == label][:5]:
            top = score[positive]
            fits = [k for k in best if usable[k][0] != label and 50 * top <= 100 * score[k] <= 95 * top]
            out += [(anchor, positive, rank, k, top, score[k]) for rank, k in enumerate(fits[:3], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, VECTORS)


def test_equals_a_full_sort(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0.1, 0.4), 1) for _ in range(11)], rng.randrange(4), "x") for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 4, "copy") for i in range(40)]  # ties
    for blocks in ({}, {"anchor_block": 9, "candidate_block": 50}):
        found = mine_hard_negatives(table(spark, rows), F.col("id") % 10 == 0, **blocks)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.5], 1, None), (2, [1.0, 0.5], 1, None), (4, [0.7, 0.5, 9.0], 2, None), (4, [0.7, 0.5, 9.0], 2, None),
        (5, [0.5], 3, None), (6, [], 3, None), (7, None, 1, None), (8, [None, 1.0], 1, None), (9, [math.nan, 1.0], 2, None),
        (10, [math.inf, 1.0], 2, None), (None, [1.0, 1.0], 2, None), (12, [0.9, 0.5], None, None),
    ]
    found = mine_hard_negatives(table(spark, rows), F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 4, 81920, 62208)]
    assert mine_hard_negatives(table(spark, []), F.col("id") == 0).collect() == []


def test_lookups_equal_products():
    rng = np.random.default_rng(5)
    for top in (1, 300, 2**28):
        anchors, candidates = (rng.integers(-top, top, (n, 13)) for n in (70, 2100))
        found = np.concatenate([part for _, part in scored_steps(anchors, candidates)])
        assert (found == anchors @ candidates.T).all()
