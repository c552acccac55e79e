"""The distributed ordered scan against brute force, and the sampling laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskbeam.operators.ordering import ordered_scan
from riskbeam.operators.sampling import class_quotas, stratified_split


@pytest.mark.parametrize("descending", [False, True])
def test_ordered_scan_matches_brute_force(spark, descending):
    rng = random.Random(7)
    rows = []
    # One hot group holding most of the rows, several small ones.
    for g, size in [("hot", 900), ("a", 30), ("b", 1), ("c", 60)]:
        keys = rng.sample(range(10_000), size)
        rows += [(g, k, rng.randint(0, 5), rng.randint(0, 3)) for k in keys]
    df = spark.createDataFrame(rows, "g string, k long, x long, y long")
    got = ordered_scan(df, ["g"], ["k"], sum_cols=["x"], next_cols=["y"], descending=descending, num_partitions=7)
    result = {(r["g"], r["k"]): (r["x_before"], r["y_next"]) for r in got.collect()}
    for g in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == g), key=lambda r: r[1], reverse=descending)
        running = 0
        for i, (_, k, x, _) in enumerate(group):
            nxt = group[i + 1][3] if i + 1 < len(group) else None
            assert result[(g, k)] == (running, nxt)
            running += x


def test_class_quotas_largest_remainder():
    # 10 rows, 20% -> 2 test places; 7/3 split gives 1.4 and 0.6 -> 1 and 1.
    assert class_quotas({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    # ceil(0.2 * 11) = 3 places.
    assert sum(class_quotas({0: 6, 1: 5}, 0.2).values()) == 3
    assert class_quotas({}, 0.2) == {}


def test_split_and_folds_laws(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 1001)]
    labeled = spark.createDataFrame(rows, "CustomerId long, is_high_risk int")
    split = stratified_split(labeled).cache()
    counts = {(r["is_high_risk"], r["split"]): r["n"] for r in split.groupBy("is_high_risk", "split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    quotas = class_quotas({0: 1000 - n1, 1: n1}, 0.2)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    assert split.count() == 1000 and split.select("CustomerId").distinct().count() == 1000
    folds = split.where("split = 'train'").groupBy("is_high_risk", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r["is_high_risk"] == y]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    again = stratified_split(labeled.repartition(5)).collect()
    assert sorted(again) == sorted(split.collect())
