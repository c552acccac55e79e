"""Exact medians from brackets, and features filled with them."""

from __future__ import annotations

import random
import statistics

from riskbeam.operators.medians import narrowed_medians
from riskbeam.operators.preprocess import fit_preprocessor


def test_equals_sorted_middle(spark):
    rng = random.Random(4)
    columns = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)],
        "ties": [float(rng.randrange(3)) for _ in range(998)],
        "close": [1 + rng.random() * 1e-14 for _ in range(1000)],
        "gaps": [None if rng.random() < 0.5 else rng.gauss(0, 1) for _ in range(1000)],
        "zeros": [0.0, -0.0] * 500,
        "nothing": [None, float("nan")] * 500,
    }
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(1000)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns))
    for brackets in (2, 256):
        found = narrowed_medians(df, list(columns), brackets)
        for c, values in columns.items():
            known = [v for v in values if v is not None and v == v]
            assert found[c] == (statistics.median(known) if known else None), c


def test_no_values_are_sorted(spark, monkeypatch):
    """Each pass is an aggregation: nothing is dealt out by ranges of values."""
    df = spark.range(5000).selectExpr("id", "cast(id * id % 977 as double) as x")
    plans = []
    collect = type(df).collect

    def noted(self):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return collect(self)

    monkeypatch.setattr(type(df), "collect", noted)
    assert narrowed_medians(df, ["x"], 8)["x"] is not None
    assert plans and not any("rangepartitioning" in p or "Sort " in p for p in plans)


def test_missing_numbers_count_as_the_median(spark):
    rows = [(1, 1.0, None, "b"), (2, 1.0, None, "a"), (3, 10.0, None, None), (4, None, None, "b")]
    df = spark.createDataFrame(rows, "CustomerId bigint, x double, nothing double, kind string")
    prep = fit_preprocessor(df, impute_medians=True)
    assert prep.standardizer.columns == ("x",) and prep.standardizer.means == (3.25,)
    kinds = {r.CustomerId: r.value for r in prep.transform_long(df).where("feature = 'cat__kind_b'").collect()}
    assert kinds == {1: 1.0, 2: 0.0, 3: 1.0, 4: 1.0}
