"""Stratified train / test split and cross-validation folds with exact quotas.

Every customer gets a seeded hash of its key; within each class customers are
ordered by (hash, key) and the first quota of each class goes to the test set.
Positions within a class come from the distributed ordered scan, so the split
is exact, independent of partitioning, and never sorts a class in one task.

Quotas: the test set holds t = ceil(share * n) customers; a class with n_c
customers gets floor(t * n_c / n) places and the places left go one each to
the classes with the largest fractional remainders. Folds number the training
customers of each class round-robin in the same order, so fold sizes within a
class differ by at most one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.operators.ordering import ordered_scan

KEY = "CustomerId"
LABEL = "is_high_risk"


def class_quotas(class_sizes: dict[int, int], test_share: float) -> dict[int, int]:
    """Test places per class by largest remainder (exact rational arithmetic)."""
    n = sum(class_sizes.values())
    if n == 0:
        return {}
    t = math.ceil(Fraction(str(test_share)) * n)
    exact = {c: Fraction(t * m, n) for c, m in class_sizes.items()}
    quotas = {c: math.floor(q) for c, q in exact.items()}
    left = t - sum(quotas.values())
    by_remainder = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def _order_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def _positions(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    keyed = df.select(key, label, _order_key(key, seed).alias("_h"), F.lit(1).alias("_one"))
    return ordered_scan(keyed, [label], ["_h", key], sum_cols=["_one"]).withColumnRenamed("_one_before", "_pos")


def _quota_column(quotas: dict[int, int], label: str) -> Column:
    expr = F.lit(0)
    for c, q in quotas.items():
        expr = F.when(F.col(label) == c, F.lit(q)).otherwise(expr)
    return expr


def stratified_split(
    labeled: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """key, label, split ('train' / 'test'), fold (0-2 for training rows, else NULL)."""
    sizes_rows = labeled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    quotas = class_quotas({r[label]: int(r["n"]) for r in sizes_rows}, test_share)
    pos = _positions(labeled, key, label, seed)
    quota = _quota_column(quotas, label)
    is_test = F.col("_pos") < quota
    return pos.select(
        key,
        label,
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(~is_test, F.pmod(F.col("_pos") - quota, F.lit(3))).cast("int").alias("fold"),
    )
