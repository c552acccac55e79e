"""Calibrated probabilities: the high-risk rates observed at rising scores.

The calibrated value is the best fit to the labels, by squared error, that
never falls as the score rises. It is found by pooling: neighbouring scores
whose rates fall are joined, until rates only rise. The order of pooling
doesn't matter, so stretches of scores are pooled by many tasks first, and only
the joined stretches of a group meet in one task. Rates that rise from stretch
to stretch are distinct fractions, so n customers leave at most about n**(2/3)
stretches in a task, and far fewer in practice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskbeam.operators.metrics import GROUP, LABEL, PROB
from riskbeam.session import materialize


def pool(rows: Iterable[tuple[object, int, int]]) -> list[tuple[int, int, int]]:
    """Join neighbours until the rate rises within each group.

    ``rows`` are (group, customers, high-risk customers) by group and score.
    Returns (place of the first row, customers, high-risk customers) of each
    stretch. Rates are compared as whole numbers, without rounding.
    """
    pooled: list[tuple[object, int, int, int]] = []
    for start, (group, n, high) in enumerate(rows):
        while pooled and pooled[-1][0] == group and pooled[-1][3] * n >= high * pooled[-1][2]:
            _, start, n_before, high_before = pooled.pop()
            n, high = n + n_before, high + high_before
        pooled.append((group, start, n, high))
    return [stretch[1:] for stretch in pooled]


def _spread(pooled: list[tuple[int, int, int]], values: list, size: int) -> list[float]:
    """The value of each stretch for all of its rows."""
    ends = [start for start, _, _ in pooled[1:]] + [size]
    return [v for (start, _, _), end, v in zip(pooled, ends, values) for _ in range(end - start)]


def calibrate(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Calibrated probability of every distinct score, per group.

    Rows count if their label is 0 or 1 and their score is a number. Returns
    the group, the score, ``customers``, ``high_risk`` (those with label 1) and
    ``calibrated``. Missing group keys form a group of their own.
    """
    counts = (
        preds.where(F.col(LABEL).isin(0, 1) & F.col(PROB).isNotNull() & ~F.isnan(PROB))
        .groupBy(*group, PROB)
        .agg(F.count("*").alias("customers"), F.count_if(F.col(LABEL) == 1).alias("high_risk"))
    )

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, scores, customers, high = (c.to_pylist() for c in batch.columns)
            groups = zip(*keys) if keys else [()] * len(scores)
            pooled = pool(zip(groups, customers, high))
            firsts = _spread(pooled, [scores[start] for start, _, _ in pooled], len(scores))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(firsts, pa.float64())], [*batch.schema.names, "stretch"])

    def rates(table: pa.Table) -> pa.Table:
        table = table.sort_by("stretch")
        pooled = pool((None, n, high) for n, high in zip(table["customers"].to_pylist(), table["high_risk"].to_pylist()))
        found = _spread(pooled, [high / n for _, n, high in pooled], len(table))
        return table.select([*group, "stretch"]).append_column("calibrated", pa.array(found, pa.float64()))

    ordered = counts.repartitionByRange(*group, PROB).sortWithinPartitions(*group, PROB)
    scores = materialize(ordered.mapInArrow(stretches, StructType(counts.schema.fields).add("stretch", "double")))
    joined = scores.groupBy(*group, "stretch").agg(F.sum("customers").alias("customers"), F.sum("high_risk").alias("high_risk"))
    keys = StructType([scores.schema[c] for c in (*group, "stretch")])
    final = joined.groupBy(*group).applyInArrow(rates, keys.add("calibrated", "double"))
    same = reduce(lambda a, b: a & b, (scores[c].eqNullSafe(final[c]) for c in (*group, "stretch")))
    return scores.join(final, same).select(*(scores[c] for c in (*group, PROB, "customers", "high_risk")), "calibrated")
