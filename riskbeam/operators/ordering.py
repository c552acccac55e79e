"""Exact running sums in key order, without sending a whole group to one task.

Ranks, medians, ROC curves and stratified quotas all need, for each row, a sum
over the rows that come before it in some order within a group. A window with
``partitionBy(group).orderBy(key)`` does this in one task per group, which
breaks down when one group is huge. ``ordered_scan`` instead:

1. range-partitions the rows on (group, key) into many partitions and
   materialises that layout with a reliable checkpoint (so partition ids are
   stable if a task is retried or an executor is lost);
2. computes running sums inside each partition;
3. totals every (partition, group) piece - at most partitions + groups rows -
   and turns the totals into offsets with a small window;
4. adds each row's offset to its partition-local running sum.

It also gives each row the values of the next row in the same group, across
partition boundaries, for curve thinning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.session import ensure_checkpoint_dir, materialize

_PART = "_scan_part"


def _default_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<c>_before`` (sum of ``c`` over earlier rows of the group) for each
    ``c`` in ``sum_cols`` and ``<c>_next`` (``c`` of the next row, NULL for the
    last) for each ``c`` in ``next_cols``.

    Rows must be distinct on ``group_cols + order_cols`` and those columns must
    not be NULL. Order is ascending, or descending when ``descending``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = num_partitions or _default_partitions(df)
    order_exprs: list[Column] = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranged = materialize(
        df.repartitionByRange(parts, *[F.col(c).asc() for c in group_cols], *order_exprs).withColumn(
            _PART, F.spark_partition_id()
        )
    )

    in_part = Window.partitionBy(_PART, *group_cols).orderBy(*order_exprs)
    earlier = in_part.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged
    for c in sum_cols:
        local = local.withColumn(f"_local_{c}", F.coalesce(F.sum(c).over(earlier), F.lit(0)))
    for c in next_cols:
        local = local.withColumn(f"_lead_{c}", F.lead(c).over(in_part))

    piece_aggs = [F.sum(c).alias(f"_piece_{c}") for c in sum_cols]
    if next_cols:
        key = F.struct(*order_cols)
        first = F.struct(*next_cols)
        piece_aggs.append((F.max_by(first, key) if descending else F.min_by(first, key)).alias("_first"))
    pieces = ranged.groupBy(_PART, *group_cols).agg(*piece_aggs)
    across = Window.partitionBy(*group_cols).orderBy(_PART)
    piece_cols = [
        F.coalesce(F.sum(f"_piece_{c}").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            f"_offset_{c}"
        )
        for c in sum_cols
    ]
    if next_cols:
        piece_cols.append(F.lead("_first").over(across).alias("_next_first"))
    offsets = pieces.select(_PART, *group_cols, *piece_cols)

    joined = local.join(offsets, on=[_PART, *group_cols], how="left")
    out_cols = [F.col(c) for c in df.columns]
    out_cols += [(F.col(f"_offset_{c}") + F.col(f"_local_{c}")).alias(f"{c}_before") for c in sum_cols]
    out_cols += [F.coalesce(F.col(f"_lead_{c}"), F.col(f"_next_first.{c}")).alias(f"{c}_next") for c in next_cols]
    return joined.select(*out_cols)
