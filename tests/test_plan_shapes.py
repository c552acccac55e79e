"""Physical plans keep the shape that scales: one shuffle per grouping, pruned scans."""

from __future__ import annotations

import json
import re

from riskbeam.plans import customers, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_aggregates_shuffle_once_and_prune(spark, small_dir):
    plan = _plan(customers.customer_aggregates(spark, small_dir))
    # One hash exchange on the customer key; the lookups are broadcast.
    assert len(re.findall(r"Exchange hashpartitioning\(CustomerId", plan)) == 1
    assert plan.count("BroadcastExchange") == 2
    assert "SortMergeJoin" not in plan
    # The scan reads only what the aggregates need and skips NULL customers.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "CustomerId" in line]
    assert scans and all("isnotnull(CustomerId" in s for s in scans)
    for unused in ("TransactionId", "BatchId", "AccountId", "SubscriptionId", "CurrencyCode"):
        assert all(unused not in s for s in scans)


def test_lookups_semi_join_before_grouping(spark, small_dir):
    plan = _plan(scoring.score_customer_ids(spark, small_dir))
    lines = plan.splitlines()
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    partial = max(i for i, line in enumerate(lines) if "partial_" in line and "CustomerId" in line)
    # In the printed tree, children come after their parents: the semi join
    # sits below (after) the partial aggregation of the customer grouping.
    assert semi > partial


def _window_partition_specs(df) -> list[list]:
    """partitionSpec of every window operator in the physical plan."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [n.get("partitionSpec") for n in nodes if n.get("class", "").endswith("WindowExec")]


def test_exact_ranks_never_window_over_everything(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from riskbeam.plans import evaluation, features

    # The check itself tells an unpartitioned window apart.
    probe = spark.range(3).withColumn("s", F.sum("id").over(Window.orderBy("id")))
    assert _window_partition_specs(probe) == [[]]
    for df in (evaluation.roc_auc(spark, small_dir), evaluation.roc_curve(spark, small_dir),
               features.numeric_medians(spark, small_dir)):
        specs = _window_partition_specs(df)
        assert specs and all(len(spec) > 0 for spec in specs)
