"""Approximate variants stay within their error bounds (checked by brute force)."""

from __future__ import annotations

import os

import pytest

from riskbeam.operators import metrics as M
from riskbeam.plans import evaluation, features


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_medians_rank_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = {r["column"]: r["median"] for r in features.approx_numeric_medians(spark, data_dir).collect()}
    table = features.customer_table(spark, data_dir).toPandas()
    for column, median in got.items():
        values = table[column].dropna().astype(float).tolist()
        n = len(values)
        if n == 0:
            assert median is None
            continue
        assert median in values
        below = sum(1 for v in values if v < median)
        above = sum(1 for v in values if v > median)
        assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n, column


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_auc_is_close_to_exact(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    exact = {(r["run_id"], r["model_family"]): r["roc_auc"] for r in evaluation.roc_auc(spark, data_dir).collect()}
    approx = {
        (r["run_id"], r["model_family"]): r["roc_auc"] for r in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        if value is None:
            assert approx[key] is None
        else:
            assert abs(approx[key] - value) <= 0.005


def test_binned_auc_treats_one_cell_as_ties(spark):
    # Made-up scores that all fall in one cell: every pair is a tie.
    df = spark.createDataFrame(
        [(1, "f", i, i % 2, 0.5) for i in range(10)],
        "run_id long, model_family string, CustomerId long, is_high_risk int, risk_probability double",
    )
    assert M.approx_roc_auc(df).first()["roc_auc"] == pytest.approx(0.5)
