"""Per-customer aggregates and RFM on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from riskbeam.operators.aggregates import customer_aggregates, mean_frequency
from riskbeam.operators.prepare import prepare_transactions, quality_report
from riskbeam.operators.rfm import customer_rfm, snapshot_table
from tests.helpers import transactions

# Made-up transactions covering signed amounts, a single-row std, a tie in the
# category mode, an all-null channel and a row without customer.
EDGE_ROWS = [
    dict(CustomerId=2, TransactionStartTime="2023-01-01 23:00:00", Amount=100.0, Value=100.0, FraudResult=0,
         ProductCategory="tv", ChannelId="web", CountryCode=256, PricingStrategy=2, ProductId="P1", ProviderId="V1"),
    dict(CustomerId=2, TransactionStartTime="2023-01-01 09:00:00", Amount=-20.0, Value=20.0, FraudResult=1,
         ProductCategory="airtime", ChannelId="app", CountryCode=256, PricingStrategy=4, ProductId="P2",
         ProviderId="V1"),
    dict(CustomerId=1, TransactionStartTime="2023-01-02 01:00:00", Amount=50.0, Value=50.0, FraudResult=0,
         ProductCategory=None, ChannelId="web", CountryCode=256, PricingStrategy=2, ProductId="P1", ProviderId="V2"),
    dict(CustomerId=3, TransactionStartTime="2022-12-20 12:00:00", Amount=0.0, Value=0.0, FraudResult=0,
         ProductCategory="airtime", ChannelId=None, CountryCode=256, PricingStrategy=2, ProductId="P3",
         ProviderId="V1"),
    dict(CustomerId=None, TransactionStartTime="2022-12-25 00:00:00", Amount=5.0, Value=5.0, FraudResult=0,
         ProductCategory="airtime", ChannelId="web", CountryCode=256, PricingStrategy=2, ProductId="P1",
         ProviderId="V1"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return prepare_transactions(transactions(spark, EDGE_ROWS))


def _by_customer(df):
    return {r["CustomerId"]: r for r in df.collect()}


def test_two_transactions_of_one_customer(spark):
    raw = transactions(
        spark,
        [
            dict(CustomerId=1, Amount=10.0, TransactionStartTime="2023-01-01", FraudResult=0),
            dict(CustomerId=1, Amount=20.0, TransactionStartTime="2023-01-02", FraudResult=0),
        ],
    )
    row = customer_aggregates(prepare_transactions(raw)).first()
    assert row["Amount_sum"] == 30
    assert row["Amount_mean"] == 15
    assert row["Amount_std"] == pytest.approx(7.071068, abs=1e-6)
    assert row["Amount_count"] == 2
    assert row["TransactionHour_mean"] == 0


def test_edge_aggregates(edge):
    got = _by_customer(customer_aggregates(edge))
    assert set(got) == {1, 2, 3}
    assert [got[c]["Amount_sum"] for c in (1, 2, 3)] == [50, 80, 0]
    assert got[1]["Amount_std"] == 0 and got[3]["Amount_std"] == 0
    assert got[2]["Amount_std"] == pytest.approx(84.852814, abs=1e-6)
    assert got[1]["log_amount_sum"] == pytest.approx(3.931826, abs=1e-6)
    assert got[2]["log_amount_sum"] == pytest.approx(7.659643, abs=1e-6)
    assert [got[c]["TransactionHour_mean"] for c in (1, 2, 3)] == [1, 16, 12]
    assert [got[c]["ProductId_mean_freq"] for c in (1, 2, 3)] == [3, 2, 1]
    assert [got[c]["ProviderId_mean_freq"] for c in (1, 2, 3)] == [1, 4, 4]
    assert [got[c]["ProductCategory"] for c in (1, 2, 3)] == ["airtime"] * 3
    assert [got[c]["ChannelId"] for c in (1, 2, 3)] == ["web", "app", "0"]


def test_edge_rfm(edge):
    snap = snapshot_table(edge).first()["snapshot"]
    assert snap == dt.datetime(2023, 1, 3, 1, 0)
    got = _by_customer(customer_rfm(edge))
    assert [got[c]["recency"] for c in (1, 2, 3)] == [1, 1, 13]
    assert [got[c]["frequency"] for c in (1, 2, 3)] == [1, 2, 1]
    assert got[1]["monetary"] == pytest.approx(3.931826, abs=1e-6)
    assert got[2]["monetary"] == pytest.approx(4.795791, abs=1e-6)
    assert got[3]["monetary"] == 0


def test_recency_can_be_negative(spark, edge):
    got = _by_customer(customer_rfm(edge, snapshot=dt.datetime(2023, 1, 1, 0, 0)))
    assert got[1]["recency"] == -2


def test_frequency_shuffle_path_matches_broadcast(spark, edge):
    broadcast = sorted(mean_frequency(edge).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(mean_frequency(edge).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast == shuffled


def test_quality_report_counts(spark):
    # Made-up dirty rows: a repeated delivery, junk and missing times, a NaN amount.
    raw = transactions(
        spark,
        [
            dict(TransactionId=1, CustomerId=1, Amount=1.0, TransactionStartTime="2025-09-01", ProductCategory="a"),
            dict(TransactionId=1, CustomerId=1, Amount=1.0, TransactionStartTime="2025-09-01", ProductCategory="a"),
            dict(TransactionId=2, CustomerId=None, Amount=float("nan"), TransactionStartTime="n/a"),
            dict(TransactionId=3, CustomerId=2, Amount=None, TransactionStartTime="  "),
        ],
    )
    got = {r["check"]: r["rows"] for r in quality_report(raw).collect()}
    assert got == {
        "null_customer": 1,
        "bad_amount": 2,
        "missing_time": 1,
        "invalid_time": 1,
        "null_category": 2,
        "repeated_row": 1,
        "total": 4,
    }


def test_snapshot_and_recency_ignore_session_zone(spark, edge):
    from riskbeam.operators.rfm import aggregates_with_rfm

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = {r["CustomerId"]: r for r in aggregates_with_rfm(edge, materialized=True).collect()}
        fixed = _by_customer(customer_rfm(edge, snapshot=dt.datetime(2023, 1, 3, 1, 0)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [rows[c]["recency"] for c in (1, 2, 3)] == [1, 1, 13]
    assert [fixed[c]["recency"] for c in (1, 2, 3)] == [1, 1, 13]
