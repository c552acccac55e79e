"""Recency, frequency and monetary value (RFM) per customer.

* snapshot: latest valid event time over all rows (NULL customers and
  repeated deliveries included) plus exactly 24 hours, time of day kept;
* frequency: the customer's rows with a valid event time;
* monetary: ln(1 + total Value), NULL when the total is -1 or less;
* recency: whole 24-hour periods from the customer's latest valid time to the
  snapshot, rounded down; negative when that time is after the snapshot.

The snapshot is a scalar subquery, so the per-customer grouping and the global
maximum are planned together and the job stays lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.numeric import floor_days, log_total, micros_between
from riskbeam.functions.timeparse import ntz_literal
from riskbeam.session import materialize
from riskbeam.operators.aggregates import (
    AGGREGATE_COLUMNS,
    aggregate_customers,
    customer_profile,
    fill_aggregates,
    rfm_inputs,
)

TS = "TransactionStartTime"
RFM_COLUMNS = ["CustomerId", "frequency", "monetary", "recency"]


def snapshot_table(prepared: DataFrame) -> DataFrame:
    """One row: ``snapshot`` = latest valid time + 24 hours (NULL when none)."""
    return prepared.agg((F.max(TS) + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def snapshot_value(prepared: DataFrame) -> Column:
    """The snapshot as a scalar-subquery column."""
    return snapshot_table(prepared).scalar()


def _snapshot_column(prepared: DataFrame, snapshot: dt.datetime | Column | None) -> Column:
    if snapshot is None:
        return snapshot_value(prepared)
    if isinstance(snapshot, Column):
        return snapshot
    return ntz_literal(snapshot)


def rfm_from_inputs(inputs: DataFrame, snapshot: Column) -> DataFrame:
    """RFM columns from ``last_time``, ``frequency`` and ``value_total``."""
    # The span is projected first so the snapshot subquery is referenced once.
    spans = inputs.select("CustomerId", "frequency", "value_total", micros_between("last_time", snapshot).alias("_us"))
    return spans.select(
        "CustomerId",
        F.col("frequency").cast("long").alias("frequency"),
        log_total("value_total").alias("monetary"),
        floor_days("_us").alias("recency"),
    )


def customer_rfm(prepared: DataFrame, snapshot: dt.datetime | Column | None = None) -> DataFrame:
    """One row per non-null customer: CustomerId, frequency, monetary, recency."""
    snap = _snapshot_column(prepared, snapshot)
    return rfm_from_inputs(aggregate_customers(prepared, rfm_inputs()), snap)


def aggregates_with_rfm(
    prepared: DataFrame,
    snapshot: dt.datetime | Column | None = None,
    customers: DataFrame | None = None,
    materialized: bool = False,
) -> DataFrame:
    """The 21 filled aggregates plus frequency, monetary and recency.

    One grouping by customer computes both, then one projection derives RFM,
    so the transactions are shuffled once for everything a customer needs.

    With ``materialized`` the per-customer profile is computed once and its
    lineage cut in the shared checkpoint folder; the rows without a customer
    are kept as one extra group there, so the default snapshot is read from
    that small table instead of scanning the transactions again.
    """
    if materialized and customers is None and snapshot is None:
        profile = materialize(customer_profile(prepared, keep_null_customer=True))
        latest = profile.agg(F.max("last_time").alias("t")).first()["t"]
        snap = ntz_literal(latest + dt.timedelta(days=1) if latest is not None else None)
        profile = profile.where(F.col("CustomerId").isNotNull())
    else:
        snap = _snapshot_column(prepared, snapshot)
        profile = customer_profile(prepared, customers=customers)
        if materialized:
            profile = materialize(profile)
    filled = fill_aggregates(profile.select(*AGGREGATE_COLUMNS, "last_time", "frequency", "value_total"))
    spans = filled.select(*AGGREGATE_COLUMNS, "frequency", "value_total", micros_between("last_time", snap).alias("_us"))
    return spans.select(
        *AGGREGATE_COLUMNS,
        F.col("frequency").cast("long").alias("frequency"),
        log_total("value_total").alias("monetary"),
        floor_days("_us").alias("recency"),
    )
