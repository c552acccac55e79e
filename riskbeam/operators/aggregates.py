"""Per-customer behavioural aggregates, in a single grouping by customer.

Every statistic is an aggregate expression built here and evaluated in one
``groupBy(CustomerId).agg(...)``: Spark runs it as a map-side partial
aggregation followed by one shuffle on the customer key, so a bulk customer
holding a large share of the rows is pre-combined on every mapper and never
reaches a single task as raw rows. Most-frequent values use ``mode`` whose
partial buffers hold one counter per distinct value, bounded by the category
vocabularies.

Rows with a NULL customer form no customer but still count in the global
frequency encodings and the category fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.numeric import int_stddev_samp, log_abs1p
from riskbeam.functions.timeparse import time_parts
from riskbeam.operators.frequency import FREQUENCY_COLUMNS, attach_frequencies

KEY = "CustomerId"

MODE_COLUMNS = ["ProductCategory", "ChannelId", "CountryCode", "PricingStrategy"]

AGGREGATE_COLUMNS = [
    "CustomerId",
    "Amount_sum",
    "Amount_mean",
    "Amount_std",
    "Amount_count",
    "log_amount_sum",
    "log_amount_mean",
    "log_amount_std",
    "FraudResult_sum",
    "FraudResult_mean",
    "TransactionHour_mean",
    "TransactionHour_std",
    "TransactionDay_mean",
    "TransactionMonth_mean",
    "TransactionYear_max",
    "ProductId_mean_freq",
    "ProviderId_mean_freq",
    "ProductCategory",
    "ChannelId",
    "CountryCode",
    "PricingStrategy",
]

NUMERIC_AGGREGATES = [c for c in AGGREGATE_COLUMNS if c not in ("CustomerId", "ProductCategory", "ChannelId")]
TEXT_AGGREGATES = ["ProductCategory", "ChannelId"]


def amount_aggs() -> list[Column]:
    """Sum (0 when empty), mean, sample std and count of signed amounts."""
    a = F.col("Amount")
    return [
        F.coalesce(F.sum(a), F.lit(0.0)).alias("Amount_sum"),
        F.avg(a).alias("Amount_mean"),
        F.stddev_samp(a).alias("Amount_std"),
        F.count(a).alias("Amount_count"),
    ]


def log_amount_aggs() -> list[Column]:
    """Sum, mean and sample std of ln(1 + |Amount|)."""
    la = log_abs1p("Amount")
    return [
        F.coalesce(F.sum(la), F.lit(0.0)).alias("log_amount_sum"),
        F.avg(la).alias("log_amount_mean"),
        F.stddev_samp(la).alias("log_amount_std"),
    ]


def fraud_aggs() -> list[Column]:
    """Count and share of fraud-flagged transactions."""
    f = F.col("FraudResult")
    return [
        F.coalesce(F.sum(f), F.lit(0)).cast("long").alias("FraudResult_sum"),
        F.avg(f).alias("FraudResult_mean"),
    ]


def time_aggs(ts: str = "TransactionStartTime") -> list[Column]:
    """Linear (not circular) hour / day / month means, hour spread, latest year."""
    p = time_parts(ts)
    return [
        F.avg(p["TransactionHour"]).alias("TransactionHour_mean"),
        int_stddev_samp(p["TransactionHour"]).alias("TransactionHour_std"),
        F.avg(p["TransactionDay"]).alias("TransactionDay_mean"),
        F.avg(p["TransactionMonth"]).alias("TransactionMonth_mean"),
        F.max(p["TransactionYear"]).cast("int").alias("TransactionYear_max"),
    ]


def frequency_aggs(columns: list[str] = FREQUENCY_COLUMNS) -> list[Column]:
    """Mean of each row's frequency encoding over the customer's own rows."""
    return [F.avg(f"{c}_freq").alias(f"{c}_mean_freq") for c in columns]


def mode_aggs(columns: list[str] = MODE_COLUMNS) -> list[Column]:
    """Most frequent non-null value; ties go to the smallest value."""
    return [F.mode(F.col(c), True).alias(c) for c in columns]


def rfm_inputs(ts: str = "TransactionStartTime") -> list[Column]:
    """Latest valid time, rows with a valid time, and total Value."""
    return [
        F.max(ts).alias("last_time"),
        F.count(ts).alias("frequency"),
        F.coalesce(F.sum("Value"), F.lit(0.0)).alias("value_total"),
    ]


def aggregate_customers(tx: DataFrame, aggs: list[Column], keep_null_customer: bool = False) -> DataFrame:
    """One row per non-null customer with the given aggregates.

    With ``keep_null_customer`` the rows without a customer form one more
    group (key NULL), which whole-table maxima can then be read from.
    """
    rows = tx if keep_null_customer else tx.where(F.col(KEY).isNotNull())
    return rows.groupBy(KEY).agg(*aggs)


def amount_stats(prepared: DataFrame) -> DataFrame:
    return aggregate_customers(prepared, amount_aggs())


def log_amount_stats(prepared: DataFrame) -> DataFrame:
    return aggregate_customers(prepared, log_amount_aggs())


def fraud_exposure(prepared: DataFrame) -> DataFrame:
    return aggregate_customers(prepared, fraud_aggs())


def time_profile(prepared: DataFrame) -> DataFrame:
    return aggregate_customers(prepared, time_aggs())


def category_modes(prepared: DataFrame) -> DataFrame:
    return aggregate_customers(prepared, mode_aggs())


def mean_frequency(prepared: DataFrame) -> DataFrame:
    return aggregate_customers(attach_frequencies(prepared, FREQUENCY_COLUMNS), frequency_aggs())


def all_aggs() -> list[Column]:
    return amount_aggs() + log_amount_aggs() + fraud_aggs() + time_aggs() + frequency_aggs() + mode_aggs()


def fill_aggregates(df: DataFrame) -> DataFrame:
    """Every NULL becomes 0, and '0' in text columns (a single value's std is 0)."""
    numeric = [c for c in df.columns if c != KEY and c not in TEXT_AGGREGATES]
    texts = [c for c in df.columns if c in TEXT_AGGREGATES]
    out = df.na.fill(0, subset=numeric) if numeric else df
    return out.na.fill("0", subset=texts) if texts else out


def customer_profile(
    prepared: DataFrame,
    customers: DataFrame | None = None,
    keep_null_customer: bool = False,
) -> DataFrame:
    """All 21 aggregate inputs plus RFM inputs, in one grouping by customer.

    Columns: the raw (unfilled) aggregates of AGGREGATE_COLUMNS plus
    ``last_time``, ``frequency`` and ``value_total``. When ``customers`` (a
    table of CustomerId) is given, only those customers' rows are grouped
    (a semi join ahead of the shuffle), while frequency encodings still count
    the whole table.
    """
    rows = prepared if customers is None else prepared.join(customers.select(KEY), KEY, "left_semi")
    tx = attach_frequencies(rows, FREQUENCY_COLUMNS, source=prepared)
    return aggregate_customers(tx, all_aggs() + rfm_inputs(), keep_null_customer=keep_null_customer)


def customer_aggregates(prepared: DataFrame) -> DataFrame:
    """The 21-column customer aggregate table, NULLs filled."""
    return fill_aggregates(gapped_aggregates(prepared))


def gapped_aggregates(prepared: DataFrame) -> DataFrame:
    """The 21 columns with their gaps: what a customer's rows can't tell stays NULL."""
    tx = attach_frequencies(prepared, FREQUENCY_COLUMNS)
    return aggregate_customers(tx, all_aggs()).select(*AGGREGATE_COLUMNS)


def aggregates_from_profile(profile: DataFrame) -> DataFrame:
    """The filled 21-column table from a customer_profile."""
    return fill_aggregates(profile.select(*AGGREGATE_COLUMNS))
