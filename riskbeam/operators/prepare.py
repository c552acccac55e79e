"""Preparing raw transactions: prune, type, fill, and check quality.

The prepared table keeps one row per input row (repeated deliveries included),
drops identifier columns the models never use, turns NaN amounts into NULL,
types the event time as UTC ``timestamp_ntz`` and fills a missing product
category with the most frequent category of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.numeric import nan_to_null
from riskbeam.functions.timeparse import parse_event_time, time_parts

# Identifier / constant columns that carry no behavioural signal.
DROP_COLUMNS = ["TransactionId", "BatchId", "SubscriptionId", "AccountId", "CurrencyCode"]

PREPARED_COLUMNS = [
    "CustomerId",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "Amount",
    "Value",
    "TransactionStartTime",
    "PricingStrategy",
    "FraudResult",
]

CATEGORY_FALLBACK = "unknown"


def drop_unused(df: DataFrame, columns: list[str] = DROP_COLUMNS) -> DataFrame:
    """Drop identifier columns; names the table lacks are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def most_frequent_value(df: DataFrame, column: str) -> DataFrame:
    """One-row table with the most frequent non-null value of ``column``.

    Ties go to the smallest value (code-point order for text). The counting is
    a distributed partial + final aggregation; only the top row is kept.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc(column))
        .limit(1)
        .select(column)
    )


def fill_with_mode(df: DataFrame, column: str = "ProductCategory", default: str = CATEGORY_FALLBACK) -> DataFrame:
    """Fill NULLs of ``column`` with its global mode, or ``default`` if all are NULL.

    The mode is a scalar subquery, so the plan stays lazy and the value is
    computed once per execution.
    """
    if column not in df.columns:
        return df
    top = most_frequent_value(df, column).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), top, F.lit(default)))


def prepare_transactions(raw: DataFrame) -> DataFrame:
    """Raw transactions to the prepared table (see module docstring)."""
    df = drop_unused(raw)
    df = (
        df.withColumn("Amount", nan_to_null("Amount"))
        .withColumn("Value", nan_to_null("Value"))
        .withColumn("TransactionStartTime", parse_event_time("TransactionStartTime"))
    )
    df = fill_with_mode(df, "ProductCategory")
    return df.select(*PREPARED_COLUMNS)


def _time_text_missing(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*\z")


def rejected_time_rows(raw: DataFrame) -> DataFrame:
    """Rows whose non-empty time text is not a valid event time (side output)."""
    text = F.col("TransactionStartTime")
    return raw.where(~_time_text_missing(text) & parse_event_time(text).isNull())


QUALITY_CHECKS = [
    "null_customer",
    "bad_amount",
    "missing_time",
    "invalid_time",
    "null_category",
    "repeated_row",
    "total",
]


def quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each validity check of a raw load: (check, rows).

    All per-row checks are one scan with ``count_if``; repeated deliveries are
    counted by a separate aggregation on TransactionId (rows beyond the first).
    """
    text = F.col("TransactionStartTime")
    missing = _time_text_missing(text)
    counts = raw.agg(
        F.count_if(F.col("CustomerId").isNull()).alias("null_customer"),
        F.count_if(F.col("Amount").isNull() | F.isnan("Amount")).alias("bad_amount"),
        F.count_if(missing).alias("missing_time"),
        F.count_if(~missing & parse_event_time(text).isNull()).alias("invalid_time"),
        F.count_if(F.col("ProductCategory").isNull()).alias("null_category"),
        F.count(F.lit(1)).alias("total"),
    )
    per_row = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
                    for c in ["null_customer", "bad_amount", "missing_time", "invalid_time", "null_category", "total"]
                ]
            )
        ).alias("r")
    ).select("r.check", "r.rows")
    repeated = (
        raw.groupBy("TransactionId")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("repeated_row").alias("check"), "rows")
    )
    return per_row.unionByName(repeated)


def transaction_time_parts(raw: DataFrame) -> DataFrame:
    """Per input row: TransactionId and hour, day, month, year of its valid time."""
    ts = parse_event_time("TransactionStartTime")
    parts = time_parts(ts)
    return raw.select("TransactionId", *[c.alias(n) for n, c in parts.items()])
