"""Builders of small transaction tables for unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbeam.sources.tables import SCHEMAS

TX_COLUMNS = [
    "TransactionId",
    "BatchId",
    "AccountId",
    "SubscriptionId",
    "CustomerId",
    "CurrencyCode",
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


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A transactions table with the declared schema; missing fields are NULL."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in TX_COLUMNS}
        base.update({"TransactionId": i + 1, "BatchId": 1, "AccountId": 1, "SubscriptionId": 1})
        base.update(r)
        full.append(tuple(base[c] for c in TX_COLUMNS))
    return spark.createDataFrame(full, SCHEMAS["transactions"])
