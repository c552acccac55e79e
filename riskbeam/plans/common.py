"""Shared inputs of the jobs: prepared transactions and reference SQL pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbeam.operators.prepare import prepare_transactions
from riskbeam.session import ensure_checkpoint_dir
from riskbeam.sources.tables import read_table


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def prepared_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions read with the declared schema and prepared (lazy)."""
    ensure_checkpoint_dir(spark)
    return prepare_transactions(raw_transactions(spark, data_dir))


# Reference SQL (DuckDB dialect) for the prepared transactions: the valid UTC
# event time, NaN amounts as NULL and the missing product category filled with
# the table's most frequent one. Queries below build on these CTEs.
PREPARED_TRANSACTIONS_SQL = r"""
WITH parsed AS (
  SELECT *,
    regexp_full_match(TransactionStartTime,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$') AS time_ok,
    regexp_extract(TransactionStartTime,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS tm
  FROM transactions
),
timed AS (
  SELECT *,
    CASE WHEN time_ok
          AND coalesce(nullif(tm.h, ''), '0')::INT < 24
          AND coalesce(nullif(tm.mi, ''), '0')::INT < 60
          AND coalesce(nullif(tm.s, ''), '0')::INT < 60
          AND (length(tm.z) < 6 OR (substr(tm.z, 2, 2)::INT < 24 AND substr(tm.z, 5, 2)::INT < 60))
    THEN try_cast(tm.y || '-' || tm.mo || '-' || tm.d || ' '
                  || coalesce(nullif(tm.h, ''), '00') || ':' || coalesce(nullif(tm.mi, ''), '00') || ':'
                  || coalesce(nullif(tm.s, ''), '00')
                  || CASE WHEN tm.f <> '' THEN '.' || left(tm.f, 6) ELSE '' END AS TIMESTAMP)
         - CASE WHEN length(tm.z) = 6
                THEN (CASE WHEN substr(tm.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                     * (substr(tm.z, 2, 2)::INT * 60 + substr(tm.z, 5, 2)::INT) * INTERVAL 1 MINUTE
                ELSE INTERVAL 0 MINUTE END
    END AS event_time
  FROM parsed
),
category_mode AS (
  SELECT ProductCategory AS fill_value FROM transactions
  WHERE ProductCategory IS NOT NULL
  GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory ASC LIMIT 1
),
prepared AS (
  SELECT CustomerId, CountryCode, ProviderId, ProductId,
         coalesce(ProductCategory, (SELECT fill_value FROM category_mode), 'unknown') AS ProductCategory,
         ChannelId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
         event_time AS TransactionStartTime,
         PricingStrategy, FraudResult, TransactionId
  FROM timed
)
"""
