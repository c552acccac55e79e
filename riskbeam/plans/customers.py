"""Jobs over raw transactions: ingest, quality, per-customer aggregates, RFM.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over the raw tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import aggregates as agg
from riskbeam.operators.frequency import value_frequency as count_values
from riskbeam.operators.prepare import (
    PREPARED_COLUMNS,
    prepare_transactions,
    quality_report,
    rejected_time_rows,
    transaction_time_parts as time_parts_of,
)
from riskbeam.operators.rfm import customer_rfm as rfm_of, snapshot_table
from riskbeam.plans.common import PREPARED_TRANSACTIONS_SQL, prepared_transactions, raw_transactions
from riskbeam.session import job_output
from riskbeam.sources.sinks import overwrite_csv, overwrite_table
from riskbeam.sources.inference import column_kinds, read_text_csv, with_types
from riskbeam.sources.tables import CSV_NULL_TOKENS, check_input, read_csv_table, read_table


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, check, prune, type and fill transactions; write the prepared table.

    Fails clearly when the input is missing, warns on a small load, writes the
    rows with unreadable time text as a side output, and returns the written
    prepared table.
    """
    raw = raw_transactions(spark, data_dir)
    check_input(raw, "transactions")
    out = job_output(spark, "ingest_transactions")
    overwrite_table(rejected_time_rows(raw), f"{out}/rejected_time")
    return overwrite_table(prepare_transactions(raw), f"{out}/prepared").select(*PREPARED_COLUMNS)


INGEST_TRANSACTIONS_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT CustomerId, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId,
       Amount, Value, TransactionStartTime, PricingStrategy, FraudResult
FROM prepared
"""


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each validity check of the raw load."""
    return quality_report(raw_transactions(spark, data_dir))


TRANSACTION_QUALITY_REPORT_SQL = PREPARED_TRANSACTIONS_SQL + """
, flags AS (
  SELECT
    count_if(CustomerId IS NULL) AS null_customer,
    count_if(Amount IS NULL OR isnan(Amount)) AS bad_amount,
    count_if(TransactionStartTime IS NULL OR trim(TransactionStartTime) = '') AS missing_time,
    count_if(NOT (TransactionStartTime IS NULL OR trim(TransactionStartTime) = '')
             AND event_time IS NULL) AS invalid_time,
    count_if(ProductCategory IS NULL) AS null_category,
    count(*) - count(DISTINCT TransactionId) AS repeated_row,
    count(*) AS total
  FROM timed
)
SELECT 'null_customer' AS "check", null_customer::BIGINT AS rows FROM flags
UNION ALL SELECT 'bad_amount', bad_amount::BIGINT FROM flags
UNION ALL SELECT 'missing_time', missing_time::BIGINT FROM flags
UNION ALL SELECT 'invalid_time', invalid_time::BIGINT FROM flags
UNION ALL SELECT 'null_category', null_category::BIGINT FROM flags
UNION ALL SELECT 'repeated_row', repeated_row::BIGINT FROM flags
UNION ALL SELECT 'total', total::BIGINT FROM flags
"""


def transaction_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, month and year of each transaction's valid time."""
    return time_parts_of(raw_transactions(spark, data_dir))


TRANSACTION_TIME_PARTS_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT TransactionId,
       hour(event_time)::INT AS TransactionHour,
       day(event_time)::INT AS TransactionDay,
       month(event_time)::INT AS TransactionMonth,
       year(event_time)::INT AS TransactionYear
FROM timed
"""


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM reference time: latest valid event time plus one day."""
    return snapshot_table(prepared_transactions(spark, data_dir))


SNAPSHOT_DATE_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT max(TransactionStartTime) + INTERVAL 1 DAY AS snapshot FROM prepared
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer (default snapshot)."""
    return rfm_of(prepared_transactions(spark, data_dir))


# Per-customer RFM in DuckDB; recency floors whole 24-hour periods.
CUSTOMER_RFM_CTE = """
, snap AS (SELECT max(TransactionStartTime) + INTERVAL 1 DAY AS snapshot FROM prepared)
, rfm AS (
  SELECT CustomerId,
         count(TransactionStartTime)::BIGINT AS frequency,
         CASE WHEN coalesce(sum(Value), 0) > -1 THEN ln(1 + coalesce(sum(Value), 0)) END AS monetary,
         (SELECT snapshot FROM snap) AS snapshot,
         max(TransactionStartTime) AS last_time
  FROM prepared WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
, customer_rfm AS (
  SELECT CustomerId, frequency, monetary,
         CAST(floor((epoch_us(snapshot) - epoch_us(last_time)) / 86400000000) AS BIGINT) AS recency
  FROM rfm
)
"""

CUSTOMER_RFM_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_RFM_CTE + """
SELECT CustomerId, frequency, monetary, recency FROM customer_rfm
"""


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, sample std and count of signed amounts per customer."""
    return agg.amount_stats(prepared_transactions(spark, data_dir))


AMOUNT_STATS_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT CustomerId, coalesce(sum(Amount), 0)::DOUBLE AS Amount_sum, avg(Amount) AS Amount_mean,
       stddev_samp(Amount) AS Amount_std, count(Amount)::BIGINT AS Amount_count
FROM prepared WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def log_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and sample std of ln(1 + |Amount|) per customer."""
    return agg.log_amount_stats(prepared_transactions(spark, data_dir))


LOG_AMOUNT_STATS_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT CustomerId, coalesce(sum(ln(1 + abs(Amount))), 0)::DOUBLE AS log_amount_sum,
       avg(ln(1 + abs(Amount))) AS log_amount_mean, stddev_samp(ln(1 + abs(Amount))) AS log_amount_std
FROM prepared WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of fraud-flagged transactions per customer."""
    return agg.fraud_exposure(prepared_transactions(spark, data_dir))


FRAUD_EXPOSURE_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT CustomerId, coalesce(sum(FraudResult), 0)::BIGINT AS FraudResult_sum,
       avg(FraudResult)::DOUBLE AS FraudResult_mean
FROM prepared WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-use profile per customer."""
    return agg.time_profile(prepared_transactions(spark, data_dir))


TIME_PROFILE_SQL = PREPARED_TRANSACTIONS_SQL + """
SELECT CustomerId,
       avg(hour(TransactionStartTime))::DOUBLE AS TransactionHour_mean,
       CASE WHEN count(hour(TransactionStartTime)) >= 2 THEN sqrt(
         (count(hour(TransactionStartTime))::HUGEINT * sum(hour(TransactionStartTime)::HUGEINT * hour(TransactionStartTime))
          - sum(hour(TransactionStartTime))::HUGEINT * sum(hour(TransactionStartTime))::HUGEINT)::DOUBLE
         / (count(hour(TransactionStartTime)) * (count(hour(TransactionStartTime)) - 1))::DOUBLE) END AS TransactionHour_std,
       avg(day(TransactionStartTime))::DOUBLE AS TransactionDay_mean,
       avg(month(TransactionStartTime))::DOUBLE AS TransactionMonth_mean,
       max(year(TransactionStartTime))::INT AS TransactionYear_max
FROM prepared WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent category, channel, country and pricing code per customer."""
    return agg.category_modes(prepared_transactions(spark, data_dir))


def _mode_cte(column: str) -> str:
    return f"""
, mode_{column} AS (
  SELECT CustomerId, {column} FROM (
    SELECT CustomerId, {column},
           row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, {column} ASC) AS rn
    FROM prepared WHERE CustomerId IS NOT NULL AND {column} IS NOT NULL
    GROUP BY CustomerId, {column}
  ) WHERE rn = 1
)"""


CATEGORY_MODES_CTE = (
    _mode_cte("ProductCategory")
    + _mode_cte("ChannelId")
    + _mode_cte("CountryCode")
    + _mode_cte("PricingStrategy")
    + """
, customers AS (SELECT DISTINCT CustomerId FROM prepared WHERE CustomerId IS NOT NULL)
, category_modes AS (
  SELECT c.CustomerId, a.ProductCategory, b.ChannelId, d.CountryCode::INT AS CountryCode,
         e.PricingStrategy::INT AS PricingStrategy
  FROM customers c
  LEFT JOIN mode_ProductCategory a USING (CustomerId)
  LEFT JOIN mode_ChannelId b USING (CustomerId)
  LEFT JOIN mode_CountryCode d USING (CustomerId)
  LEFT JOIN mode_PricingStrategy e USING (CustomerId)
)
"""
)

CATEGORY_MODES_SQL = PREPARED_TRANSACTIONS_SQL + CATEGORY_MODES_CTE + """
SELECT CustomerId, ProductCategory, ChannelId, CountryCode, PricingStrategy FROM category_modes
"""


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ProductId and per ProviderId value over the whole table."""
    return count_values(raw_transactions(spark, data_dir))


VALUE_FREQUENCY_SQL = """
SELECT 'ProductId' AS "column", ProductId AS value, count(*)::BIGINT AS rows
FROM transactions WHERE ProductId IS NOT NULL GROUP BY ProductId
UNION ALL
SELECT 'ProviderId', ProviderId, count(*)::BIGINT
FROM transactions WHERE ProviderId IS NOT NULL GROUP BY ProviderId
"""


def mean_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean frequency encoding of product and provider ids per customer."""
    return agg.mean_frequency(prepared_transactions(spark, data_dir))


MEAN_FREQUENCY_CTE = """
, product_freq AS (SELECT ProductId, count(*) AS f FROM prepared WHERE ProductId IS NOT NULL GROUP BY 1)
, provider_freq AS (SELECT ProviderId, count(*) AS f FROM prepared WHERE ProviderId IS NOT NULL GROUP BY 1)
, mean_frequency AS (
  SELECT p.CustomerId, avg(a.f)::DOUBLE AS ProductId_mean_freq, avg(b.f)::DOUBLE AS ProviderId_mean_freq
  FROM prepared p
  LEFT JOIN product_freq a ON p.ProductId = a.ProductId
  LEFT JOIN provider_freq b ON p.ProviderId = b.ProviderId
  WHERE p.CustomerId IS NOT NULL
  GROUP BY p.CustomerId
)
"""

MEAN_FREQUENCY_SQL = PREPARED_TRANSACTIONS_SQL + MEAN_FREQUENCY_CTE + """
SELECT CustomerId, ProductId_mean_freq, ProviderId_mean_freq FROM mean_frequency
"""


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column customer aggregate table."""
    return agg.customer_aggregates(prepared_transactions(spark, data_dir))


# All 21 aggregates in DuckDB, NULLs filled with 0 / '0'.
CUSTOMER_AGGREGATES_CTE = CATEGORY_MODES_CTE + MEAN_FREQUENCY_CTE + """
, numeric_aggs AS (
  SELECT CustomerId,
    coalesce(sum(Amount), 0)::DOUBLE AS Amount_sum, avg(Amount) AS Amount_mean,
    stddev_samp(Amount) AS Amount_std, count(Amount)::BIGINT AS Amount_count,
    coalesce(sum(ln(1 + abs(Amount))), 0)::DOUBLE AS log_amount_sum,
    avg(ln(1 + abs(Amount))) AS log_amount_mean, stddev_samp(ln(1 + abs(Amount))) AS log_amount_std,
    coalesce(sum(FraudResult), 0)::BIGINT AS FraudResult_sum, avg(FraudResult)::DOUBLE AS FraudResult_mean,
    avg(hour(TransactionStartTime))::DOUBLE AS TransactionHour_mean,
    CASE WHEN count(hour(TransactionStartTime)) >= 2 THEN sqrt(
         (count(hour(TransactionStartTime))::HUGEINT * sum(hour(TransactionStartTime)::HUGEINT * hour(TransactionStartTime))
          - sum(hour(TransactionStartTime))::HUGEINT * sum(hour(TransactionStartTime))::HUGEINT)::DOUBLE
         / (count(hour(TransactionStartTime)) * (count(hour(TransactionStartTime)) - 1))::DOUBLE) END AS TransactionHour_std,
    avg(day(TransactionStartTime))::DOUBLE AS TransactionDay_mean,
    avg(month(TransactionStartTime))::DOUBLE AS TransactionMonth_mean,
    max(year(TransactionStartTime))::INT AS TransactionYear_max
  FROM prepared WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
, customer_aggregates AS (
  SELECT n.CustomerId,
    n.Amount_sum, coalesce(n.Amount_mean, 0) AS Amount_mean, coalesce(n.Amount_std, 0) AS Amount_std,
    n.Amount_count, n.log_amount_sum, coalesce(n.log_amount_mean, 0) AS log_amount_mean,
    coalesce(n.log_amount_std, 0) AS log_amount_std, n.FraudResult_sum,
    coalesce(n.FraudResult_mean, 0) AS FraudResult_mean,
    coalesce(n.TransactionHour_mean, 0) AS TransactionHour_mean,
    coalesce(n.TransactionHour_std, 0) AS TransactionHour_std,
    coalesce(n.TransactionDay_mean, 0) AS TransactionDay_mean,
    coalesce(n.TransactionMonth_mean, 0) AS TransactionMonth_mean,
    coalesce(n.TransactionYear_max, 0)::INT AS TransactionYear_max,
    coalesce(f.ProductId_mean_freq, 0) AS ProductId_mean_freq,
    coalesce(f.ProviderId_mean_freq, 0) AS ProviderId_mean_freq,
    coalesce(m.ProductCategory, '0') AS ProductCategory, coalesce(m.ChannelId, '0') AS ChannelId,
    coalesce(m.CountryCode, 0)::INT AS CountryCode, coalesce(m.PricingStrategy, 0)::INT AS PricingStrategy
  FROM numeric_aggs n
  JOIN mean_frequency f USING (CustomerId)
  JOIN category_modes m USING (CustomerId)
)
"""

CUSTOMER_AGGREGATES_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + """
SELECT * FROM customer_aggregates
"""


def csv_transactions_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transaction table as CSV, load it back and check that nothing changed.

    Text that stands for a missing value, and NaN, count as missing on both sides.
    """
    table = read_table(spark, data_dir, "transactions")
    path = f"{job_output(spark, 'csv_transactions_roundtrip')}/transactions"
    overwrite_csv(table, path, null_token="NA")
    loaded = read_csv_table(spark, path, "transactions")
    kinds = dict(table.dtypes)
    missing = {c: F.col(c).isin(CSV_NULL_TOKENS) if kinds[c] == "string" else F.isnan(c) for c in kinds if kinds[c] in ("string", "double")}
    expected = table.withColumns({c: F.when(~gone, F.col(c)) for c, gone in missing.items()})
    loaded = loaded.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in kinds if kinds[c] == "double"})
    # Rows are compared by two hashes, so that no wide rows are shuffled. Hashes skip NULLs, hence the flags.
    content = [*table.columns, *(F.isnull(c) for c in table.columns)]
    hashes = [F.xxhash64(*content).alias("_long"), F.hash(*content).alias("_short")]
    signed = expected.select(*hashes, F.lit(1).alias("_side")).union(loaded.select(*hashes, F.lit(-1).alias("_side")))
    differing = signed.groupBy("_long", "_short").agg(F.sum("_side").alias("_side")).where("_side <> 0").limit(1).count()
    if differing:
        raise ValueError(f"the CSV export at {path} differs from the transaction table")
    return loaded


def load_untyped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a transaction CSV without declared types; report what its values are.

    Exports the transactions first, writes the loaded table with the inferred
    types, and returns one row for each column and kind of value.
    """
    out = job_output(spark, "load_untyped_csv")
    overwrite_csv(read_table(spark, data_dir, "transactions"), f"{out}/export", null_token="NA")
    text = read_text_csv(spark, f"{out}/export", line_breaks=True)
    kinds = overwrite_table(column_kinds(text), f"{out}/kinds")
    # One row a column.
    types = {r["column"]: r["type"] for r in kinds.select("column", "type").distinct().collect()}
    overwrite_table(with_types(text, types), f"{out}/transactions")
    return kinds
