"""Jobs that prepare model inputs: medians, scaling, dummies, selection, WoE / IV.

Every job starts from the per-customer table (21 aggregates plus RFM), which
is computed in one grouping and checkpointed once so the several fits of a job
(statistics, vocabularies, variances, ranks) do not re-read the transactions.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import preprocess as P
from riskbeam.operators import segments as S
from riskbeam.operators import woe as W
from riskbeam.functions.timeparse import ntz_literal, parse_event_time
from riskbeam.operators.aggregates import AGGREGATE_COLUMNS, NUMERIC_AGGREGATES, TEXT_AGGREGATES, customer_aggregates, gapped_aggregates
from riskbeam.operators.preparation import CustomerPreparation, CustomerPreparationModel
from riskbeam.operators.prepare import prepare_transactions
from riskbeam.operators.rfm import aggregates_with_rfm
from riskbeam.plans.common import PREPARED_TRANSACTIONS_SQL, prepared_transactions, raw_transactions
from riskbeam.plans.customers import CUSTOMER_AGGREGATES_CTE
from riskbeam.plans.segments import ASSIGNMENT_CTE
from riskbeam.session import fresh_dir, job_output, materialize
from riskbeam.sources.sinks import overwrite_table, preview
from riskbeam.sources.tables import read_table

log = logging.getLogger(__name__)


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates + RFM per customer, computed once with its lineage cut."""
    return aggregates_with_rfm(prepared_transactions(spark, data_dir), materialized=True)


def _aggregates(customers: DataFrame) -> DataFrame:
    return customers.select(*AGGREGATE_COLUMNS)


def _labels(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    rfm = customers.select("CustomerId", "frequency", "monetary", "recency")
    return S.proxy_labels(rfm, read_table(spark, data_dir, "cluster_centers"))


def _labeled(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    labels = _labels(spark, data_dir, customers).where(F.col("is_high_risk").isNotNull())
    return _aggregates(customers).join(labels.select("CustomerId", "is_high_risk"), "CustomerId")


# ------------------------------------------------------------ reference SQL

_NUMERIC_UNION = "\n  UNION ALL ".join(
    f"SELECT CustomerId, '{c}' AS col, {c}::DOUBLE AS value FROM customer_aggregates" for c in NUMERIC_AGGREGATES
)
_TEXT_UNION = "\n  UNION ALL ".join(
    f"SELECT CustomerId, '{c}' AS col, {c} AS value FROM customer_aggregates" for c in TEXT_AGGREGATES
)

# Long numeric / text cells of the aggregate table, the standardised numeric
# features, the dummies and their union, in DuckDB SQL.
PREPARED_FEATURES_CTE = f"""
, numeric_cells AS (
  {_NUMERIC_UNION}
)
, text_cells AS (
  {_TEXT_UNION}
)
, standardized AS (
  SELECT CustomerId, 'num__' || col AS feature,
         CASE WHEN coalesce(stddev_pop(value) OVER (PARTITION BY col), 0) = 0 THEN 0.0
              ELSE (value - avg(value) OVER (PARTITION BY col)) / stddev_pop(value) OVER (PARTITION BY col) END AS value
  FROM numeric_cells
)
, categories AS (
  SELECT DISTINCT col, value FROM text_cells WHERE value IS NOT NULL
)
, kept_categories AS (
  SELECT col, value FROM categories c
  WHERE value > (SELECT min(value) FROM categories d WHERE d.col = c.col)
)
, dummies AS (
  SELECT t.CustomerId, 'cat__' || k.col || '_' || k.value AS feature,
         CASE WHEN t.value = k.value THEN 1.0 ELSE 0.0 END AS value
  FROM text_cells t JOIN kept_categories k ON t.col = k.col
)
, preprocessed AS (SELECT * FROM standardized UNION ALL SELECT * FROM dummies)
, variances AS (
  SELECT feature, var_samp(value) AS variance, coalesce(var_samp(value) > 0.02, false) AS kept
  FROM preprocessed GROUP BY feature
)
, customer_features AS (
  SELECT p.CustomerId, p.feature, p.value FROM preprocessed p JOIN variances v USING (feature) WHERE v.kept
)
"""

_BASE = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + PREPARED_FEATURES_CTE


def numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric customer aggregate (median imputer fit)."""
    agg = _aggregates(customer_table(spark, data_dir))
    return P.exact_medians(agg, P.numeric_columns(agg))


NUMERIC_MEDIANS_SQL = _BASE + """
SELECT col AS "column", median(value)::DOUBLE AS median FROM numeric_cells GROUP BY col
"""


def approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians from quantile sketches, for very large customer tables."""
    agg = _aggregates(customer_table(spark, data_dir))
    return P.approx_medians(agg, P.numeric_columns(agg))


def standardize_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric aggregate standardised with population mean and deviation."""
    agg = _aggregates(customer_table(spark, data_dir))
    scaler = P.fit_standardizer(agg, P.numeric_columns(agg))
    return P.to_long(agg, scaler.expressions())


STANDARDIZE_AGGREGATES_SQL = _BASE + """
SELECT CustomerId, feature, value FROM standardized
"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummies of the most frequent category and channel, first category dropped."""
    agg = _aggregates(customer_table(spark, data_dir))
    return agg.select("CustomerId", F.inline(P.fit_one_hot(agg, P.text_columns(agg)).cells()))


ONE_HOT_CATEGORIES_SQL = _BASE + """
SELECT CustomerId, feature, value FROM dummies
"""


def preprocess_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised numeric features and dummies of every customer."""
    agg = _aggregates(customer_table(spark, data_dir))
    return P.fit_preprocessor(agg).transform_long(agg)


PREPROCESS_AGGREGATES_SQL = _BASE + """
SELECT CustomerId, feature, value FROM preprocessed
"""


def variance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of every prepared feature and whether it is kept."""
    agg = _aggregates(customer_table(spark, data_dir))
    rows = P.fit_preprocessor(agg).variances(agg)
    return spark.createDataFrame(rows, "feature string, variance double, kept boolean")


VARIANCE_SELECTION_SQL = _BASE + """
SELECT feature, variance, kept FROM variances
"""


def fit_selected_features(customers: DataFrame) -> tuple[P.Preprocessor, list[str]]:
    """The fitted preparation and the names of the features that clear the variance bar."""
    agg = _aggregates(customers)
    prep = P.fit_preprocessor(agg)
    return prep, [name for name, _, kept in prep.variances(agg) if kept]


def selected_features(customers: DataFrame, also: list[str] = ()) -> DataFrame:
    """(CustomerId, feature, value) of the prepared features that clear the variance bar.

    The customer's columns ``also`` stand beside every feature.
    """
    prep, keep = fit_selected_features(customers)
    return prep.transform_long(customers, also=also, keep=keep)


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, encoded, variance-selected feature table; written, replacing earlier output."""
    features = selected_features(customer_table(spark, data_dir))
    written = overwrite_table(features, f"{job_output(spark, 'build_customer_features')}/features")
    log.info("feature table preview: %s", preview(written, "CustomerId"))
    return written


BUILD_CUSTOMER_FEATURES_SQL = _BASE + """
SELECT CustomerId, feature, value FROM customer_features
"""


def build_median_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of customers whose gaps are filled with medians and most frequent values; written.

    A customer without, say, a spread of amounts then counts as a typical one,
    not as one whose amounts never differ.
    """
    customers = materialize(gapped_aggregates(prepared_transactions(spark, data_dir)))
    prep = P.fit_preprocessor(customers, impute_medians=True)
    keep = [name for name, _, kept in prep.variances(customers) if kept]
    return overwrite_table(prep.transform_long(customers, keep=keep), f"{job_output(spark, 'build_median_filled_features')}/features")


_GAPPED_NUMERIC = "\n  UNION ALL ".join(f"SELECT CustomerId, '{c}' AS col, {c}::DOUBLE AS value FROM gapped" for c in NUMERIC_AGGREGATES)
_GAPPED_TEXT = "\n  UNION ALL ".join(f"SELECT CustomerId, '{c}' AS col, {c} AS value FROM gapped" for c in TEXT_AGGREGATES)

BUILD_MEDIAN_FILLED_FEATURES_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + f"""
, gapped AS (
  SELECT * FROM numeric_aggs JOIN mean_frequency USING (CustomerId) JOIN category_modes USING (CustomerId)
)
, gapped_numbers AS (
  {_GAPPED_NUMERIC}
)
, gapped_texts AS (
  {_GAPPED_TEXT}
)
, filled_numbers AS (
  SELECT CustomerId, col, coalesce(value, median(value) OVER (PARTITION BY col)) AS value FROM gapped_numbers
)
, text_counts AS (SELECT col, value, count(*) AS n FROM gapped_texts WHERE value IS NOT NULL GROUP BY col, value)
, text_fill AS (SELECT col, arg_min(value, (-n, value)) AS fill, min(value) AS first FROM text_counts GROUP BY col)
, filled_features AS (
  SELECT CustomerId, 'num__' || col AS feature,
         CASE WHEN stddev_pop(value) OVER (PARTITION BY col) = 0 THEN 0.0
              ELSE (value - avg(value) OVER (PARTITION BY col)) / stddev_pop(value) OVER (PARTITION BY col) END AS value
  FROM filled_numbers WHERE value IS NOT NULL
  UNION ALL
  SELECT t.CustomerId, 'cat__' || t.col || '_' || k.value, (coalesce(t.value, f.fill) = k.value)::INT::DOUBLE
  FROM gapped_texts t JOIN text_fill f USING (col) JOIN text_counts k ON k.col = t.col AND k.value > f.first
)
SELECT CustomerId, feature, value FROM filled_features
WHERE feature IN (SELECT feature FROM filled_features GROUP BY feature HAVING var_samp(value) > 0.02)
"""


def labeled_features_given_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected features with RFM and the proxy label of the stored centres; written."""
    customers = customer_table(spark, data_dir)
    labeled = S.labeled_rfm(customers, read_table(spark, data_dir, "cluster_centers"))
    features = selected_features(labeled, ["recency", "frequency", "monetary", "is_high_risk"])
    out = features.select("CustomerId", "feature", "value", "recency", "frequency", "monetary", "is_high_risk")
    return overwrite_table(out, f"{job_output(spark, 'labeled_features_given_centers')}/labeled")


LABELED_FEATURES_GIVEN_CENTERS_SQL = _BASE + ASSIGNMENT_CTE + """
SELECT f.CustomerId, f.feature, f.value, r.recency, r.frequency, r.monetary, l.is_high_risk
FROM customer_features f
LEFT JOIN customer_rfm r USING (CustomerId)
LEFT JOIN proxy_labels l USING (CustomerId)
"""


def apply_saved_preparation(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Prepare all customers as learned from the time before ``cutoff``; written.

    By default that is the first instant of the latest month. The preparation is
    saved and loaded again, as a scoring job on another day would load it.
    """
    raw = raw_transactions(spark, data_dir)
    time = parse_event_time("TransactionStartTime")
    if cutoff is None:
        latest = raw.agg(F.max(time)).first()[0]
        cutoff = latest and dt.datetime(latest.year, latest.month, 1)
    past = materialize(customer_aggregates(prepare_transactions(raw.where(time < ntz_literal(cutoff)))))
    saved = f"{fresh_dir(spark, 'apply_saved_preparation')}/preparation"
    CustomerPreparation().fit(past).save(saved)
    prepared = CustomerPreparationModel.load(saved).to_long(customer_aggregates(prepare_transactions(raw)))
    return overwrite_table(prepared, f"{job_output(spark, 'apply_saved_preparation')}/features")


_AGGREGATES_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + "SELECT * FROM customer_aggregates"


def _cells_sql(table: str, columns: list[str], kind: str) -> str:
    return " UNION ALL ".join(f"SELECT CustomerId, '{c}' AS col, {c}::{kind} AS value FROM {table}" for c in columns)


APPLY_SAVED_PREPARATION_SQL = f"""
WITH past_transactions AS (
  {PREPARED_TRANSACTIONS_SQL}
  SELECT * EXCLUDE (time_ok, tm, event_time) FROM timed
  WHERE event_time < (SELECT date_trunc('month', max(event_time)) FROM timed)
)
, past AS MATERIALIZED ({_AGGREGATES_SQL.replace("FROM transactions", "FROM past_transactions")})
, today AS MATERIALIZED ({_AGGREGATES_SQL})
, scales AS (
  SELECT col, avg(value) AS mean, stddev_pop(value) AS deviation
  FROM ({_cells_sql("past", NUMERIC_AGGREGATES, "DOUBLE")}) GROUP BY col
  HAVING stddev_pop(value) > 0
)
, shares AS (SELECT col, value, count(*) AS k FROM ({_cells_sql("past", TEXT_AGGREGATES, "VARCHAR")}) GROUP BY col, value)
, kept AS (
  SELECT col, value FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY value) AS place FROM shares), (SELECT count(*) AS n FROM past)
  WHERE place > 1 AND k * (n - k) > 0.02 * n * (n - 1)
)
SELECT CustomerId, 'num__' || col AS feature, (value - mean) / deviation AS value
FROM ({_cells_sql("today", NUMERIC_AGGREGATES, "DOUBLE")}) JOIN scales USING (col)
UNION ALL
SELECT t.CustomerId, 'cat__' || t.col || '_' || k.value, (t.value = k.value)::INT::DOUBLE
FROM ({_cells_sql("today", TEXT_AGGREGATES, "VARCHAR")}) t JOIN kept k USING (col)
"""


# ----------------------------------------------------------------- drift


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of each prepared feature against those stored at the latest training."""
    snapshots = read_table(spark, data_dir, "training_snapshots")
    latest = snapshots.agg(F.max("snapshot_id").alias("snapshot_id"))
    stored = snapshots.join(F.broadcast(latest), "snapshot_id").select(
        "feature", F.col("mean").alias("training_mean"), F.col("deviation").alias("training_std")
    )
    agg = materialize(_aggregates(customer_table(spark, data_dir)))
    numeric, text = P.numeric_columns(agg), P.text_columns(agg)
    moments = [
        F.struct(F.lit(f"num__{c}").alias("feature"), F.avg(c).cast("double").alias("mean"), F.stddev_pop(c).alias("std"))
        for c in numeric
    ]
    total = agg.count()
    values = agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in text])))
    shares = (
        values.where("value is not null")
        .groupBy("column", "value")
        .agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("mean"))
        .withColumn("feature", F.concat(F.lit("cat__"), "column", F.lit("_"), "value"))
    )
    first = shares.groupBy("column").agg(F.min("value").alias("value")).withColumn("dropped", F.lit(True))
    categories = shares.join(first, ["column", "value"], "left").select(
        "feature", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean"))).alias("std"), F.coalesce("dropped", F.lit(False)).alias("dropped")
    )
    current = agg.agg(F.array(*moments).alias("m")).select(F.inline("m")).withColumn("dropped", F.lit(False)).union(categories)
    of_column = F.lit(False)
    for c in text:
        of_column = of_column | F.col("feature").startswith(f"cat__{c}_")
    # A stored category that no customer has now is a feature of zeros.
    absent = F.when(of_column & F.lit(total > 0), F.lit(0.0))
    joined = stored.withColumn("stored", F.lit(True)).join(current, "feature", "full").where("stored or not dropped")
    unit = F.when(F.col("training_std") == 0, F.lit(1.0)).otherwise(F.col("training_std"))
    return joined.select(
        "feature",
        "training_mean",
        "training_std",
        F.coalesce("mean", absent).alias("current_mean"),
        F.coalesce("std", absent).alias("current_std"),
    ).select(
        "*",
        ((F.col("current_mean") - F.col("training_mean")) / unit).alias("scaled_mean"),
        (F.col("current_std") / unit).alias("scaled_std"),
    )


# ------------------------------------------------------------------- WoE


def _woe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labeled(spark, data_dir, customer_table(spark, data_dir))


def _binning(labeled: DataFrame, approx: bool = False) -> W.WoeBinning:
    fit = W.fit_approx_binning if approx else W.fit_exact_binning
    return fit(labeled, list(NUMERIC_AGGREGATES), list(TEXT_AGGREGATES))


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile / category bins of each customer feature with their weight of evidence."""
    labeled = _woe_inputs(spark, data_dir)
    return W.fit_woe_tables(labeled, _binning(labeled))[0]


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of each customer feature; kept above 0.02."""
    labeled = _woe_inputs(spark, data_dir)
    return W.fit_woe_tables(labeled, _binning(labeled))[1]


def approx_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value with decile edges from quantile sketches (large tables)."""
    labeled = _woe_inputs(spark, data_dir)
    return W.fit_woe_tables(labeled, _binning(labeled, approx=True))[1]


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labeled customer's WoE value for every feature information value keeps."""
    labeled = _woe_inputs(spark, data_dir)
    binning = _binning(labeled)
    values = W.woe_values(labeled, binning, *W.fit_woe_tables(labeled, binning))
    return values.withColumnRenamed("woe", "value")


_WOE_NUMERIC = "\n  UNION ALL ".join(
    f"SELECT CustomerId, is_high_risk, '{c}' AS feature, {c}::DOUBLE AS value FROM labeled"
    for c in NUMERIC_AGGREGATES
)
_WOE_TEXT = "\n  UNION ALL ".join(
    f"SELECT CustomerId, is_high_risk, '{c}' AS feature, {c} AS bin FROM labeled" for c in TEXT_AGGREGATES
)

# Bins, WoE and IV per feature over customers labeled by the stored centres.
WOE_CTE = ASSIGNMENT_CTE + f"""
, labeled AS (
  SELECT a.*, l.is_high_risk FROM customer_aggregates a JOIN proxy_labels l USING (CustomerId)
  WHERE l.is_high_risk IS NOT NULL
)
, woe_numeric AS (
  {_WOE_NUMERIC}
)
, woe_cells AS (
  SELECT CustomerId, is_high_risk, feature,
         least(9, floor(10.0 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                        / count(*) OVER (PARTITION BY feature)))::BIGINT::VARCHAR AS bin
  FROM woe_numeric
  UNION ALL
  {_WOE_TEXT}
)
, woe_counts AS (
  SELECT feature, bin, count_if(is_high_risk = 0)::BIGINT AS good, count_if(is_high_risk = 1)::BIGINT AS bad
  FROM woe_cells WHERE bin IS NOT NULL GROUP BY feature, bin
)
, woe AS (
  SELECT feature, bin, good, bad,
         (good + 0.5) / sum(good + 0.5) OVER (PARTITION BY feature) AS gs,
         (bad + 0.5) / sum(bad + 0.5) OVER (PARTITION BY feature) AS bs,
         ln(((good + 0.5) / sum(good + 0.5) OVER (PARTITION BY feature))
            / ((bad + 0.5) / sum(bad + 0.5) OVER (PARTITION BY feature))) AS woe
  FROM woe_counts
)
, iv AS (
  SELECT feature, sum((gs - bs) * woe) AS iv, sum((gs - bs) * woe) > 0.02 AS kept FROM woe GROUP BY feature
)
"""

_WOE_BASE = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + WOE_CTE

WOE_BINS_SQL = _WOE_BASE + """
SELECT feature, bin, good, bad, woe FROM woe
"""

INFORMATION_VALUE_SQL = _WOE_BASE + """
SELECT feature, iv, kept FROM iv
"""

WOE_TRANSFORM_SQL = _WOE_BASE + """
SELECT c.CustomerId, c.feature, w.woe AS value
FROM woe_cells c JOIN iv USING (feature) JOIN woe w ON w.feature = c.feature AND w.bin = c.bin
WHERE iv.kept
"""
