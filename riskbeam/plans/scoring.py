"""Scoring jobs with the latest stored scorecard: all customers, id lookups, payloads."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.scoring import risk_category, round_probability_sql
from riskbeam.operators import models as ML
from riskbeam.operators import scoring as R
from riskbeam.operators.rfm import aggregates_with_rfm
from riskbeam.plans.common import PREPARED_TRANSACTIONS_SQL, prepared_transactions
from riskbeam.plans.customers import CUSTOMER_AGGREGATES_CTE, CUSTOMER_RFM_CTE
from riskbeam.plans.features import customer_table
from riskbeam.plans.training import model_registry, train_on_customers
from riskbeam.session import job_output
from riskbeam.sources.sinks import overwrite_table
from riskbeam.sources.tables import read_table


def latest_scorecard(spark: SparkSession, data_dir: str) -> R.Scorecard:
    """Load the latest stored scorecard once (fails clearly when none exists)."""
    return R.load_latest_scorecard(read_table(spark, data_dir, "model_weights"))


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from their transactions and write the score table."""
    card = latest_scorecard(spark, data_dir)
    customers = aggregates_with_rfm(prepared_transactions(spark, data_dir))
    scores = R.score_table(customers, card)
    return overwrite_table(scores, f"{job_output(spark, 'score_all_customers')}/scores")


def check_inputs(customers: DataFrame, expected: dict[str, str]) -> None:
    """Fail clearly unless the table has the model's input columns with their types."""
    have = {f.name: f.dataType.simpleString() for f in customers.schema.fields}
    wrong = {c: (kind, have.get(c, "missing")) for c, kind in expected.items() if have.get(c) != kind}
    if wrong:
        raise ValueError(f"model inputs that don't fit, as (expected, found): {wrong}")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the latest model trained on this table; train one if there is none."""
    registry = model_registry(spark, data_dir)
    if ML.saved_versions(spark, registry):
        customers = aggregates_with_rfm(prepared_transactions(spark, data_dir))
    else:
        # Training reads the customers many times, so they are computed once for it and for the scores.
        customers = customer_table(spark, data_dir)
        train_on_customers(spark, data_dir, customers)
    version = max(ML.saved_versions(spark, registry))
    model = ML.load_model(spark, registry, version)
    signature = json.loads(spark.read.text(f"{registry}/version={version}/signature").first()[0])
    check_inputs(customers, signature["inputs"])
    p = F.col("risk_probability")
    scores = ML.score_with_model(model, customers).select(
        "CustomerId", p, F.floor(F.lit(100.0) * p).cast("int").alias("credit_score"), risk_category(p).alias("risk_category")
    )
    return overwrite_table(scores, f"{job_output(spark, 'score_with_saved_model')}/scores")


# Latest scorecard terms and each customer's log-odds over aggregates + RFM.
SCORECARD_CTE = CUSTOMER_RFM_CTE + """
, card AS (SELECT * FROM model_weights WHERE model_version = (SELECT max(model_version) FROM model_weights))
, customer_wide AS (
  SELECT a.CustomerId,
         coalesce(a.Amount_sum::DOUBLE, 0) AS Amount_sum,
         coalesce(a.Amount_mean::DOUBLE, 0) AS Amount_mean,
         coalesce(a.Amount_std::DOUBLE, 0) AS Amount_std,
         coalesce(a.Amount_count::DOUBLE, 0) AS Amount_count,
         coalesce(a.log_amount_sum::DOUBLE, 0) AS log_amount_sum,
         coalesce(a.log_amount_mean::DOUBLE, 0) AS log_amount_mean,
         coalesce(a.log_amount_std::DOUBLE, 0) AS log_amount_std,
         coalesce(a.FraudResult_sum::DOUBLE, 0) AS FraudResult_sum,
         coalesce(a.FraudResult_mean::DOUBLE, 0) AS FraudResult_mean,
         coalesce(a.TransactionHour_mean::DOUBLE, 0) AS TransactionHour_mean,
         coalesce(a.TransactionHour_std::DOUBLE, 0) AS TransactionHour_std,
         coalesce(a.TransactionDay_mean::DOUBLE, 0) AS TransactionDay_mean,
         coalesce(a.TransactionMonth_mean::DOUBLE, 0) AS TransactionMonth_mean,
         coalesce(a.TransactionYear_max::DOUBLE, 0) AS TransactionYear_max,
         coalesce(a.ProductId_mean_freq::DOUBLE, 0) AS ProductId_mean_freq,
         coalesce(a.ProviderId_mean_freq::DOUBLE, 0) AS ProviderId_mean_freq,
         coalesce(a.CountryCode::DOUBLE, 0) AS CountryCode,
         coalesce(a.PricingStrategy::DOUBLE, 0) AS PricingStrategy,
         coalesce(r.recency::DOUBLE, 0) AS recency, coalesce(r.frequency::DOUBLE, 0) AS frequency,
         coalesce(r.monetary::DOUBLE, 0) AS monetary
  FROM customer_aggregates a JOIN customer_rfm r USING (CustomerId)
)
, customer_cells AS (
  UNPIVOT customer_wide ON COLUMNS(* EXCLUDE (CustomerId)) INTO NAME term VALUE x
)
, customer_scores AS (
  SELECT CustomerId, 1 / (1 + exp(-z)) AS p FROM (
    SELECT k.CustomerId,
           (SELECT coalesce(sum(weight), 0) FROM card WHERE term = '(intercept)')
           + sum(w.weight * (coalesce(c.x, 0) - w.center) / w.scale) AS z
    FROM (SELECT DISTINCT CustomerId FROM customer_rfm) k
    CROSS JOIN (SELECT * FROM card WHERE term <> '(intercept)') w
    LEFT JOIN customer_cells c ON c.CustomerId = k.CustomerId AND c.term = w.term
    GROUP BY k.CustomerId
  )
)
"""

SCORE_ALL_CUSTOMERS_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + SCORECARD_CTE + """
SELECT CustomerId, p AS risk_probability, floor(100.0 * p)::INT AS credit_score,
       CASE WHEN p > 0.5 THEN 'High' ELSE 'Low' END AS risk_category
FROM customer_scores
"""


def explain_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each term of the latest scorecard adds to every customer's log-odds of high risk."""
    card = latest_scorecard(spark, data_dir)
    return R.explain_scores(aggregates_with_rfm(prepared_transactions(spark, data_dir)), card)


EXPLAIN_CUSTOMER_SCORES_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + SCORECARD_CTE + """
SELECT k.CustomerId, w.term, CASE WHEN w.term <> '(intercept)' THEN coalesce(c.x, 0) END AS value,
       CASE WHEN w.term = '(intercept)' THEN w.weight ELSE w.weight * (coalesce(c.x, 0) - w.center) / w.scale END AS contribution
FROM (SELECT DISTINCT CustomerId FROM customer_rfm) k CROSS JOIN card w
LEFT JOIN customer_cells c ON c.CustomerId = k.CustomerId AND c.term = w.term
"""


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per credit-score decile band and risk category (latest scorecard)."""
    card = latest_scorecard(spark, data_dir)
    customers = aggregates_with_rfm(prepared_transactions(spark, data_dir))
    return R.score_band_distribution(R.score_table(customers, card))


SCORE_BAND_DISTRIBUTION_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + SCORECARD_CTE + """
, banded AS (
  SELECT least(floor(floor(100.0 * p) / 10) * 10, 90)::INT AS band_low,
         CASE WHEN p > 0.5 THEN 'High' ELSE 'Low' END AS risk_category
  FROM customer_scores
)
SELECT band_low::VARCHAR || '-' || CASE WHEN band_low = 90 THEN '100' ELSE (band_low + 9)::VARCHAR END AS score_band,
       risk_category, count(*)::BIGINT AS customers, count(*)::DOUBLE / (SELECT count(*) FROM banded) AS share
FROM banded GROUP BY band_low, risk_category
"""


def score_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requested customer ids; ids without transactions are reported as not found.

    Only the requested customers' transactions are aggregated (a semi join
    before the grouping); frequency encodings and the snapshot still use the
    whole table.
    """
    card = latest_scorecard(spark, data_dir)
    lookups = read_table(spark, data_dir, "score_lookups")
    requested = lookups.where(F.col("CustomerId").isNotNull()).select("CustomerId").distinct()
    customers = aggregates_with_rfm(prepared_transactions(spark, data_dir), customers=requested)
    scored = R.score_table(customers, card).withColumn("_found", F.lit(True))
    return lookups.join(scored, "CustomerId", "left").select(
        "lookup_id",
        "CustomerId",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "risk_probability",
        "credit_score",
        "risk_category",
    )


SCORE_CUSTOMER_IDS_SQL = PREPARED_TRANSACTIONS_SQL + CUSTOMER_AGGREGATES_CTE + SCORECARD_CTE + """
SELECT l.lookup_id, l.CustomerId, s.CustomerId IS NOT NULL AS found, s.p AS risk_probability,
       floor(100.0 * s.p)::INT AS credit_score,
       CASE WHEN s.p > 0.5 THEN 'High' WHEN s.p IS NOT NULL THEN 'Low' END AS risk_category
FROM score_lookups l LEFT JOIN customer_scores s USING (CustomerId)
"""


def coerce_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric value per key of every well-formed scoring payload."""
    return R.expand_payloads(read_table(spark, data_dir, "score_requests"))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, coerce and score a table of scoring requests with the latest scorecard."""
    card = latest_scorecard(spark, data_dir)
    return R.score_payloads(read_table(spark, data_dir, "score_requests"), card)


# Payload parsing and coercion in DuckDB SQL: one row per (request row, key)
# of every well-formed payload with its coerced value, plus the reason a body
# is unusable. A body with a repeated key is not valid JSON for Spark's parser.
PAYLOAD_CTE = r"""
WITH req AS (
  SELECT row_number() OVER () AS rid, request_id, CustomerId, body, json_valid(body) AS valid
  FROM score_requests
),
shaped AS (
  SELECT *, CASE WHEN valid THEN json_type(body) END AS doc_type,
            CASE WHEN valid THEN json_type(body, '$.features') END AS feat_type
  FROM req
),
usable AS (SELECT rid, body FROM shaped WHERE doc_type = 'OBJECT' AND feat_type = 'OBJECT'),
entries AS (
  SELECT u.rid, e.key AS feature, e.type AS t, e.value ->> '$' AS s
  FROM usable u, json_each(u.body, '$.features') e
),
duplicated AS (SELECT rid FROM entries GROUP BY rid HAVING count(*) <> count(DISTINCT feature)),
coerced AS (
  SELECT rid, feature, t,
    CASE WHEN t = 'NULL' THEN 0.0
         WHEN t = 'BOOLEAN' THEN CASE WHEN s = 'true' THEN 1.0 ELSE 0.0 END
         WHEN t = 'VARCHAR' THEN coalesce(
              CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN s::DOUBLE END, 0.0)
         WHEN t IN ('ARRAY', 'OBJECT') THEN NULL
         ELSE s::DOUBLE END AS raw
  FROM entries WHERE rid NOT IN (SELECT rid FROM duplicated)
),
problems AS (
  SELECT s.*,
    CASE WHEN NOT valid OR s.rid IN (SELECT rid FROM duplicated) THEN 'body is not valid JSON'
         WHEN doc_type <> 'OBJECT' THEN 'body is not a JSON object'
         WHEN feat_type IS NULL THEN 'missing member ''features'''
         WHEN feat_type <> 'OBJECT' THEN '''features'' is not an object' END AS problem
  FROM shaped s
)
"""

COERCE_REQUEST_FEATURES_SQL = PAYLOAD_CTE + """
SELECT r.request_id, c.feature, CASE WHEN isinf(c.raw) THEN NULL ELSE c.raw END AS value
FROM coerced c JOIN req r USING (rid)
"""

SCORE_REQUESTS_BATCH_SQL = PAYLOAD_CTE + f"""
, card AS (SELECT * FROM model_weights WHERE model_version = (SELECT max(model_version) FROM model_weights))
, terms AS (SELECT term, center, scale, weight FROM card WHERE term <> '(intercept)')
, missing AS (
  SELECT p.rid, string_agg(t.term, ', ' ORDER BY t.term) AS names
  FROM problems p CROSS JOIN terms t
  WHERE p.problem IS NULL AND NOT EXISTS (SELECT 1 FROM coerced c WHERE c.rid = p.rid AND c.feature = t.term)
  GROUP BY p.rid
)
, extra AS (
  SELECT c.rid, string_agg(c.feature, ', ' ORDER BY c.feature) AS names
  FROM coerced c WHERE c.feature NOT IN (SELECT term FROM terms) GROUP BY c.rid
)
, bad_values AS (
  SELECT rid, arg_min('feature ''' || feature || ''': '
                      || CASE WHEN t = 'ARRAY' THEN 'array value' WHEN t = 'OBJECT' THEN 'object value'
                              ELSE 'infinite value' END, feature) AS message
  FROM coerced WHERE feature IN (SELECT term FROM terms) AND (raw IS NULL OR isinf(raw))
  GROUP BY rid
)
, z AS (
  SELECT c.rid, (SELECT coalesce(sum(weight), 0) FROM card WHERE term = '(intercept)')
                + sum(t.weight * (c.raw - t.center) / t.scale) AS z
  FROM coerced c JOIN terms t ON t.term = c.feature GROUP BY c.rid
)
, judged AS (
  SELECT p.rid, p.request_id, p.CustomerId,
         coalesce(p.problem, 'missing features: ' || m.names, 'unexpected features: ' || e.names, b.message) AS error,
         1 / (1 + exp(-z.z)) AS prob
  FROM problems p
  LEFT JOIN missing m USING (rid) LEFT JOIN extra e USING (rid)
  LEFT JOIN bad_values b USING (rid) LEFT JOIN z USING (rid)
)
SELECT request_id, CustomerId, error,
       CASE WHEN error IS NULL THEN {round_probability_sql("prob")} END AS risk_probability,
       CASE WHEN error IS NULL THEN floor(100.0 * prob)::INT END AS credit_score,
       CASE WHEN error IS NULL THEN CASE WHEN prob > 0.5 THEN 'High' ELSE 'Low' END END AS risk_category
FROM judged
"""
