"""Jobs over held-out model predictions: metrics, ROC, leaderboard, bands, run log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.scoring import round_probability_sql
from riskbeam.functions.timeparse import ntz_literal
from riskbeam.operators import metrics as M
from riskbeam.operators.calibration import calibrate
from riskbeam.session import job_output
from riskbeam.sources.sinks import append_table
from riskbeam.sources.tables import read_table


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


# Held-out rows that count (label and probability present), with per-score
# positive / negative counts, in DuckDB SQL.
SCORED_SQL = """
WITH s AS (
  SELECT run_id, model_family, is_high_risk, risk_probability FROM holdout_predictions
  WHERE is_high_risk IS NOT NULL AND risk_probability IS NOT NULL
),
counts AS (
  SELECT run_id, model_family, risk_probability AS p,
         count_if(is_high_risk = 1) AS pos, count_if(is_high_risk <> 1) AS neg
  FROM s GROUP BY ALL
),
auc AS (
  SELECT run_id, model_family,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (nb + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
  FROM (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model_family ORDER BY p
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
    FROM counts
  ) GROUP BY ALL
),
confusion AS (
  SELECT run_id, model_family,
         count_if(is_high_risk = 1 AND risk_probability > 0.5) AS tp,
         count_if(is_high_risk <> 1 AND risk_probability > 0.5) AS fp,
         count_if(is_high_risk <> 1 AND risk_probability <= 0.5) AS tn,
         count_if(is_high_risk = 1 AND risk_probability <= 0.5) AS fn
  FROM s GROUP BY ALL
),
metrics AS (
  SELECT run_id, model_family, (tp + fp + tn + fn)::BIGINT AS rows,
         (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM confusion
)
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn at the 0.5 threshold per model run."""
    return M.confusion_counts(_preds(spark, data_dir))


CONFUSION_COUNTS_SQL = SCORED_SQL + """
SELECT run_id, model_family, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn
FROM confusion
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per model run."""
    return M.classification_metrics(_preds(spark, data_dir))


CLASSIFICATION_METRICS_SQL = SCORED_SQL + """
SELECT run_id, model_family, rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM metrics
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model run."""
    return M.roc_auc(_preds(spark, data_dir))


ROC_AUC_SQL = SCORED_SQL + """
SELECT run_id, model_family, roc_auc FROM auc
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model run from binned scores (bounded state per group)."""
    return M.approx_roc_auc(_preds(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points thinned to corners per model run."""
    return M.roc_curve(_preds(spark, data_dir))


ROC_CURVE_SQL = SCORED_SQL + """
, cum AS (
  SELECT run_id, model_family, p, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         lead(pos) OVER w2 AS pos_next, lead(neg) OVER w2 AS neg_next,
         row_number() OVER w2 AS rn
  FROM counts
  WINDOW w AS (PARTITION BY run_id, model_family ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY run_id, model_family ORDER BY p DESC)
),
kept AS (
  SELECT * FROM cum WHERE rn = 1 OR pos_next IS NULL OR pos_next <> pos OR neg_next <> neg
),
totals AS (SELECT run_id, model_family, sum(pos) AS P, sum(neg) AS N FROM counts GROUP BY ALL),
pts AS (
  SELECT run_id, model_family,
         (row_number() OVER (PARTITION BY run_id, model_family ORDER BY p DESC))::INT AS point,
         p AS threshold, tp, fp FROM kept
  UNION ALL
  SELECT run_id, model_family, 0, 'Infinity'::DOUBLE, 0, 0 FROM totals
)
SELECT pts.run_id, pts.model_family, point, threshold,
       CASE WHEN N > 0 THEN fp::DOUBLE / N END AS fpr,
       CASE WHEN P > 0 THEN tp::DOUBLE / P END AS tpr
FROM pts JOIN totals USING (run_id, model_family)
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model families of each run ranked by held-out ROC AUC."""
    return M.model_leaderboard(_preds(spark, data_dir))


MODEL_LEADERBOARD_SQL = SCORED_SQL + """
, ranked AS (
  SELECT run_id, model_family, roc_auc,
         (row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST,
            CASE model_family WHEN 'logistic' THEN 0 WHEN 'random_forest' THEN 1
                              WHEN 'xgboost' THEN 2 ELSE 3 END, model_family))::INT AS rank
  FROM auc
)
SELECT run_id, model_family, roc_auc, rank, (rank = 1 AND coalesce(roc_auc > 0, false)) AS best FROM ranked
"""


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score and risk band of every held-out prediction."""
    return M.risk_bands(_preds(spark, data_dir))


RISK_BANDS_SQL = f"""
SELECT run_id, model_family, CustomerId, {round_probability_sql("risk_probability")} AS probability_4dp,
       floor(100.0 * risk_probability)::INT AS credit_score,
       CASE WHEN risk_probability > 0.5 THEN 'High' WHEN risk_probability IS NOT NULL THEN 'Low' END AS risk_category
FROM holdout_predictions
"""


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk rate really observed at each predicted probability, per run and family."""
    return calibrate(_preds(spark, data_dir))


# The best rising fit at a score: the highest, over stretches that begin at or
# below it, of the lowest rate among their ends at or above it.
CALIBRATE_PROBABILITIES_SQL = """
WITH counts AS (
  SELECT run_id, model_family, risk_probability, count(*) AS customers, count_if(is_high_risk = 1) AS high_risk
  FROM holdout_predictions
  WHERE is_high_risk IN (0, 1) AND NOT isnan(risk_probability)
  GROUP BY ALL
),
summed AS (
  SELECT *, sum(customers) OVER w AS n, sum(high_risk) OVER w AS h
  FROM counts WINDOW w AS (PARTITION BY run_id, model_family ORDER BY risk_probability)
),
lowest AS (
  SELECT b.*, min((b.h - a.h + a.high_risk)::DOUBLE / (b.n - a.n + a.customers)::DOUBLE) OVER (
           PARTITION BY b.run_id, b.model_family, a.risk_probability ORDER BY b.risk_probability DESC) AS rate
  FROM summed a JOIN summed b
    ON a.run_id IS NOT DISTINCT FROM b.run_id AND a.model_family IS NOT DISTINCT FROM b.model_family
   AND a.risk_probability <= b.risk_probability
)
SELECT run_id, model_family, risk_probability, customers, high_risk::BIGINT AS high_risk, max(rate) AS calibrated
FROM lowest GROUP BY ALL
"""


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five held-out metrics per model run and append them to the run log.

    Each call appends a new batch (tagged with a batch id and time); rows
    already logged are never rewritten. Returns the batch just appended, read
    back from the log.
    """
    batch = uuid.uuid4().hex
    log_path = f"{job_output(spark, 'run_metrics_log')}/log"
    rows = M.run_metrics(_preds(spark, data_dir)).select(
        *M.GROUP,
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        F.lit(batch).alias("log_batch"),
        ntz_literal(dt.datetime.now(dt.timezone.utc)).alias("logged_at"),
    )
    append_table(rows, log_path)
    logged = spark.read.parquet(log_path)
    return logged.where(F.col("log_batch") == batch).select(
        *M.GROUP, "accuracy", "precision", "recall", "f1", "roc_auc"
    )


RUN_METRICS_LOG_SQL = SCORED_SQL + """
SELECT m.run_id, m.model_family, m.accuracy, m.precision, m.recall,
       CASE WHEN m.precision + m.recall = 0 THEN 0.0
            ELSE 2 * m.precision * m.recall / (m.precision + m.recall) END AS f1,
       a.roc_auc
FROM metrics m LEFT JOIN auc a USING (run_id, model_family)
"""
