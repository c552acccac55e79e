"""Jobs that segment customers on RFM and derive the proxy high-risk label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import segments as S
from riskbeam.operators.kmeans import fit_rfm_kmeans
from riskbeam.operators.migration import risk_migration
from riskbeam.operators.rfm import customer_rfm
from riskbeam.plans.common import PREPARED_TRANSACTIONS_SQL, prepared_transactions
from riskbeam.plans.customers import CUSTOMER_RFM_CTE
from riskbeam.session import materialize
from riskbeam.sources.tables import read_table


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer RFM, computed once: the scaling fit and the output both read it."""
    return materialize(customer_rfm(prepared_transactions(spark, data_dir)))


def _centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_centers")


def _labeled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with cluster, distance and proxy label of the stored cluster centres."""
    return S.labeled_rfm(_rfm(spark, data_dir), _centers(spark, data_dir))


def assign_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored RFM centre of every customer, in standardised units."""
    return S.assigned(_labeled_rfm(spark, data_dir))


# Standardisation over customers with a valid latest time, and the nearest
# stored centre per customer (ties to the lower id), in DuckDB SQL.
ASSIGNMENT_CTE = CUSTOMER_RFM_CTE + """
, seg AS (SELECT * FROM customer_rfm WHERE recency IS NOT NULL)
, stats AS (
  SELECT avg(recency) AS mr, avg(frequency) AS mf, avg(monetary) AS mm,
         CASE WHEN stddev_pop(recency) > 0 THEN stddev_pop(recency) ELSE 1 END AS sr,
         CASE WHEN stddev_pop(frequency) > 0 THEN stddev_pop(frequency) ELSE 1 END AS sf,
         CASE WHEN stddev_pop(monetary) > 0 THEN stddev_pop(monetary) ELSE 1 END AS sm
  FROM seg
)
, dist AS (
  SELECT s.CustomerId, c.cluster::INT AS cluster,
         sqrt(pow(coalesce((s.recency - st.mr) / st.sr, 0) - (c.recency - st.mr) / st.sr, 2)
            + pow(coalesce((s.frequency - st.mf) / st.sf, 0) - (c.frequency - st.mf) / st.sf, 2)
            + pow(coalesce((s.monetary - st.mm) / st.sm, 0) - (c.monetary - st.mm) / st.sm, 2)) AS distance
  FROM seg s, stats st, cluster_centers c
)
, assignment AS (
  SELECT CustomerId, cluster, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY distance, cluster) AS rn FROM dist
  ) WHERE rn = 1
)
, ranked_centers AS (
  SELECT cluster::INT AS cluster, recency,
         rank() OVER (ORDER BY recency DESC) + rank() OVER (ORDER BY frequency + monetary ASC) AS rank_sum
  FROM cluster_centers
)
, high_risk AS (SELECT cluster FROM ranked_centers ORDER BY rank_sum, recency DESC, cluster LIMIT 1)
, proxy_labels AS (
  SELECT r.CustomerId, a.cluster,
         CASE WHEN a.cluster IS NOT NULL THEN (a.cluster = (SELECT cluster FROM high_risk))::INT END AS is_high_risk
  FROM customer_rfm r LEFT JOIN assignment a USING (CustomerId)
)
"""

ASSIGN_RFM_CLUSTERS_SQL = PREPARED_TRANSACTIONS_SQL + ASSIGNMENT_CTE + """
SELECT CustomerId, cluster, distance FROM assignment
"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean RFM of the customers assigned to each stored centre."""
    return S.cluster_profile(_labeled_rfm(spark, data_dir), _centers(spark, data_dir))


CLUSTER_PROFILE_SQL = PREPARED_TRANSACTIONS_SQL + ASSIGNMENT_CTE + """
SELECT c.cluster::INT AS cluster, count(r.CustomerId)::BIGINT AS customers,
       avg(r.recency)::DOUBLE AS recency, avg(r.frequency)::DOUBLE AS frequency, avg(r.monetary) AS monetary
FROM cluster_centers c
LEFT JOIN assignment a ON a.cluster = c.cluster
LEFT JOIN customer_rfm r ON r.CustomerId = a.CustomerId
GROUP BY c.cluster
"""


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disengaged cluster among the stored centres."""
    return S.high_risk_cluster(_centers(spark, data_dir))


HIGH_RISK_CLUSTER_SQL = """
WITH ranked_centers AS (
  SELECT cluster::INT AS cluster, recency,
         rank() OVER (ORDER BY recency DESC) + rank() OVER (ORDER BY frequency + monetary ASC) AS rank_sum
  FROM cluster_centers
)
SELECT cluster FROM ranked_centers ORDER BY rank_sum, recency DESC, cluster LIMIT 1
"""


def proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk proxy label of every customer from the stored centres."""
    return S.proxy_labels(_rfm(spark, data_dir), _centers(spark, data_dir))


PROXY_LABELS_SQL = PREPARED_TRANSACTIONS_SQL + ASSIGNMENT_CTE + """
SELECT CustomerId, cluster, is_high_risk FROM proxy_labels
"""


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk count, labeled total and rate."""
    return S.label_summary(proxy_labels(spark, data_dir))


LABEL_SUMMARY_SQL = PREPARED_TRANSACTIONS_SQL + ASSIGNMENT_CTE + """
SELECT count_if(is_high_risk = 1)::BIGINT AS high_risk, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN count_if(is_high_risk = 1)::DOUBLE / count(*) END AS rate
FROM proxy_labels WHERE is_high_risk IS NOT NULL
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labeled customers per label value."""
    return S.label_distribution(proxy_labels(spark, data_dir))


LABEL_DISTRIBUTION_SQL = PREPARED_TRANSACTIONS_SQL + ASSIGNMENT_CTE + """
SELECT is_high_risk, count(*)::BIGINT AS customers, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM proxy_labels WHERE is_high_risk IS NOT NULL GROUP BY is_high_risk
ORDER BY share DESC, is_high_risk
"""


def rfm_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean RFM per proxy label value."""
    return S.rfm_by_risk(_labeled_rfm(spark, data_dir))


RFM_BY_RISK_SQL = PREPARED_TRANSACTIONS_SQL + ASSIGNMENT_CTE + """
SELECT l.is_high_risk, avg(r.recency)::DOUBLE AS recency, avg(r.frequency)::DOUBLE AS frequency,
       avg(r.monetary) AS monetary
FROM proxy_labels l JOIN customer_rfm r USING (CustomerId)
WHERE l.is_high_risk IS NOT NULL GROUP BY l.is_high_risk
"""


def rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three RFM segments fitted with k-means (10 seeded starts, seed 42)."""
    rfm = _rfm(spark, data_dir)
    seg = fit_rfm_kmeans(rfm)
    return S.assigned(seg.with_clusters(rfm)).select("CustomerId", "cluster")


def rfm_kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted RFM centres in original units with their sizes."""
    rfm = _rfm(spark, data_dir)
    seg = fit_rfm_kmeans(rfm)
    members = S.segmentable(seg.with_clusters(rfm))
    return members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in S.RFM],
    )


def monthly_risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers enter, stay in or leave the high-risk segment each month, by the stored centres.

    A label that many customers lose again a month later is no stable ground
    for a credit decision.
    """
    return risk_migration(prepared_transactions(spark, data_dir), _centers(spark, data_dir))


MONTHLY_RISK_MIGRATION_SQL = PREPARED_TRANSACTIONS_SQL + """
, timed_rows AS (
  SELECT CustomerId, TransactionStartTime AS t, Value, date_trunc('month', TransactionStartTime)::DATE AS month
  FROM prepared WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL
)
, months AS (SELECT DISTINCT month, month + INTERVAL 1 MONTH AS month_end FROM timed_rows)
, month_rfm AS (
  SELECT m.month, r.CustomerId, count(*) AS frequency,
         floor(epoch_us(m.month_end - max(r.t)) / 86400000000.0) AS recency,
         CASE WHEN coalesce(sum(r.Value), 0) > -1 THEN ln(1 + coalesce(sum(r.Value), 0)) ELSE 0 END AS monetary
  FROM months m JOIN timed_rows r ON r.t < m.month_end GROUP BY m.month, m.month_end, r.CustomerId
)
, month_scales AS (
  SELECT month, coalesce(nullif(stddev_pop(recency), 0), 1) AS sr, coalesce(nullif(stddev_pop(frequency), 0), 1) AS sf,
         coalesce(nullif(stddev_pop(monetary), 0), 1) AS sm
  FROM month_rfm GROUP BY month
)
, month_clusters AS (
  SELECT month, CustomerId, arg_min(c.cluster, (round(pow((r.recency - c.recency) / sr, 2)
         + pow((r.frequency - c.frequency) / sf, 2) + pow((r.monetary - c.monetary) / sm, 2), 12), c.cluster)) AS cluster
  FROM month_rfm r JOIN month_scales USING (month) CROSS JOIN cluster_centers c GROUP BY month, CustomerId
)
, disengaged AS (
  SELECT cluster FROM (
    SELECT cluster, recency, rank() OVER (ORDER BY recency DESC) + rank() OVER (ORDER BY frequency + monetary) AS ranks
    FROM cluster_centers
  ) ORDER BY ranks, recency DESC, cluster LIMIT 1
)
, month_labels AS (
  SELECT month, CustomerId, CASE WHEN cluster = (SELECT cluster FROM disengaged) THEN 'High' ELSE 'Low' END AS risk
  FROM month_clusters
)
, moves AS (
  SELECT *, coalesce(lag(risk) OVER (PARTITION BY CustomerId ORDER BY month), 'New') AS previous_risk FROM month_labels
)
SELECT month, previous_risk, risk, count(*)::BIGINT AS customers FROM moves GROUP BY ALL
"""
