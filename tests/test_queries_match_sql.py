"""Every job with reference SQL returns what DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest

from riskbeam.plans import customers, evaluation, features, scoring, segments
from riskbeam.streaming import jobs as streams
from tests.compare import assert_same

JOBS = {
    "ingest_transactions": (customers.ingest_transactions, customers.INGEST_TRANSACTIONS_SQL),
    "transaction_quality_report": (customers.transaction_quality_report, customers.TRANSACTION_QUALITY_REPORT_SQL),
    "transaction_time_parts": (customers.transaction_time_parts, customers.TRANSACTION_TIME_PARTS_SQL),
    "snapshot_date": (customers.snapshot_date, customers.SNAPSHOT_DATE_SQL),
    "customer_rfm": (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "amount_stats": (customers.amount_stats, customers.AMOUNT_STATS_SQL),
    "log_amount_stats": (customers.log_amount_stats, customers.LOG_AMOUNT_STATS_SQL),
    "fraud_exposure": (customers.fraud_exposure, customers.FRAUD_EXPOSURE_SQL),
    "time_profile": (customers.time_profile, customers.TIME_PROFILE_SQL),
    "category_modes": (customers.category_modes, customers.CATEGORY_MODES_SQL),
    "value_frequency": (customers.value_frequency, customers.VALUE_FREQUENCY_SQL),
    "mean_frequency": (customers.mean_frequency, customers.MEAN_FREQUENCY_SQL),
    "customer_aggregates": (customers.customer_aggregates, customers.CUSTOMER_AGGREGATES_SQL),
    "numeric_medians": (features.numeric_medians, features.NUMERIC_MEDIANS_SQL),
    "standardize_aggregates": (features.standardize_aggregates, features.STANDARDIZE_AGGREGATES_SQL),
    "one_hot_categories": (features.one_hot_categories, features.ONE_HOT_CATEGORIES_SQL),
    "preprocess_aggregates": (features.preprocess_aggregates, features.PREPROCESS_AGGREGATES_SQL),
    "variance_selection": (features.variance_selection, features.VARIANCE_SELECTION_SQL),
    "build_customer_features": (features.build_customer_features, features.BUILD_CUSTOMER_FEATURES_SQL),
    "build_median_filled_features": (
        features.build_median_filled_features,
        features.BUILD_MEDIAN_FILLED_FEATURES_SQL,
    ),
    "apply_saved_preparation": (features.apply_saved_preparation, features.APPLY_SAVED_PREPARATION_SQL),
    "labeled_features_given_centers": (
        features.labeled_features_given_centers,
        features.LABELED_FEATURES_GIVEN_CENTERS_SQL,
    ),
    "woe_bins": (features.woe_bins, features.WOE_BINS_SQL),
    "information_value": (features.information_value, features.INFORMATION_VALUE_SQL),
    "woe_transform": (features.woe_transform, features.WOE_TRANSFORM_SQL),
    "assign_rfm_clusters": (segments.assign_rfm_clusters, segments.ASSIGN_RFM_CLUSTERS_SQL),
    "cluster_profile": (segments.cluster_profile, segments.CLUSTER_PROFILE_SQL),
    "high_risk_cluster": (segments.high_risk_cluster, segments.HIGH_RISK_CLUSTER_SQL),
    "proxy_labels": (segments.proxy_labels, segments.PROXY_LABELS_SQL),
    "label_summary": (segments.label_summary, segments.LABEL_SUMMARY_SQL),
    "label_distribution": (segments.label_distribution, segments.LABEL_DISTRIBUTION_SQL),
    "rfm_by_risk": (segments.rfm_by_risk, segments.RFM_BY_RISK_SQL),
    "classification_metrics": (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "model_leaderboard": (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    "run_metrics_log": (evaluation.run_metrics_log, evaluation.RUN_METRICS_LOG_SQL),
    "risk_bands": (evaluation.risk_bands, evaluation.RISK_BANDS_SQL),
    "calibrate_probabilities": (evaluation.calibrate_probabilities, evaluation.CALIBRATE_PROBABILITIES_SQL),
    "score_all_customers": (scoring.score_all_customers, scoring.SCORE_ALL_CUSTOMERS_SQL),
    "monthly_risk_migration": (segments.monthly_risk_migration, segments.MONTHLY_RISK_MIGRATION_SQL),
    "explain_customer_scores": (scoring.explain_customer_scores, scoring.EXPLAIN_CUSTOMER_SCORES_SQL),
    "score_customer_ids": (scoring.score_customer_ids, scoring.SCORE_CUSTOMER_IDS_SQL),
    "score_band_distribution": (scoring.score_band_distribution, scoring.SCORE_BAND_DISTRIBUTION_SQL),
    "coerce_request_features": (scoring.coerce_request_features, scoring.COERCE_REQUEST_FEATURES_SQL),
    "score_requests_batch": (scoring.score_requests_batch, scoring.SCORE_REQUESTS_BATCH_SQL),
    "score_requests_stream": (streams.score_requests_stream, scoring.SCORE_REQUESTS_BATCH_SQL),
    "rfm_stream": (streams.rfm_stream, customers.CUSTOMER_RFM_SQL),
    "customer_aggregates_stream": (streams.customer_aggregates_stream, customers.CUSTOMER_AGGREGATES_SQL),
}

# The smallest scale, and the copy with NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = JOBS[name]
    assert_same(job(spark, data_dir), sql, data_dir)
