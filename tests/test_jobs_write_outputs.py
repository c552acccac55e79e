"""Jobs that write tables: side outputs and append-only logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskbeam.plans import customers, evaluation
from riskbeam.session import job_output


def test_ingest_writes_prepared_table_and_rejected_times(spark, small_dir):
    prepared = customers.ingest_transactions(spark, small_dir)
    raw_rows = customers.raw_transactions(spark, small_dir).count()
    assert prepared.count() == raw_rows
    rejected = spark.read.parquet(f"{job_output(spark, 'ingest_transactions')}/rejected_time")
    report = {r["check"]: r["rows"] for r in customers.transaction_quality_report(spark, small_dir).collect()}
    assert rejected.count() == report["invalid_time"]
    assert prepared.where(F.isnan("Amount")).count() == 0


def test_run_log_only_appends(spark, small_dir):
    first = sorted(evaluation.run_metrics_log(spark, small_dir).collect())
    log_path = f"{job_output(spark, 'run_metrics_log')}/log"
    before = sorted(spark.read.parquet(log_path).collect())
    second = sorted(evaluation.run_metrics_log(spark, small_dir).collect())
    after = spark.read.parquet(log_path)
    assert first == second
    assert after.count() == len(before) + len(second)
    kept = sorted(after.where(F.col("log_batch").isin([r["log_batch"] for r in before])).collect())
    assert kept == before


def test_score_bands_cover_every_customer(spark, small_dir):
    from riskbeam.plans import scoring

    bands = scoring.score_band_distribution(spark, small_dir).collect()
    scored = scoring.score_all_customers(spark, small_dir).count()
    assert sum(r["customers"] for r in bands) == scored
    assert abs(sum(r["share"] for r in bands) - 1.0) < 1e-9
    assert all(r["risk_category"] in ("High", "Low") for r in bands)
