"""Streaming jobs: stopping and resuming from the checkpoint loses and repeats nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from riskbeam.operators import scoring as R
from riskbeam.operators.aggregates import customer_aggregates
from riskbeam.operators.prepare import prepare_transactions
from riskbeam.operators.rfm import customer_rfm
from riskbeam.sources.tables import read_table
from riskbeam.streaming import jobs as J


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one folder each."""
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        with_part.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage_input(spark, src_paths, target):
    """Copy staged part files into the stream's input folder (new files only)."""
    for i, p in enumerate(src_paths):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(target)


def _sorted(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_aggregate_and_rfm_streams_resume(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="riskbeam-stream-")
    raw = read_table(spark, small_dir, "transactions")
    # Repeat some rows so the stream must count copies each time they arrive.
    raw = raw.unionByName(raw.limit(50))
    parts = _write_parts(raw, os.path.join(scratch, "staged"), 4)
    source = os.path.join(scratch, "input")
    agg_paths = J.StreamPaths(os.path.join(scratch, "agg_ckpt"), os.path.join(scratch, "agg_out"))
    rfm_paths = J.StreamPaths(os.path.join(scratch, "rfm_ckpt"), os.path.join(scratch, "rfm_out"))
    snapshot = dt.datetime(2026, 1, 1)

    # First run sees half of the files, then stops.
    _stage_input(spark, parts[:2], source)
    J.run_aggregates_stream(spark, J.read_folder_stream(spark, source, "transactions", 1), agg_paths)
    J.run_rfm_stream(spark, J.read_folder_stream(spark, source, "transactions", 1), rfm_paths, snapshot)
    # The aggregate changes so far are folded into a snapshot; later batches go on top of it.
    assert J.compact_changes(spark, agg_paths, ["CustomerId", "kind", "value"], J.AGG_STATE_SCHEMA) is not None
    # The rest arrives; the restarted jobs resume from their checkpoints.
    _stage_input(spark, parts[2:], source)
    got_agg = J.run_aggregates_stream(spark, J.read_folder_stream(spark, source, "transactions", 1), agg_paths)
    got_rfm = J.run_rfm_stream(spark, J.read_folder_stream(spark, source, "transactions", 1), rfm_paths, snapshot)
    # A third run with nothing new must not change anything.
    again = J.run_aggregates_stream(spark, J.read_folder_stream(spark, source, "transactions", 1), agg_paths)
    # Folding the change batches into a snapshot keeps the state the same, and
    # further batches are read on top of it.
    assert J.compact_changes(spark, rfm_paths, ["CustomerId"], J.RFM_STATE_SCHEMA) is not None
    compacted = J.rfm_from_state(J.current_state(spark, rfm_paths, ["CustomerId"], J.RFM_STATE_SCHEMA), snapshot)
    assert _sorted(compacted) == _sorted(got_rfm)

    prepared = prepare_transactions(raw)
    assert _sorted(got_agg) == _sorted(customer_aggregates(prepared))
    assert _sorted(again) == _sorted(got_agg)
    assert _sorted(got_rfm) == _sorted(customer_rfm(prepared, snapshot=snapshot))


def test_request_stream_equals_batch_after_restart(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="riskbeam-requests-")
    requests = read_table(spark, small_dir, "score_requests")
    card = R.load_latest_scorecard(read_table(spark, small_dir, "model_weights"))
    parts = _write_parts(requests, os.path.join(scratch, "staged"), 3)
    source = os.path.join(scratch, "input")
    paths = J.StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "out"))
    _stage_input(spark, parts[:1], source)
    J._run_to_end(J.start_request_scoring(J.read_folder_stream(spark, source, "score_requests", 1), card, paths))
    _stage_input(spark, parts[1:], source)
    J._run_to_end(J.start_request_scoring(J.read_folder_stream(spark, source, "score_requests", 1), card, paths))
    J._run_to_end(J.start_request_scoring(J.read_folder_stream(spark, source, "score_requests", 1), card, paths))
    sink = spark.read.parquet(paths.output)
    assert _sorted(sink) == _sorted(R.score_payloads(requests, card))


def test_aggregate_stream_holds_no_state_in_memory(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="riskbeam-state-")
    raw = read_table(spark, small_dir, "transactions")
    raw.repartition(2).write.parquet(os.path.join(scratch, "input"))
    paths = J.StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "out"))
    stream = J.read_folder_stream(spark, os.path.join(scratch, "input"), "transactions", 1)
    got = J.run_aggregates_stream(spark, stream, paths)
    assert not os.path.exists(os.path.join(paths.checkpoint, "state"))
    assert _sorted(got) == _sorted(customer_aggregates(prepare_transactions(raw)))
