"""Structured Streaming jobs: scoring requests, RFM state and customer aggregates.

Sources are Parquet folders read as file streams with the declared schema.
Every job keeps its progress (and any aggregation state) in a checkpoint, so
stopping it at any point and starting it again with the same checkpoint
processes every input row exactly once.

* Request scoring is stateless: each micro-batch is validated and scored with
  the scorecard loaded once when the job starts, and appended to a Parquet
  sink whose commit log makes the output exactly-once.
* RFM is a streaming aggregation. In update mode every micro-batch emits the
  keys it changed; they are written to a ``batch=<id>`` folder of a change
  table (overwritten if the batch is replayed after a failure, so replays are
  idempotent), and the current table is the latest row of every key.
* Customer aggregates sum up each micro-batch on its own and write the sums to
  such a change table; the state of a key is the sum of its rows. So the state
  lives in files, not in the executors' memory, however many customers there are.

Completed batches are folded into snapshot tables from time to time, so reading
the state does not grow with the number of batches.

For the 21-column aggregates the state is kept per (customer, column, value):
one 'row' group per customer holds the amount / time statistics, and value
counts per customer feed the modes and the frequency encodings, which depend
on every row seen. The final step derives the table with batch DataFrame
code, so arrival order and batch sizes do not matter.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskbeam.functions.numeric import int_spread, log_abs1p, nan_to_null
from riskbeam.functions.timeparse import ntz_literal, parse_event_time, time_parts
from riskbeam.operators import scoring as R
from riskbeam.operators.aggregates import AGGREGATE_COLUMNS, fill_aggregates
from riskbeam.operators.prepare import prepare_transactions
from riskbeam.operators.rfm import rfm_from_inputs, snapshot_table
from riskbeam.session import job_output
from riskbeam.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

KEY = "CustomerId"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str


# Version of each job's state and output layout; a new layout starts a new
# checkpoint instead of failing on an incompatible one.
STATE_LAYOUT = {"score_requests_stream": 1, "rfm_stream": 1, "customer_aggregates_stream": 2}


def stream_paths(spark: SparkSession, job: str, source: str) -> StreamPaths:
    """Stable folders for one job reading one source (so a restart resumes)."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = f"{job_output(spark, job)}/layout{STATE_LAYOUT.get(job, 1)}-{tag}"
    return StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def read_table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Stream the Parquet files of table ``name`` inside ``source_dir``.

    A table stored as a folder of part files is streamed as that folder; a
    single file ``<name>.parquet`` is picked out of the tables beside it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return read_folder_stream(spark, table_path(source_dir, name), name, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def read_folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None):
    """Stream every Parquet file of a folder holding only table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# --------------------------------------------------------- request scoring


def start_request_scoring(stream: DataFrame, card: R.Scorecard, paths: StreamPaths, available_now: bool = True):
    """Score a stream of requests into an append-only Parquet sink."""
    scored = R.score_payloads(stream, card)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table as a stream until caught up; return the sink."""
    card = R.load_latest_scorecard(read_table(spark, data_dir, "model_weights"))
    paths = stream_paths(spark, "score_requests_stream", table_path(data_dir, "score_requests"))
    _run_to_end(start_request_scoring(read_table_stream(spark, data_dir, "score_requests"), card, paths))
    return spark.read.schema(
        "request_id bigint, CustomerId bigint, error string, risk_probability double, "
        "credit_score int, risk_category string"
    ).parquet(paths.output)


# ------------------------------------------------------------- change sink


def _change_writer(output: str, summed: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = summed(batch) if summed else batch
        changes.write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")

    return write


def start_aggregation(
    aggregated: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    summed: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into the change table.

    With ``summed`` the stream holds plain rows, and that function sums up each
    micro-batch before it is written.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_change_writer(paths.output, summed))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _folder_numbers(spark: SparkSession, path: str, prefix: str, committed: bool = False) -> list[int]:
    """Numbers n of the ``<prefix>=n`` sub-folders of ``path`` (empty if missing).

    With ``committed``, only folders whose write finished (``_SUCCESS``) count.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (name.startswith(f"{prefix}=") and name.split("=", 1)[1].isdigit()):
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values])


def _state_rows(spark: SparkSession, paths: StreamPaths, schema: str, upto: int | None = None) -> DataFrame:
    """The newest snapshot and the changes after it (up to batch ``upto``), not yet combined by key."""
    snapshots = _folder_numbers(spark, f"{paths.output}/snapshots", "upto", committed=True)
    changes = spark.read.schema(f"{schema}, batch long").parquet(f"{paths.output}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    if not snapshots:
        return changes
    last = snapshots[-1]
    base = spark.read.schema(schema).parquet(f"{paths.output}/snapshots/upto={last}").withColumn(
        "batch", F.lit(last).cast("long")
    )
    return base.unionByName(changes.where(F.col("batch") > last))


def _combined(rows: DataFrame, keys: list[str], schema: str) -> DataFrame:
    """One row for each key: the sum of its rows for the customer aggregates, else its latest row."""
    return summed_cells(rows) if schema == AGG_STATE_SCHEMA else _latest_per_key(rows, keys)


def current_state(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: str) -> DataFrame:
    """The state of every key: the newest snapshot plus the changes after it."""
    return _combined(_state_rows(spark, paths, schema), keys, schema)


def compact_changes(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: str) -> int | None:
    """Fold every completed change batch into a snapshot (one row per key).

    Later reads combine that snapshot with the newer batches only, so reading
    the state stays proportional to the state plus recent changes however long
    the stream has run. Safe while the stream runs: only batches up to the
    newest one present are folded. Returns the snapshot's batch number.
    """
    batches = _folder_numbers(spark, f"{paths.output}/changes", "batch", committed=True)
    if not batches:
        return None
    upto = batches[-1]
    if upto not in _folder_numbers(spark, f"{paths.output}/snapshots", "upto", committed=True):
        state = _combined(_state_rows(spark, paths, schema, upto), keys, schema)
        state.write.mode("overwrite").parquet(f"{paths.output}/snapshots/upto={upto}")
    return upto


# --------------------------------------------------------------------- RFM

RFM_STATE_SCHEMA = "CustomerId bigint, last_time timestamp_ntz, frequency bigint, value_total double"


def rfm_state_aggregation(stream: DataFrame) -> DataFrame:
    """Per-customer latest valid time, valid-time rows and Value total."""
    ts = parse_event_time("TransactionStartTime")
    rows = stream.where(F.col(KEY).isNotNull()).select(
        KEY, ts.alias("ts"), nan_to_null("Value").alias("Value")
    )
    return rows.groupBy(KEY).agg(
        F.max("ts").alias("last_time"),
        F.count("ts").alias("frequency"),
        F.sum("Value").alias("value_total"),
    )


def rfm_from_state(state: DataFrame, snapshot: dt.datetime | Column) -> DataFrame:
    snap = snapshot if isinstance(snapshot, Column) else ntz_literal(snapshot)
    inputs = state.select(KEY, "last_time", "frequency", F.coalesce("value_total", F.lit(0.0)).alias("value_total"))
    return rfm_from_inputs(inputs, snap)


# Change batches after the newest snapshot that trigger a compaction.
COMPACT_AFTER_BATCHES = 16


def maybe_compact(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: str) -> None:
    """Compact the change table once enough batches followed the last snapshot."""
    snapshots = _folder_numbers(spark, f"{paths.output}/snapshots", "upto", committed=True)
    last = snapshots[-1] if snapshots else -1
    pending = [b for b in _folder_numbers(spark, f"{paths.output}/changes", "batch") if b > last]
    if len(pending) >= COMPACT_AFTER_BATCHES:
        compact_changes(spark, paths, keys, schema)


def run_rfm_stream(
    spark: SparkSession, stream: DataFrame, paths: StreamPaths, snapshot: dt.datetime, available_now: bool = True
) -> DataFrame:
    """Advance the RFM state with every available row; return RFM at ``snapshot``."""
    _run_to_end(start_aggregation(rfm_state_aggregation(stream), paths, available_now))
    maybe_compact(spark, paths, [KEY], RFM_STATE_SCHEMA)
    return rfm_from_state(current_state(spark, paths, [KEY], RFM_STATE_SCHEMA), snapshot)


def rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer maintained from the transaction stream.

    The snapshot is a job parameter; this entry point fixes it to the latest
    valid event time of the table plus one day, as the batch job does.
    """
    snapshot = snapshot_table(prepare_transactions(read_table(spark, data_dir, "transactions"))).first()["snapshot"]
    paths = stream_paths(spark, "rfm_stream", table_path(data_dir, "transactions"))
    return run_rfm_stream(spark, read_table_stream(spark, data_dir, "transactions"), paths, snapshot)


# ------------------------------------------------------ customer aggregates

# Columns whose per-customer value counts are kept, and whether their values
# are numeric codes (ordered numerically when breaking ties).
COUNTED_COLUMNS = {
    "ProductId": False,
    "ProviderId": False,
    "ProductCategory": False,
    "ChannelId": False,
    "CountryCode": True,
    "PricingStrategy": True,
}

#: Number of values, their mean and their summed squared distance from it.
MOMENTS = "struct<n: bigint, mean: double, squares: double>"

AGG_STATE_SCHEMA = (
    f"CustomerId bigint, kind string, value string, n bigint, Amount_sum double, Amount {MOMENTS}, "
    f"log_amount_sum double, log_amount {MOMENTS}, FraudResult_sum bigint, FraudResult_count bigint, "
    "times bigint, hour_sum bigint, hour_squares bigint, day_sum bigint, month_sum bigint, TransactionYear_max int"
)
SUMS = [
    "n", "Amount_sum", "log_amount_sum", "FraudResult_sum", "FraudResult_count", "times",
    "hour_sum", "hour_squares", "day_sum", "month_sum",
]


def aggregate_inputs(stream: DataFrame) -> DataFrame:
    """What the aggregates need of every transaction."""
    return stream.select(
        KEY,
        nan_to_null("Amount").alias("Amount"),
        log_abs1p("Amount").alias("log_amount"),
        F.col("FraudResult").cast("long").alias("fraud"),
        parse_event_time("TransactionStartTime").alias("time"),
        *COUNTED_COLUMNS,
    )


def _moments(c: str) -> Column:
    n = F.count(c)
    return F.when(n > 0, F.struct(n.alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * n).alias("squares"))).alias(c)


def batch_cells(batch: DataFrame) -> DataFrame:
    """The sums of one batch of ``aggregate_inputs``, by (CustomerId, kind, value).

    A ('row', NULL) cell carries a customer's numeric sums; the cells of each
    counted column carry how often the customer has each value.
    """
    parts = time_parts("time")
    hour = parts["TransactionHour"].cast("long")
    numbers = batch.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.lit("row").alias("kind"),
        F.count("*").alias("n"),
        F.sum("Amount").alias("Amount_sum"),
        _moments("Amount"),
        F.sum("log_amount").alias("log_amount_sum"),
        _moments("log_amount"),
        F.sum("fraud").alias("FraudResult_sum"),
        F.count("fraud").alias("FraudResult_count"),
        F.count("time").alias("times"),
        F.sum(hour).alias("hour_sum"),
        F.sum(hour * hour).alias("hour_squares"),
        F.sum(parts["TransactionDay"]).alias("day_sum"),
        F.sum(parts["TransactionMonth"]).alias("month_sum"),
        F.max(parts["TransactionYear"]).alias("TransactionYear_max"),
    )
    cells = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value")) for c in COUNTED_COLUMNS])
    values = batch.select(KEY, F.inline(cells)).groupBy(KEY, "kind", "value").agg(F.count("*").alias("n"))
    return numbers.unionByName(values, allowMissingColumns=True)


def _joined_moments(a: Column, b: Column) -> Column:
    """The moments of two groups of values together."""
    n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
    mean = a["mean"] + gap * b["n"] / n
    return F.struct(n.alias("n"), mean.alias("mean"), (a["squares"] + b["squares"] + gap * gap * a["n"] * b["n"] / n).alias("squares"))


def summed_cells(cells: DataFrame) -> DataFrame:
    """One cell for each (CustomerId, kind, value) from the cells of several batches."""
    found = cells.groupBy(KEY, "kind", "value").agg(
        *[F.sum(c).alias(c) for c in SUMS],
        *[F.collect_list(c).alias(c) for c in ("Amount", "log_amount")],  # one for each batch since the last snapshot
        F.max("TransactionYear_max").alias("TransactionYear_max"),
    )
    together = {c: F.when(F.size(c) > 0, F.reduce(F.slice(c, 2, F.size(c)), F.get(c, F.lit(0)), _joined_moments)) for c in ("Amount", "log_amount")}
    return found.withColumns(together)


def aggregates_from_state(cells: DataFrame) -> DataFrame:
    """The 21-column customer aggregate table from (customer, kind, value) cells, of one batch or several."""
    rows = summed_cells(cells.where((F.col("kind") == "row") & F.col(KEY).isNotNull()))

    def deviation(c: str) -> Column:
        return F.when(F.col(c)["n"] >= 2, F.sqrt(F.col(c)["squares"] / (F.col(c)["n"] - 1)))

    numeric = rows.select(
        KEY,
        "Amount_sum",
        (F.col("Amount_sum") / F.col("Amount")["n"]).alias("Amount_mean"),
        deviation("Amount").alias("Amount_std"),
        F.col("Amount")["n"].alias("Amount_count"),
        "log_amount_sum",
        (F.col("log_amount_sum") / F.col("log_amount")["n"]).alias("log_amount_mean"),
        deviation("log_amount").alias("log_amount_std"),
        "FraudResult_sum",
        F.try_divide("FraudResult_sum", "FraudResult_count").alias("FraudResult_mean"),
        F.try_divide("hour_sum", "times").alias("TransactionHour_mean"),
        int_spread(F.col("times"), F.col("hour_sum"), F.col("hour_squares")).alias("TransactionHour_std"),
        F.try_divide("day_sum", "times").alias("TransactionDay_mean"),
        F.try_divide("month_sum", "times").alias("TransactionMonth_mean"),
        "TransactionYear_max",
    )

    # Whole-table counts per value (NULL customers included).
    counts = cells.where(F.col("kind") != "row").select(KEY, "kind", "value", "n")
    counted = counts.where(F.col("value").isNotNull() & F.col("kind").isin("ProductId", "ProviderId", "ProductCategory"))
    totals = counted.groupBy("kind", "value").agg(F.sum("n").alias("value_rows"))

    # Category fill: the most frequent non-null ProductCategory of the table.
    fill = (
        totals.where(F.col("kind") == "ProductCategory")
        .orderBy(F.desc("value_rows"), F.asc("value"))
        .limit(1)
        .select("value")
        .scalar()
    )
    no_category = (F.col("kind") == "ProductCategory") & F.col("value").isNull()
    filled = counts.where(F.col(KEY).isNotNull()).withColumn(
        "value", F.when(no_category, F.coalesce(fill, F.lit("unknown"))).otherwise(F.col("value"))
    )
    own = filled.where(F.col("value").isNotNull()).groupBy(KEY, "kind", "value").agg(F.sum("n").alias("n"))
    order = F.struct(
        (-F.col("n")).alias("neg_n"),
        F.when(F.col("kind").isin("CountryCode", "PricingStrategy"), F.col("value").cast("long")).alias("code"),
        F.col("value").alias("text"),
    )

    def of(kind: str, c: Column) -> Column:
        return F.when(F.col("kind") == kind, c)

    # min_by ignores rows whose ordering is NULL, so each column picks among its own cells.
    per_customer = own.join(totals, ["kind", "value"], "left").groupBy(KEY).agg(
        *[
            F.try_divide(F.sum(of(c, F.col("n").cast("double") * F.col("value_rows"))), F.sum(of(c, F.col("n")))).alias(f"{c}_mean_freq")
            for c in ("ProductId", "ProviderId")
        ],
        *[F.min_by("value", of(c, order)).alias(c) for c in ("ProductCategory", "ChannelId")],
        *[F.min_by("value", of(c, order)).cast("int").alias(c) for c in ("CountryCode", "PricingStrategy")],
    )
    return fill_aggregates(numeric.join(per_customer, KEY, "left").select(*AGGREGATE_COLUMNS))


def run_aggregates_stream(
    spark: SparkSession, stream: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Advance the aggregate state with every available row; return the table."""
    _run_to_end(start_aggregation(aggregate_inputs(stream), paths, available_now, summed=batch_cells))
    maybe_compact(spark, paths, [KEY, "kind", "value"], AGG_STATE_SCHEMA)
    return aggregates_from_state(_state_rows(spark, paths, AGG_STATE_SCHEMA))


def customer_aggregates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column customer aggregate table maintained from the transaction stream."""
    paths = stream_paths(spark, "customer_aggregates_stream", table_path(data_dir, "transactions"))
    return run_aggregates_stream(spark, read_table_stream(spark, data_dir, "transactions"), paths)
