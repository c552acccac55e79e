"""Session helpers: where durable intermediate and output tables go."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "riskbeam.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """A folder that every executor and later sessions can reach.

    ``spark.checkpoint.dir`` when set, else the folder given to
    ``SparkContext.setCheckpointDir`` (without the random part that Spark adds
    for each session), else a fixed folder in the warehouse, which executors
    share as well.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/").rpartition("/")[0]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/riskbeam-shared"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``riskbeam.output.dir`` when set, else a ``riskbeam-output`` folder inside
    the shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/riskbeam-output"


def job_output(spark: SparkSession, job: str) -> str:
    """Output folder of one job."""
    return f"{output_root(spark)}/{job}"


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the output root (one per run)."""
    return f"{output_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure Dataset.checkpoint() has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    A plain eager checkpoint runs the plan twice (once to count, once to write
    the checkpoint files); persisting first makes the write read the cached
    result. The cache is dropped once the checkpoint files exist, so later
    reads (and task retries after an executor loss) use the shared folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
