"""Declared schemas and readers for the scoring service's tables.

Tables are read with an explicit schema (no inference), so a column that a
file lacks comes back as NULL instead of changing the job's types, and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SCHEMAS: dict[str, str] = {
    "transactions": (
        "TransactionId bigint, BatchId bigint, AccountId bigint, SubscriptionId bigint, "
        "CustomerId bigint, CurrencyCode string, CountryCode int, ProviderId string, "
        "ProductId string, ProductCategory string, ChannelId string, Amount double, "
        "Value double, TransactionStartTime string, PricingStrategy int, FraudResult int"
    ),
    "score_requests": (
        "request_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz, "
        "CustomerId bigint, body string"
    ),
    "score_lookups": "lookup_id bigint, CustomerId bigint, requested_at timestamp_ntz",
    "model_weights": (
        "model_version bigint, term string, center double, scale double, weight double, "
        "created_at timestamp_ntz"
    ),
    "training_snapshots": "snapshot_id bigint, taken_at timestamp_ntz, feature string, mean double, deviation double",
    "cluster_centers": "cluster int, recency double, frequency double, monetary double",
    "holdout_predictions": (
        "run_id bigint, model_family string, CustomerId bigint, is_high_risk int, "
        "risk_probability double"
    ),
}

# Text a CSV export uses for a missing value (read as NULL before casting).
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Below this many rows a load is flagged as small.
SMALL_INPUT_ROWS = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, data_dir: str, name: str, path: str | None = None) -> DataFrame:
    """Read one table with its declared schema; fail clearly when it is missing."""
    location = path or table_path(data_dir, name)
    if not _path_exists(spark, location):
        raise FileNotFoundError(f"input table '{name}' not found at {location}")
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export with the table's declared schema.

    Every field is read as text, null tokens become NULL, then values are cast
    with ``try_cast`` so one bad field gives NULL instead of turning a numeric
    column into text or failing the load.
    """
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"input table '{name}' not found at {path}")
    schema = StructType.fromDDL(SCHEMAS[name])
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            text = F.col(f"`{field.name}`")
            cleaned = F.when(~text.isin(CSV_NULL_TOKENS), text)
            cols.append(cleaned.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


@dataclass(frozen=True)
class InputCheck:
    rows: int
    small: bool


def check_input(df: DataFrame, name: str, threshold: int = SMALL_INPUT_ROWS) -> InputCheck:
    """Count input rows (one distributed count) and warn below the threshold."""
    rows = df.count()
    small = rows < threshold
    if small:
        log.warning("input '%s' is small (%d rows, below %d)", name, rows, threshold)
    else:
        log.info("input '%s': %d rows", name, rows)
    return InputCheck(rows=rows, small=small)
