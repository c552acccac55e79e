"""Table sinks. Parquet between stages; the write is the job's durable output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier output; return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; existing rows are never changed."""
    df.write.mode("append").parquet(path)


def overwrite_csv(df: DataFrame, path: str, null_token: str = "") -> None:
    """Write ``df`` as headered CSV, replacing earlier output (for spreadsheet users).

    Leading and trailing spaces are kept, so padded identifiers survive.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", null_token)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def preview(df: DataFrame, key: str, n: int = 5) -> list:
    """The first ``n`` rows by ``key`` (a distributed top-n, only n rows collected)."""
    return df.orderBy(key).limit(n).collect()
