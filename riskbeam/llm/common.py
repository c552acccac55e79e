"""Reading corpus tables, saving intermediate results, and batching texts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.session import fresh_dir
from riskbeam.sources.tables import table_path

#: Every fifth document, by the CRC-32 of its id as text, is held out of training.
HOLDOUT_SHARE = 5


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation
    of earlier steps.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, as ``id`` and ``text`` (never null)."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def held_out(doc_id: Column) -> Column:
    """True for ids that no model may learn labels from (a null id counts as held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_SHARE == 0, F.lit(True))


def portions(texts: list, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` characters together, at least one row each."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
