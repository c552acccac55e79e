"""Whole-table value counts and frequency encodings.

Every transaction carrying a ProductId (or ProviderId) gets the number of rows
in the whole table holding exactly that value; customers then average those
encodings over their own rows.

The counts are one aggregation over (column, value), materialised once with a
reliable checkpoint. Spark broadcasts a value -> count lookup only when it is
small; otherwise the join shuffles and adaptive skew handling splits hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.session import materialize

FREQUENCY_COLUMNS = ["ProductId", "ProviderId"]


def value_frequency(tx: DataFrame, columns: list[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """(column, value, rows) for each listed column and non-null value.

    One scan and one aggregation: the columns are unpivoted into
    (column, value) pairs and counted with map-side partial aggregation.
    """
    present = [c for c in columns if c in tx.columns]
    pairs = tx.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in present])
        )
    )
    return (
        pairs.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def attach_frequencies(
    tx: DataFrame,
    columns: list[str] = FREQUENCY_COLUMNS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_freq`` to each transaction (NULL for a NULL value).

    Counts come from ``source`` (default: ``tx`` itself), so a subset of the transactions can be encoded with
    whole-table frequencies. Spark picks each join by the lookup's size at run time.
    """
    present = [c for c in columns if c in tx.columns]
    if not present:
        return tx
    counts = materialize(value_frequency(tx if source is None else source, present))
    out = tx
    for column in present:
        part = counts.where(F.col("column") == column).select(
            F.col("value").alias(column), F.col("rows").alias(f"{column}_freq")
        )
        out = out.join(part, on=column, how="left")
    return out
