"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.common import held_out, id_and_text, saved

#: Labelled documents that a classifier is fitted on, about, at most.
SAMPLE_DOCS = 12_000
#: Characters that a sampled document may have on average. Where whole texts
#: together are longer, fewer of them are taken, whatever the length of each.
MEAN_CHARS = 4_000
SHARES = 1_000_000_000


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, size: int, mean_chars: int = MEAN_CHARS
) -> pd.DataFrame:
    """``text`` and ``label`` of about ``size`` labelled documents that are not held out.

    The choice follows a hash of the id alone, so it is the same in every run
    and blind to what a text is like. Texts are taken whole, in the order of that
    hash, until they have ``size * mean_chars`` characters together (one text at
    least). Rows without an id or a label are skipped; of repeated labels the
    largest counts, and repeated rows count once.
    """
    marked = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label")).dropna()
    marked = marked.where(~held_out(F.col("id"))).groupBy("id").agg(F.max("label").alias("label"))
    share = min(1.0, size / max(1, marked.count()))
    marked = marked.withColumn("place", F.pmod(F.xxhash64("id"), F.lit(SHARES)))
    # About ``size`` rows of three numbers, whatever the tables' sizes.
    chosen = F.broadcast(marked.where(F.col("place") < int(share * SHARES)))
    rows = id_and_text(docs, id_col, text_col).join(chosen, "id").select("id", "text", "label", "place")
    rows = saved(rows.dropDuplicates(), "training-sample")
    sizes = rows.groupBy("place").agg(F.sum(F.length("text")).alias("chars")).toPandas().sort_values("place", ignore_index=True)
    fits = sizes["chars"].cumsum() <= size * mean_chars
    last = sizes["place"][max(int(fits.sum()), 1) - 1] if len(sizes) else 0
    taken = rows.where(F.col("place") <= int(last)).select("id", "text", "label").toPandas()
    return taken.sort_values(["id", "text"], ignore_index=True)
