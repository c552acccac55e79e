"""Turn a raw document table into token ids for language-model training.

The stages run in order, each on what the one before kept: toxic documents go,
then exact copies, then near copies, then documents that hold benchmark items;
what remains is encoded. Every stage is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from riskbeam.llm.common import corpus_table, saved


def keyed(docs: DataFrame) -> DataFrame:
    """Give every document a key of its own, since ids may be missing or shared; missing ids come last."""
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("same_text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    scored = toxicity.score_toxicity(docs, corpus_table(spark, sf_dir, "labels"), with_row=True)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; fully repeated rows stay once."""
    docs = keyed(docs)
    copies = exact_dedup.exact_duplicates(docs, "row_key").where(~F.col("kept")).select("row_key").distinct()
    return docs.join(copies, "row_key", "left_anti").dropDuplicates(["row_key"]).drop("row_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies."""
    docs = keyed(docs)
    groups = simhash.near_duplicates(docs, "row_key")
    copies = groups.where("row_key <> component_id").select("row_key").distinct()
    return docs.join(copies, "row_key", "left_anti").drop("row_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = keyed(docs)
    leaks = decontaminate.find_leaks(docs, corpus_table(spark, sf_dir, "benchmark"), "row_key")
    return docs.join(leaks.select("row_key").distinct(), "row_key", "left_anti").drop("row_key")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    encoded = bpe.with_digests(bpe.encode_documents(docs, bpe.tokenizer_file()))
    return encoded.select("doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
