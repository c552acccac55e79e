"""Exact duplicates, ignoring white space, by composable polynomial fingerprints.

A text without its white space is hashed chunk by chunk as a polynomial over
its bytes. The hash of two chunks in a row follows from their hashes and the
second one's length, so chunks of a huge document are hashed by different
tasks and put together afterwards. Texts of equal fingerprint are compared
chunk by chunk with one text of their group before they count as copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, id_and_text, saved

WHITE = b" \t\n\x0b\x0c\r"
#: Bytes hashed in one step; small enough for sums of products to fit 64 bits.
CHUNK = 1 << 15
#: Longer texts (in characters) are hashed in pieces of this length by several tasks.
SPREAD_CHARS = 1 << 22
#: Characters of one step when texts are compared.
COMPARE_CHARS = 1 << 16
#: Groups with more than one in this many of all rows are split over tasks; there are fewer than this many.
SPLIT_ROWS = 1000
#: Two primes below 2**31 and a base for each: together a hash of 62 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1442695041, 1013904223)


def _powers(base: int, prime: int) -> np.ndarray:
    """base**(CHUNK-1) ... base**0, so a chunk's hash is one dot product."""
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % prime)
    return np.array(out[::-1], np.uint64)


POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def combine(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """Fingerprint (hash, hash, length) of two byte strings in a row."""
    n = right[2]
    a, b = ((left[i] * pow(BASES[i], n, PRIMES[i]) + right[i]) % PRIMES[i] for i in (0, 1))
    return a, b, left[2] + n


def fingerprint(data: bytes) -> tuple[int, int, int]:
    """Fingerprint of a byte string of any length."""
    whole = (0, 0, 0)
    for at in range(0, len(data), CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK, len(data) - at), at).astype(np.uint64) + np.uint64(1)
        own = (*(int(part @ powers[CHUNK - len(part) :]) % p for powers, p in zip(POWERS, PRIMES)), len(part))
        whole = combine(whole, own) if at else own
    return whole


PRINTS = "h1 bigint, h2 bigint, n_bytes bigint, text_sha256 string"


def _hash_texts(texts: DataFrame, keys: str, digest: bool) -> DataFrame:
    """Fingerprint the last column; the others pass through. ``keys`` is their schema."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(batch.num_columns - 1):
                data = text.as_buffer().to_pybytes().translate(None, WHITE)
                found.append((*fingerprint(data), hashlib.sha256(data).hexdigest() if digest else None))
            columns = [pa.array([x[i] for x in found], t) for i, t in enumerate([pa.int64()] * 3 + [pa.string()])]
            names = [*batch.schema.names[:-1], "h1", "h2", "n_bytes", "text_sha256"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    return texts.mapInArrow(run, f"{keys}, {PRINTS}")


def _joined_parts(parts: pd.DataFrame) -> pd.DataFrame:
    whole = (0, 0, 0)
    for part in parts.sort_values("part")[["h1", "h2", "n_bytes"]].itertuples(index=False):
        whole = combine(whole, tuple(map(int, part)))
    return pd.DataFrame([[parts["id"].iloc[0], parts["row"].iloc[0], parts["n_chars"].iloc[0], *whole]])


def _fingerprints(rows: DataFrame) -> DataFrame:
    """One fingerprint a row; texts above SPREAD_CHARS are spread over tasks, repeated rows only once."""
    kind = rows.schema["id"].dataType.simpleString()
    keys = f"id {kind}, row bigint, n_chars int"
    short = _hash_texts(rows.where(F.col("n_chars") <= SPREAD_CHARS), keys, True)
    long = rows.where(F.col("n_chars") > SPREAD_CHARS)
    starts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n_chars") - 1) / SPREAD_CHARS).cast("int"))).alias("part")
    parts = (
        long.select("id", "row", "n_chars", starts, "text")
        .withColumn("text", F.substring("text", F.col("part") * SPREAD_CHARS + 1, F.lit(SPREAD_CHARS)))
        .dropDuplicates(["id", "row", "part"])
    )
    hashed = _hash_texts(parts.select("id", "row", "n_chars", "part", "text"), f"{keys}, part int", False)
    whole = hashed.groupBy("id", "row").applyInPandas(_joined_parts, f"{keys}, h1 bigint, h2 bigint, n_bytes bigint")
    digests = long.select("id", "row", F.sha2(_squeezed(F.col("text")), 256).alias("text_sha256"))
    same = whole["id"].eqNullSafe(digests["id"]) & (whole["row"] == digests["row"])
    return short.unionByName(whole.join(digests, same).select(whole["*"], digests["text_sha256"]))


def _squeezed(text):
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _with_groups(prints: DataFrame, key: list[str]) -> DataFrame:
    """Add to each row its group's ``first`` row and the number of ``parts`` to split it into.

    The few groups that hold more than a thousandth of all rows are broadcast,
    so that no task gets one of them whole.
    """
    total = prints.count()
    parts = F.ceil(F.least(F.col("n") * SPLIT_ROWS / F.lit(max(total, 1)), F.col("n"))).cast("int").alias("parts")
    groups = prints.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("id", "row")).alias("first"))
    groups = groups.select(*key, "n", "first", parts)
    marked = prints.join(F.broadcast(groups.where("parts > 1")), key, "left")
    rest = marked.where("n IS NULL").drop("n", "first", "parts").join(groups.where("parts = 1"), key)
    return saved(marked.where("n IS NOT NULL").unionByName(rest).withColumn("at", F.monotonically_increasing_id()), "grouped-fingerprints")


def _part(*columns: str) -> Column:
    """The part of its group that a row belongs to."""
    return F.pmod(F.xxhash64(*columns), F.col("parts")).cast("int").alias("part")


def _every_part() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are identical once white space is deleted.

    Returns one row per input row: the id column, ``keep_id`` (of each group the
    row with the most characters stays, then the smallest id), ``group_size``
    (rows), ``kept`` and ``text_sha256`` of the text without white space.
    Missing texts count as empty, and empty texts form one group. A missing id
    counts as smaller than any other. Fully repeated rows are copies of each
    other that nothing tells apart: all of them are marked as kept if one is.
    """
    texts = id_and_text(docs, id_col, text_col)
    rows = texts.select("id", F.xxhash64("text").alias("row"), F.length("text").alias("n_chars"), "text")
    prints = saved(_fingerprints(rows), "fingerprints")
    key = ["h1", "h2", "n_bytes"]

    grouped = _with_groups(prints, key)
    members = grouped.where("n > 1").select("id", "row", *key, "first", "parts").distinct()
    steps = F.sequence(F.lit(0), F.floor(F.length("squeezed") / COMPARE_CHARS).cast("int"))
    chunk = F.transform(steps, lambda i: F.substring("squeezed", i * COMPARE_CHARS + 1, F.lit(COMPARE_CHARS)))
    known = members.withColumnsRenamed({"id": "member_id", "row": "member_row"})
    same_row = rows["id"].eqNullSafe(known["member_id"]) & (rows["row"] == known["member_row"])
    texts = known.join(rows, same_row).dropDuplicates(["member_id", "member_row"])
    chunks = saved(
        texts.select(*key, "member_id", "member_row", "first", "parts", _squeezed(F.col("text")).alias("squeezed")).select(
            *key, "member_id", "member_row", "first", "parts", F.posexplode(chunk).alias("step", "chunk")
        ),
        "compared-texts",
    )
    is_first = F.struct("member_id", "member_row").eqNullSafe(F.struct("first.id", "first.row"))
    model = chunks.where(is_first).select(*key, "step", F.col("chunk").alias("model"), _every_part())
    differs = (
        chunks.where(~is_first)
        .withColumn("part", _part("member_id", "member_row"))
        .join(model, [*key, "step", "part"], "left")
        .where(~F.col("chunk").eqNullSafe(F.col("model")))
        .select(F.col("member_id"), F.col("member_row"), F.lit(True).alias("differs"))
        .distinct()
    )
    # Texts that only share a fingerprint are told apart by their digests.
    odd = grouped["id"].eqNullSafe(differs["member_id"]) & (grouped["row"] == differs["member_row"])
    own = F.when(F.col("differs"), F.col("text_sha256")).otherwise("").alias("own")
    longest = F.struct((-F.col("n_chars")).alias("shorter"), "id", "row").alias("rank")
    classes = grouped.join(differs, odd, "left").select("id", *key, own, longest, "text_sha256", "parts", _part("at"))
    kept = classes.groupBy(*key, "own").agg(F.count("*").alias("group_size"), F.min("rank").alias("keep"), F.max("parts").alias("parts"))
    return classes.join(kept.select(*key, "own", "group_size", "keep", _every_part()), [*key, "own", "part"]).select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        F.col("rank").eqNullSafe(F.col("keep")).alias("kept"),
        "text_sha256",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, and which one of each stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
