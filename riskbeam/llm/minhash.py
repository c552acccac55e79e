"""Near-duplicate documents by the word shingles they share.

SuperMinHash gives every shingle a random order of the signature's registers:
a shingle bids for its first register with a rank below 1, for its second with
one below 2, and so on. The lowest rank wins, so no further bids are needed once
every register is taken. Documents that agree in a band of registers share a
bucket, and inside buckets the whole shingle sets are compared. At a similarity
of 0.8, about two in a billion pairs share no bucket.

A bucket may hold very many documents. It is dealt out in blocks of bounded
size that all hold its first document, which links most near copies; only
documents that this leaves outside are then compared with the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, id_and_text, saved
from riskbeam.llm.components import connected_components

SHINGLE_WORDS = 5
#: Shared shingles of two linked documents, in percent of those that either has.
SIMILARITY = 80
BANDS = 51
BAND_SIZE = 5
REGISTERS = BANDS * BAND_SIZE
#: Shingles compared in one task, about.
BLOCK_SHINGLES = 1_000_000

STEP = np.uint64(0x9E3779B97F4A7C15)
RANK_BITS = np.uint64(40)
RANK_MASK = np.uint64((1 << 40) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the final steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    n = min(words_per_shingle, len(words))
    if not n:
        return np.empty(0, np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(words) - n + 1))


def signature(shingles: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash of a non-empty set of 64-bit hashes."""
    lowest = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    taken = np.zeros(registers, bool)
    rows, state, order, first = np.arange(len(shingles)), shingles, None, None
    for bid in range(registers):
        state = state + STEP
        drawn = _mixed(state)
        pick = bid + ((drawn >> RANK_BITS) % np.uint64(registers - bid)).astype(np.int64)
        if not bid:
            at = first = pick
        else:
            if order is None:  # most long texts never get here
                order = np.tile(np.arange(registers, dtype=np.int16), (len(shingles), 1))
                order[rows, first] = 0
            at = order[rows, pick]
            order[rows, pick] = order[:, bid]
        free = ~taken[at]
        np.minimum.at(lowest, at[free], np.uint64(bid) << RANK_BITS | drawn[free] & RANK_MASK)
        taken[at] = True
        if taken.all():
            break
    return lowest


def band_hashes(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    places = np.arange(1, BAND_SIZE + 1, dtype=np.uint64) * STEP
    return _mixed(_mixed(registers.reshape(BANDS, BAND_SIZE) + places).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _set_key(shingles: np.ndarray) -> str:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest()


def _signed(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``id``, ``n`` (shingles), ``key`` (equal for equal sets, null for empty ones) and ``bands`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, sizes, keys, bands = {}, [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_buffer().to_pybytes(), words_per_shingle)
                key = _set_key(shingles) if len(shingles) else None
                if key not in known:
                    known[key] = band_hashes(signature(shingles)) if key else None
                sizes.append(len(shingles))
                keys.append(key)
                bands.append(known[key])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "key", "bands"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, key string, bands array<bigint>")


def _shingle_sets(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """``key`` and ``shingles`` of texts with a ``wanted`` key; other texts of the same id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                shingles = shingle_set(text.as_buffer().to_pybytes(), words_per_shingle)
                if _set_key(shingles) == wanted:
                    yield pa.RecordBatch.from_arrays([pa.array([wanted]), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))], ["key", "shingles"])

    return texts.mapInArrow(run, "key string, shingles array<bigint>")


def set_links(block: pa.Table, similarity: int) -> pa.Table:
    """Links ``a``, ``b`` between sets of one block that are similar enough.

    Rows marked ``asks`` are compared with all rows outside their ``part``;
    linked parts become one, so what is already joined is not compared again.
    """
    block = block.combine_chunks().sort_by([("asks", "descending"), ("key", "ascending")])
    keys = block["key"].to_pylist()
    lists = block["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    _, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    part = np.unique(block["part"].to_pylist(), return_inverse=True)[1]
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    a, b = [], []
    for x in range(int(np.count_nonzero(block["asks"].to_numpy()))):
        later = slice(x + 1, None)
        smaller, larger = np.minimum(sizes[later], sizes[x]), np.maximum(sizes[later], sizes[x])
        fits = (part[later] != part[x]) & (100 * smaller >= similarity * larger)
        if not fits.any():
            continue
        own = codes[ends[x] - sizes[x] : ends[x]]
        marked[own] = True
        common = np.add.reduceat(marked[codes[ends[x] :]], ends[x:-1] - ends[x], dtype=np.int64)
        marked[own] = False
        for y in np.flatnonzero(fits & (100 * common >= similarity * (sizes[later] + sizes[x] - common))) + x + 1:
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                a.append(keys[x])
                b.append(keys[y])
    return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string())})


def _compared(dealt: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    groups = dealt.join(sets, "key").groupBy("bucket", "block", "against")
    return groups.applyInArrow(lambda block: set_links(block, similarity), "a string, b string")


def _blocks(shingles: Column, block_shingles: int) -> Column:
    return F.ceil(shingles / block_shingles).cast("int")


def _all_blocks(number: Column) -> Column:
    return F.sequence(F.lit(0), number - 1)


def similar_set_links(classes: DataFrame, sets_of, similarity: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links between the keys of all similar sets, save those that other links already join.

    ``classes`` has ``key``, ``n`` and ``bands``; ``sets_of`` returns the
    shingles of the keys it is given.
    """
    banded = classes.select("key", "n", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(
        F.count("*").alias("members"), F.sum("n").alias("total"), F.min("key").alias("hub"), F.bit_xor(F.xxhash64("key")).alias("same")
    )
    # Near copies meet in many bands; buckets of the same members are searched once.
    once = buckets.where("members > 1").groupBy("members", "total", "hub", "same").agg(F.min(F.struct("band", "hash")).alias("bucket"))
    known = once.select("bucket.*", "bucket", "total", "hub")
    members = saved(banded.join(known, ["band", "hash"]).select("bucket", "key", "n", "hub", "total"), "bucket-members")
    sets = saved(sets_of(members.select("key").distinct()), "shingle-sets")

    number = _blocks(F.col("total"), block_shingles)
    own_block = F.pmod(F.xxhash64("key"), number).cast("int")
    block = F.when(F.col("key") == F.col("hub"), _all_blocks(number)).otherwise(F.array(own_block))
    dealt = members.select("bucket", "key", F.col("key").alias("part"), F.lit(True).alias("asks"), F.explode(block).alias("block"), F.lit(0).alias("against"))
    links = saved(_compared(dealt, sets, similarity), "set-links")

    split = members.where(number > 1)
    if split.isEmpty():
        return links
    parts = connected_components(links).withColumnsRenamed({"node": "key", "component": "part"})
    split = split.join(parts, "key", "left").withColumn("part", F.coalesce("part", "key"))
    main = split.where("key = hub").select("bucket", F.col("part").alias("main"))
    split = split.join(main, "bucket").withColumn("outside", F.col("part") != F.col("main"))
    outside = split.where("outside").groupBy("bucket").agg(_blocks(F.sum("n"), block_shingles).alias("askers"))
    split = saved(split.join(outside, "bucket"), "split-buckets")
    askers = F.col("askers")
    asked = split.select("bucket", "key", "part", F.lit(False).alias("asks"), own_block.alias("block"), F.explode(_all_blocks(askers)).alias("against"))
    asking = split.where("outside").select(
        "bucket", "key", "part", F.lit(True).alias("asks"), F.explode(_all_blocks(number)).alias("block"), F.pmod(F.xxhash64("key"), askers).cast("int").alias("against")
    )
    return links.union(saved(_compared(asked.union(asking), sets, similarity), "set-links"))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents that share enough of their distinct shingles, directly or through others.

    Returns one row per input row: the id column, ``n_shingles`` (distinct),
    ``component_id`` (the smallest id in the group) and ``kept`` (whether that
    is the row's own). A text with fewer words than a shingle counts as one
    shingle; missing, empty and blank texts have none and stay alone. Repeated
    rows give repeated results; a missing id is only named if its group has no
    other, and such a row is kept only if its group has no id at all.
    ``similarity`` is in percent; below 80, pairs may be missed.
    """
    texts = id_and_text(docs, id_col, text_col)
    prints = saved(_signed(texts, words_per_shingle), "set-prints")
    classes = prints.where("key is not null").groupBy("key").agg(
        F.min("id").alias("least"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    classes = saved(classes, "set-classes")

    def sets_of(keys: DataFrame) -> DataFrame:
        wanted = classes.join(keys, "key").select(F.col("key").alias("wanted"), "least")
        found = texts.join(wanted, texts["id"].eqNullSafe(wanted["least"])).select("text", "wanted")
        return _shingle_sets(found, words_per_shingle).dropDuplicates(["key"])

    roots = connected_components(similar_set_links(classes, sets_of, similarity, block_shingles)).withColumnRenamed("node", "key")
    grouped = classes.select("key", "least").join(roots, "key", "left").withColumn("component", F.coalesce("component", "key"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("key", "component_id")
    own = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    out = prints.join(named, "key", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))
    return out.withColumn("kept", F.col(f"`{id_col}`").eqNullSafe(F.col("component_id")))


def shared_word_pair_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their pairs of neighbouring words."""
    return similar_documents(corpus_table(spark, data_dir, "documents"), words_per_shingle=2)
