"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints within two differing bits agree on at least two of
their four 16-bit quarters. Distinct fingerprints are therefore dealt to
shards by each pair of quarters, and every shard is searched with a BK-tree,
whose children are keyed by their distance to the parent: for a radius r, only
edges between d - r and d + r can lead to a match. A shard with very many
members is split again by the quarters of the bits still free, after which 16
bits are left and no shard can hold more than 65,536 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, id_and_text, saved
from riskbeam.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shards with more fingerprints than this are split once more.
SHARD_SIZE = 512


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is 1 if set in over half the shingle hashes."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed 64-bit integer) of every row."""
    texts = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes(), words_per_shingle) for t in batch.column(1)]
            prints = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "print"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, print bigint")


class BKTree:
    """Finds the members within a number of differing bits."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def near(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            node, children = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            if len(children) <= 2 * radius + 1:
                todo += [child for d, child in children.items() if abs(d - distance) <= radius]
            else:
                todo += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found

    def add(self, value: int) -> None:
        new = (value, {})
        if self.root is None:
            self.root = new
            return
        node, children = self.root
        while distance := (node ^ value).bit_count():
            if distance not in children:
                children[distance] = new
                return
            node, children = children[distance]


def _shard_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within the radius, at most one fewer than members."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in prints:
        parent[value] = value
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def _link_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [x for members in batch.column(0).to_pylist() for x in _shard_links(members, radius)]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _quarter_pairs(value: Column, free: list[int], width: int) -> Column:
    """A key for each pair of ``width``-bit parts that start at the bits ``free``."""
    part = {s: F.shiftrightunsigned(value, s).bitwiseAND((1 << width) - 1) for s in free}
    return F.array(*(
        F.struct(F.lit(i).alias("pair"), F.shiftleft(part[a], width).bitwiseOR(part[b]).alias("bits"))
        for i, (a, b) in enumerate(combinations(free, 2))
    ))


def near_links(prints: DataFrame, radius: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``radius`` bits.

    Pairs that other links already join are left out. ``radius`` is at most 2.
    """
    if not 0 <= radius <= 2:
        raise ValueError("two shared quarters are only certain up to 2 differing bits")
    quarters = [0, 16, 32, 48]
    pairs = list(combinations(quarters, 2))
    dealt = prints.select("print", F.inline(_quarter_pairs(F.col("print"), quarters, 16)))
    sizes = saved(dealt.groupBy("pair", "bits").count().where("count > 1"), "shard-sizes")
    shared = dealt.join(sizes, ["pair", "bits"])
    plain = shared.where(F.col("count") <= shard_size).groupBy("pair", "bits").agg(F.collect_list("print").alias("members"))
    groups = plain.select("members")
    for i, pair in enumerate(pairs):
        # The 32 bits that this pair leaves free, in four parts of 8 bits.
        free = [s + half for s in quarters if s not in pair for half in (0, 8)]
        full = shared.where((F.col("pair") == i) & (F.col("count") > shard_size))
        again = full.select("bits", "print", F.inline(_quarter_pairs(F.col("print"), free, 8)).alias("inner", "inner_bits"))
        groups = groups.union(again.groupBy("bits", "inner", "inner_bits").agg(F.collect_list("print").alias("members")).select("members"))
    groups = groups.where(F.size("members") > 1)
    return groups.mapInArrow(lambda batches: _link_groups(batches, radius), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id`` (the smallest id in the group). Missing, empty
    and blank texts have fingerprint zero and form one group. Repeated rows and
    ids give repeated results; a missing id is only named if no other is there.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_bits)).withColumnsRenamed({"node": "print"})
    known = distinct.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = known.groupBy("component").agg(F.min("least").alias("component_id"))
    named = known.join(groups, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
