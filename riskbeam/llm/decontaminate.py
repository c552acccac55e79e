"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed positions of a short window and ignores the
positions between them, so a replaced word there doesn't hide a passage.
Where a document and a benchmark item share a seed, the whole item is laid
over the document at that place and the equal words are counted. Short items
have seeds of fewer words, so that every item keeps a seed wherever its
replaced words stand. In scripts without spaces, every character is a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table

#: Word positions that count in each mask, and the fewest and most words of the items it serves. Whichever
#: fifth of an item's words is replaced, one of its masks fits between them; up to four words must all be equal.
MASKS = {
    (0,): (1, 1),
    (0, 1): (2, 2),
    (0, 1, 2): (3, 3),
    (0, 1, 2, 3): (4, 12),
    (0, 1, 3, 4): (5, 12),
    (0, 1, 2, 4): (5, 5),
    (0, 2, 3, 4): (5, 5),
    (0, 1, 2, 4, 5): (13, None),
    (0, 1, 3, 5, 6): (13, None),
    (0, 2, 3, 4, 6): (13, None),
}
#: Share of an item's words that must be equal in place.
SIMILARITY = 0.8
#: Seeds of one broadcast (about 100 MB); more are searched for in several passes.
BROADCAST_SEEDS = 1_000_000
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")) + "ー"
WORD = rf"[{UNSPACED}]\p{{M}}*|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _seed(words: str, at: str, mask: tuple[int, ...]) -> Column:
    """Hash of the mask laid at a word position (from 0), or null where it doesn't fit."""
    word = lambda offset: F.get(F.col(words), F.col(at) + offset)
    return F.when(F.col(at) + mask[-1] < F.size(words), F.xxhash64(F.lit(str(mask)), *map(word, mask)))


def _serves(mask: tuple[int, ...], words: str) -> Column:
    least, most = MASKS[mask]
    return (F.size(words) >= least) & (F.size(words) <= most if most else F.lit(True))


def _positions(words: str) -> Column:
    return F.explode(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Find the documents that hold benchmark items.

    Returns one row per document id and item: the two id columns,
    ``similarity`` (the highest share of the item's words found in place) and
    ``position`` (word of the document where that copy of the item begins).
    Case and punctuation don't matter. Items without words never match; missing
    texts hold nothing; documents without an id are not reported. Below a
    ``similarity`` of 0.8, items may have no seed left and be missed.
    """
    text = F.col(f"`{text_col}`")
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), word_hashes(text).alias("item_words")).distinct()
    own = (F.when(_serves(mask, "item_words"), _seed("item_words", "item_at", mask)) for mask in MASKS)
    seeds = (
        items.select("item", "item_words", _positions("item_words").alias("item_at"))
        .select("item", "item_words", "item_at", F.explode(F.array(*own)).alias("seed"))
        .where("seed is not null")
    )
    # Documents are only searched with the masks that the items' lengths call for.
    flags = items.agg(*(F.max(_serves(mask, "item_words")) for mask in MASKS)).first()
    used = [mask for mask, flag in zip(MASKS, flags) if flag] or list(MASKS)
    words = docs.select(F.col(f"`{id_col}`").alias("id"), word_hashes(text).alias("words")).where("id is not null")
    probes = (
        words.select("id", "words", _positions("words").alias("at"))
        .select("id", "words", "at", F.explode(F.array(*(_seed("words", "at", mask) for mask in used))).alias("seed"))
    )
    passes = max(1, -(-seeds.count() // BROADCAST_SEEDS))
    found = None
    for k in range(passes):
        block = seeds.where(F.pmod(F.col("seed"), F.lit(passes)) == k) if passes > 1 else seeds
        hits = probes.join(F.broadcast(block), "seed")
        own = _verified(hits, similarity)
        found = own if found is None else found.union(own)
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.start")).alias("position")
    )


def _verified(hits: DataFrame, similarity: float) -> DataFrame:
    """Hits whose whole item, laid over the document at the hit, is similar enough.

    Only the words under the item leave the join, never a whole document's. The
    comparison stands in an ``explode`` so that the optimizer doesn't move it
    into the join, which would then have to copy every document for each word.
    """
    start = F.col("at") - F.col("item_at")
    before = F.greatest(F.lit(0), -start)  # words of the item that lie before the document
    laid = hits.select(
        "id",
        "item",
        start.alias("start"),
        F.slice("words", F.greatest(F.lit(0), start) + 1, F.size("item_words")).alias("here"),
        F.slice("item_words", before + 1, F.size("item_words")).alias("there"),
        F.size("item_words").alias("n"),
    )
    equal = F.size(F.filter(F.zip_with("here", "there", lambda a, b: a == b), lambda same: same))
    compared = laid.select("id", "item", "start", F.explode(F.array(equal / F.col("n"))).alias("similarity"))
    return compared.where(F.col("similarity") >= similarity)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
