"""Text quality from hashed word n-grams by logistic regression.

Words, runs of punctuation and pairs of neighbours are hashed to the columns
of one weight vector, which follow-the-regularised-leader updates fit and keep
sparse. A text's score is the sparse dot product of its n-gram shares with the
weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, held_out, id_and_text, portions
from riskbeam.llm.labelled import SAMPLE_DOCS, training_sample

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKET_BITS = 20
#: Bucket of a word that repeats the one before, whichever it is.
REPEAT = 0
#: Scale of n-gram shares, so that weights stay in the range that FTRL suits.
SCALE = 10.0
#: FTRL settings: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 4
THRESHOLD = 0.3
MEMO_WORDS = 300_000


class _Hashes(dict):
    def __missing__(self, token: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[token] = xxhash.xxh64_intdigest(token)
        return value


HASHES = _Hashes()  # of this process; a memo of a pure function


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs (two columns), and where each text starts.

    Every text begins with an empty word, so that an empty one has an n-gram too.
    """
    words: list[str] = []
    starts = []
    for text in texts:
        starts.append(len(words))
        words.append("")
        words += TOKEN.findall(text)
    one = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    before = np.roll(one, 1)
    before[starts] = 0
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ one) * np.uint64(0xC2B2AE3D27D4EB4F) >> shift
    pairs[one == before] = REPEAT
    return np.stack([one >> shift, pairs], axis=1).astype(np.int64), np.array(starts)


def fit(texts: list[str], labels: list[int]) -> np.ndarray:
    """FTRL-proximal weights; the last one is the intercept."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rows = []
    for text in texts:
        buckets, _ = ngram_buckets([text])
        at, counts = np.unique(buckets, return_counts=True)
        rows.append((np.append(at, size), np.append(counts * (SCALE / len(buckets)), 1.0)))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = _weights(z[at], n[at])
            g = (_sigmoid(w @ x) - labels[i]) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return _weights(z, n).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) > L1, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    buckets, starts = ngram_buckets(texts)
    sums = np.add.reduceat(weights[buckets].sum(axis=1), starts, dtype=np.float64)
    lengths = np.diff(np.append(starts, len(buckets)))
    return _sigmoid(sums * SCALE / lengths + weights[-1])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Score every whole text for how likely its label is 1.

    Returns one row per input row: the id column, ``held_out`` (labels of these
    ids were not learned from) and ``score``. Missing texts score like empty
    ones, equal texts score alike. Where the training labels lack one of the
    classes, the share of label 1 is every text's score (0.5 without labels).
    About ``sample_docs`` labelled texts are learned from, whole ones of any
    length (see ``training_sample`` for the bound on their characters).
    """
    texts = id_and_text(docs, id_col, text_col)
    sample = training_sample(docs, labels, label, id_col, text_col, sample_docs)
    if sample["label"].nunique() < 2:
        share = float(sample["label"].mean()) if len(sample) else 0.5
        return texts.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), F.lit(share).alias("score"))
    weights = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), sample["label"].tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            found = [scores(rows[a:b], weights.value) for a, b in portions(rows, 1_000_000)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["id", "score"])

    scored = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scored = score_quality(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
