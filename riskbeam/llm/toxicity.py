"""Toxicity by a bidirectional gated recurrent network over overlapping windows.

Each word enters as four numbers: how strongly the word itself, its beginning,
and its most telling short and long character run go with the label in
training documents. The network reads a window of words both ways, attention
weighs its states, and a document is as toxic as its worst window. Character
runs let it recognise words it has never seen by their stems.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskbeam.llm.common import corpus_table, held_out, id_and_text, portions
from riskbeam.llm.labelled import training_sample

#: Labelled documents to learn from, about, at most.
SAMPLE_DOCS = 5_000
#: Words of a window, and words between the starts of two windows.
WINDOW, STEP = 32, 16
#: Network states in each direction.
STATES = 4
BUCKETS = 1 << 20
#: Bytes of the character runs.
RUNS = (4, 6)
#: Bytes of a word's beginning.
BEGINNING = 5
FEATURES = 2 + len(RUNS)
FOLDS = 3
BATCH, UPDATES, RATE = 128, 900, 0.02
#: Windows of unknown words in each update, and the weights' pull towards zero.
BLANK, DECAY = 8, 1e-4
THRESHOLD = 0.5
MEMO_WORDS = 400_000
PUNCTUATION = ".,;:!?()[]{}\"'*_~<>|-#$%&/\\"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _spread(h: np.ndarray) -> np.ndarray:
    return (h * MULTIPLIER >> np.uint64(44)).astype(np.int32)


def word_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """For non-empty ``words``: a bucket of each and of its beginning, and of each run length with its word."""
    data = np.frombuffer(("\n" + "\n".join(words) + "\n").encode(), np.uint8).astype(np.uint64)
    breaks = np.flatnonzero(data == 10)
    owner = np.cumsum(data == 10) - 1
    rolling = np.cumsum((data + np.uint64(7)) * _odd_powers(len(data)), dtype=np.uint64)
    inverse = _odd_powers(len(data), inverse=True)
    whole = (rolling[breaks[1:] - 1] - rolling[breaks[:-1]]) * inverse[breaks[:-1]]
    begins = (rolling[np.minimum(breaks[:-1] + BEGINNING, breaks[1:])] - rolling[breaks[:-1]]) * inverse[breaks[:-1]]
    runs = []
    for n in RUNS:
        # A run may take in the break before or after its word, never both words.
        ends = np.arange(n, len(data))
        first, last = owner[ends - n + 1], owner[ends]
        ends = ends[(first == last) | (first == last - 1) & (data[ends] == 10)]
        h = (rolling[ends] - rolling[ends - n]) * inverse[ends - n]
        runs.append((_spread(h + np.uint64(n)), owner[ends - n + 1]))
    return _spread(whole), _spread(begins), runs


_POWERS: dict[bool, np.ndarray] = {}


def _odd_powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers of an odd number (or of its inverse) modulo 2**64, kept for later calls."""
    if inverse not in _POWERS or len(_POWERS[inverse]) < n:
        base = 0x5851F42D4C957F2D
        out = np.full(max(n, 1 << 16), pow(base, -1, 1 << 64) if inverse else base, np.uint64)
        out[0] = 1
        _POWERS[inverse] = np.multiply.accumulate(out)
    return _POWERS[inverse][:n]


class WordFeatures(dict):
    """Row of each word in a growing table of features; forgets all when full."""

    def __init__(self, tables: np.ndarray):
        super().__init__()
        self.tables, self.new = tables, []
        self.rows = np.zeros((1, FEATURES), np.float32)  # row 0: no word

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self.rows) + len(self.new)
        self.new.append(word.strip(PUNCTUATION) or word)
        return row

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) >= MEMO_WORDS:
            self.clear()
            self.rows = self.rows[:1]
        at = self.places(words)  # adds rows for new words first
        return self.rows[at]

    def places(self, words: list[str]) -> np.ndarray:
        """The row of each word; rows are only ever added."""
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            whole, begins, runs = word_buckets(self.new)
            rows = np.zeros((len(self.new), FEATURES), np.float32)
            rows[:, 0], rows[:, 1] = self.tables[0][whole], self.tables[1][begins]
            for k, (buckets, owner) in enumerate(runs, 2):
                if len(owner):
                    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
                    rows[owner[firsts], k] = np.maximum.reduceat(self.tables[k][buckets], firsts)
            self.rows, self.new = np.concatenate([self.rows, rows]), []
        return at


def split_words(text: str) -> list[str]:
    return text.lower().split()


def text_buckets(text: str) -> list[np.ndarray]:
    """The distinct buckets of a text's words and character runs."""
    words = list({w.strip(PUNCTUATION) or w for w in split_words(text)})
    if not words:
        return [np.zeros(0, np.int32)] * FEATURES
    whole, begins, runs = word_buckets(words)
    return [np.unique(b) for b in (whole, begins, *(b for b, _ in runs))]


def label_tables(buckets: list[list[np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """How far each bucket's share of label-1 documents exceeds what chance gives."""
    tables = np.zeros((FEATURES, BUCKETS), np.float32)
    for k in range(FEATURES):
        counts = np.zeros((2, BUCKETS), np.float32)
        for c in (0, 1):
            own = [b[k] for b, label in zip(buckets, labels) if label == c]
            for first in range(0, len(own), 256):  # few texts at a time, since counting copies the buckets
                counts[c] += np.bincount(np.concatenate(own[first : first + 256]), minlength=BUCKETS)
        expected = counts.sum(axis=0) * max(labels.mean(), 1e-6)
        excess = (counts[1] - expected) / np.sqrt(expected + 1)
        tables[k] = np.sign(excess) * np.log1p(np.abs(excess))
    return tables


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions of every window (-1: none), each text's first window, and each window's text.

    Windows overlap by WINDOW - STEP words and together cover each text whole.
    """
    counts = np.maximum(0, -(-(lengths - WINDOW) // STEP)) + 1
    owner = np.repeat(np.arange(len(lengths)), counts)
    firsts = np.cumsum(counts) - counts
    offsets = (np.arange(len(owner)) - firsts[owner]) * STEP
    inside = offsets[:, None] + np.arange(WINDOW)
    starts = np.cumsum(lengths) - lengths
    return np.where(inside < lengths[owner][:, None], starts[owner][:, None] + inside, -1), firsts, owner


class Network:
    """The recurrent network; direction 0 reads forwards, direction 1 backwards."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        s = STATES
        make = lambda *shape: (rng.normal(size=shape) * 0.4).astype(np.float32)
        self.weights = {
            "input": make(2, FEATURES, 3 * s),
            "state": make(2, s, 3 * s),
            "bias": np.zeros((2, 1, 3 * s), np.float32),
            "attention": make(2, s),
            "output": make(2, s),
            "intercept": np.full(1, -1.0, np.float32),
        }

    def forward(self, x: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log-odds of windows ``x`` (window, word, feature); ``there`` marks real words."""
        w, s = self.weights, STATES
        both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3)  # word, direction, window, feature
        inputs = both @ w["input"] + w["bias"]
        h = np.zeros((2, len(x), s), np.float32)
        states = np.empty((WINDOW, *h.shape), np.float32)
        for t in range(WINDOW):
            own = h @ w["state"]
            gates = 0.5 * np.tanh(0.5 * (inputs[t, ..., : 2 * s] + own[..., : 2 * s])) + 0.5
            update, reset = gates[..., :s], gates[..., s:]
            new = np.tanh(inputs[t, ..., 2 * s :] + reset * own[..., 2 * s :])
            if keep is not None:
                keep.append((h, own, update, reset, new))
            h = new + update * (h - new)
            states[t] = h
        mask = np.stack([there.T, there.T[::-1]], axis=1)
        energy = np.where(mask, np.einsum("tdws,ds->tdw", states, w["attention"]), -1e9)
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tdw,tdws->dws", share, states)
        if keep is not None:
            keep.append((both, states, share, pooled))
        return np.einsum("dws,ds->w", pooled, w["output"]) + w["intercept"]

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, back through attention and both directions."""
        w, s, keep = self.weights, STATES, []
        error = ((_sigmoid(self.forward(x, there, keep)) - labels) / len(x)).astype(np.float32)
        both, states, share, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["intercept"][0] = error.sum()
        g["output"] = np.einsum("w,dws->ds", error, pooled)
        to_pooled = error[None, :, None] * w["output"][:, None]
        to_share = np.einsum("dws,tdws->tdw", to_pooled, states)
        to_energy = share * (to_share - (share * to_share).sum(axis=0))
        g["attention"] = np.einsum("tdw,tdws->ds", to_energy, states)
        to_states = share[..., None] * to_pooled + to_energy[..., None] * w["attention"][None, :, None]
        to_h = np.zeros_like(states[0])
        for t in reversed(range(WINDOW)):
            h, own, update, reset, new = keep[t]
            to_h = to_h + to_states[t]
            to_new = to_h * (1 - update) * (1 - new * new)
            to_update = to_h * (h - new) * update * (1 - update)
            to_reset = to_new * own[..., 2 * s :] * reset * (1 - reset)
            to_input = np.concatenate([to_update, to_reset, to_new], axis=-1)
            to_own = np.concatenate([to_update, to_reset, to_new * reset], axis=-1)
            g["input"] += both[t].transpose(0, 2, 1) @ to_input
            g["state"] += h.transpose(0, 2, 1) @ to_own
            g["bias"] += to_input.sum(axis=1, keepdims=True)
            to_h = to_h * update + to_own @ w["state"].transpose(0, 2, 1)
        return g


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, Network]:
    """Feature tables and a fitted network.

    A training text's words are rated by the labels of the other folds only.
    Each update takes texts' worst windows so far, as scoring does, and a third of
    them from the clean texts that come closest to the label.
    """
    fold = np.arange(len(texts)) % FOLDS
    buckets = [text_buckets(t) for t in texts]
    # Windows are kept as rows of a table of word features, and spelled out only where they are read.
    table, at, there, owner, size = [], [], [], [], 0
    for k in range(FOLDS):
        own = np.flatnonzero(fold == k)
        rest = [i for i in range(len(texts)) if fold[i] != k]
        features = WordFeatures(label_tables([buckets[i] for i in rest], labels[rest]))
        for i in own:
            words = split_words(texts[i])
            places, _, _ = windows(np.array([max(1, len(words))]))
            rows = np.append(size + features.places(words) if words else 0, 0).astype(np.int32)
            at.append(rows[places])
            there.append(places >= 0)
            owner += [i] * len(places)
        table.append(features.rows)
        size += len(features.rows)
    table, at, there, owner = np.concatenate(table), np.concatenate(at), np.concatenate(there), np.array(owner)
    # Words never seen before have no features; windows of them are not toxic.
    blank = len(at) + np.arange(BLANK)
    at = np.concatenate([at, np.zeros((BLANK, WINDOW), np.int32)])
    there = np.concatenate([there, np.arange(WINDOW) < WINDOW * np.arange(BLANK)[:, None] / BLANK + 1])
    network, rng = Network(), np.random.default_rng(1)
    rating = table.sum(axis=1)[at[: len(owner)]].max(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    groups = [np.flatnonzero(labels == c) for c in (0, 1)]
    for update in range(UPDATES):
        if update % (UPDATES // 6) == 0:
            if update:
                parts = np.array_split(np.arange(len(owner)), len(owner) // 4096 + 1)
                rating = np.concatenate([network.forward(table[at[part]], there[part]) for part in parts])
            order = np.lexsort((-rating, owner))
            worst = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]  # by text
            hard = groups[0][np.argsort(-rating[worst[groups[0]]])[: len(groups[0]) // 20 + 1]]
        third = BATCH // 3
        chosen = np.concatenate([rng.choice(g, third) for g in (groups[1], groups[0], hard)])
        own = np.concatenate([worst[chosen], blank])
        rate = RATE * (1 - update / UPDATES) + 1e-4
        for k, g in network.gradients(table[at[own]], there[own], np.append(labels[chosen], np.zeros(len(blank)))).items():
            g += DECAY * network.weights[k]
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            step = first / (1 - 0.9 ** (update + 1)) / (np.sqrt(second / (1 - 0.99 ** (update + 1))) + 1e-7)
            network.weights[k] -= (rate * step).astype(np.float32)
    return label_tables(buckets, labels), network


def scores(texts: list[str], features: WordFeatures, network: Network) -> np.ndarray:
    """The highest window probability of each text."""
    words, lengths = [], []
    for text in texts:
        own = split_words(text)
        words += own
        lengths.append(len(own))
    rows = np.concatenate([features.of(words), features.rows[:1]])  # position -1: no word
    lengths = np.array(lengths)
    at, firsts, _ = windows(lengths)
    there = at >= 0
    there[firsts[lengths == 0], 0] = True
    odds = [network.forward(rows[at[i : i + 2048]], there[i : i + 2048]) for i in range(0, len(at), 2048)]
    return _sigmoid(np.maximum.reduceat(np.concatenate(odds).astype(np.float64), firsts))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "toxic",
    sample_docs: int = SAMPLE_DOCS,
    with_row: bool = False,
) -> DataFrame:
    """Score every whole text for how likely its label is 1.

    Returns one row per input row: the id column, ``held_out`` (labels of these
    ids were not learned from) and ``score``; ``with_row`` adds the whole input
    row as the struct ``row``, which saves filters a join. Missing texts score
    like empty ones, equal texts score alike. Where the training labels lack one
    of the classes, the share of label 1 is every text's score (0 without labels).
    About ``sample_docs`` labelled texts are learned from, whole ones of any
    length (see ``training_sample`` for the bound on their characters).
    """
    texts = id_and_text(docs, id_col, text_col)
    if with_row:
        text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
        texts = docs.select(F.col(f"`{id_col}`").alias("id"), text, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rest = ["row"] * with_row
    returned = [F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score", *rest]
    sample = training_sample(docs, labels, label, id_col, text_col, sample_docs)
    if sample["label"].nunique() < 2:
        share = float(sample["label"].mean()) if len(sample) else 0.0
        return texts.withColumn("score", F.lit(share)).select(*returned)
    model = docs.sparkSession.sparkContext.broadcast(train(sample["text"].tolist(), sample["label"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, network = model.value
        features = WordFeatures(tables)
        for batch in batches:
            rows = batch.column(1).to_pylist()
            found = [scores(rows[a:b], features, network) for a, b in portions(rows, 1_000_000)]
            if found:
                columns = [batch.column(0), pa.array(np.concatenate(found)), *batch.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["id", "score", *rest])

    schema = StructType([texts.schema["id"], StructField("score", DoubleType()), *(texts.schema[c] for c in rest)])
    return texts.mapInArrow(run, schema).select(*returned)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = score_toxicity(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
