"""Quality and toxicity models: held-out accuracy on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskbeam.llm import quality, toxicity
from riskbeam.llm.labelled import training_sample

LABELS = "doc_id bigint, quality int, toxic int"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "vek", "st", "lim", "dor")]


def corpus(n):
    """Texts whose junk marks set quality, and whose words with a made-up rude stem set toxicity."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(20, 150))
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "grob" + rng.choice(WORDS))
        if not good:
            words = [f"{w} |" for w in words]
        rows.append((i, " ".join(words), good, toxic))
    return rows


@pytest.fixture(scope="module")
def rows():
    return corpus(700)


@pytest.mark.parametrize(
    ("score", "label", "threshold"), [(quality.score_quality, 2, 0.3), (toxicity.score_toxicity, 3, 0.5)]
)
def test_held_out_accuracy(spark, documents, rows, score, label, threshold):
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows] + [(None, 1, 1), (3, None, None)], LABELS)
    texts = [(i, text) for i, text, _, _ in rows]
    docs = documents([*texts, texts[0], (None, "x"), (9001, None), (9002, ""), (9003, "kan " * 60_000)])
    got = score(docs.withColumnRenamed("lang", "score").withColumnRenamed("source", "label"), labels).collect()
    assert len(got) == len(rows) + 5 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[9001].score == by_id[9002].score
    held = [row for row in rows if by_id[row[0]].held_out]
    assert 0.1 < len(held) / len(rows) < 0.3
    assert np.mean([(by_id[row[0]].score >= threshold) == row[label] for row in held]) > 0.9


@pytest.mark.parametrize(("score", "label"), [(quality.score_quality, 2), (toxicity.score_toxicity, 3)])
def test_long_texts_are_learned_from(spark, documents, rows, score, label):
    long = [(i, " ".join([text] * (1 + 45_000 // len(text))), *marks) for i, text, *marks in rows[:60]]
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in long], LABELS)
    found = {r.doc_id: r.score for r in score(documents([row[:2] for row in long]), labels).collect()}
    means = [np.mean([found[row[0]] for row in long if row[label] == c]) for c in (0, 1)]
    assert means[1] - means[0] > 0.5


def test_sample_takes_whole_texts_within_its_bound(spark, documents):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], LABELS)
    docs = documents([(i, "x" * (100 * (i % 7))) for i in range(200)] + [(3, "x" * 300)] * 20)
    every, some, least = (training_sample(docs, labels, "quality", "doc_id", "text", 1000, mean) for mean in (1000, 10, 0))
    assert every["id"].is_unique and set(every["text"].str.len()) == {100 * i for i in range(7)}
    assert 9_000 < some["text"].str.len().sum() <= 10_000 and set(some["id"]) < set(every["id"])
    assert len(least) == 1


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_without_labels_or_documents(spark, documents, score):
    none = spark.createDataFrame([], LABELS)
    assert len({r.score for r in score(documents(["a", None]), none).collect()}) == 1
    one = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 1)], LABELS)
    assert score(documents([]), one).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    network = toxicity.Network(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x = rng.normal(size=(5, toxicity.WINDOW, toxicity.FEATURES))
    there = np.arange(toxicity.WINDOW) < rng.integers(3, toxicity.WINDOW, 5)[:, None]
    labels = np.array([0, 1, 1, 0, 1])

    def loss():
        odds = network.forward(x, there)
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    exact = network.gradients(x, there, labels)
    for name, weight in network.weights.items():
        at = tuple(0 for _ in weight.shape)
        step = 1e-3
        weight[at] += step
        above = loss()
        weight[at] -= 2 * step
        below = loss()
        weight[at] += step
        assert exact[name][at] == pytest.approx((above - below) / (2 * step), abs=2e-4)


def test_windows_cover_every_word():
    lengths = np.array([0, 1, 32, 33, 100])
    at, firsts, owner = toxicity.windows(lengths)
    assert set(at[at >= 0]) == set(range(lengths.sum()))
    assert owner[firsts].tolist() == [0, 1, 2, 3, 4]


def test_words_new_to_a_memo_get_their_features_at_once():
    tables = np.ones((toxicity.FEATURES, toxicity.BUCKETS), np.float32)
    features = toxicity.WordFeatures(tables)
    assert features.of(["lovek", "mist", "lovek"]).all()
    assert features.places(["mist", "tura"]).tolist() == [2, 3]
