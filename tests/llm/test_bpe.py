"""Ids must equal the tokenizers library's, with and without a lexicon."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskbeam.llm import bpe

ODD = [
    None,
    "",
    " ",
    "   ",
    " a",
    "a  b \n c",
    "it's 'll don't",
    "<|endoftext|> in a text<|endoftext|>",
    "\x1c\x1d a\x85b c　d",
    "1½ ١٢ café \U0001f642‍\U0001f680",
    "a" * 5000,
    "abé" * 300 + " ends",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


def test_whole_job_equals_the_library_on_odd_texts(spark, documents, library):
    rng = random.Random(5)
    letters = " \n\t'sabé1.,!　tl"
    texts = [*ODD, *ODD, *("".join(rng.choices(letters, k=rng.randint(1, 90))) for _ in range(300))]
    docs = documents(texts).withColumnRenamed("lang", "ids").withColumnRenamed("source", "decoded")
    got = {r.doc_id: r for r in bpe.encode_documents(docs, bpe.tokenizer_file(), lexicon_share=0.002).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want, text
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)


def test_empty_table(documents):
    assert bpe.with_digests(bpe.encode_documents(documents([]), bpe.tokenizer_file())).count() == 0


def test_lexicon_finds_its_words_only():
    entries = {b"": [9], b"tap": [1], b"taps": [1, 2], b"top": [3], b"tops": [3, 2], b"\xff": [4]}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert {w: np.frombuffer(lexicon.find(w), "<u4").tolist() for w in entries} == entries
    assert [lexicon.find(w) for w in (b"t", b"ta", b"tapst", b"x")] == [None] * 4
    assert len(lexicon.final) < 1 + len(set("".join(["tap", "taps", "top", "tops"])))  # shared endings


def test_queue_and_scan_merge_alike(monkeypatch):
    with open(bpe.tokenizer_file(), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    rng = random.Random(3)
    words = [bytes(rng.choices(b"aethns", k=rng.randint(1, 60))) for _ in range(300)]
    scanned = [vocabulary.merge(w) for w in words]
    monkeypatch.setattr(bpe, "QUEUE_FROM", 0)
    assert [vocabulary.merge(w) for w in words] == scanned
