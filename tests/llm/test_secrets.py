"""Credential spans. All names, keys and addresses below are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from riskbeam.llm import secrets


def plain_spans(text):
    found = [
        (*m.span(), "assign")
        for m in re.finditer(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text
        )
        if len(m[2]) >= 8
    ]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def test_strong_spans_equal_plain_matching():
    rng = random.Random(1)
    parts = ["token", "API_KEY", "Secret", "ſecret", "=", ":", " ", '"', "AKIA", "AKIAAKIA", "0123456789abcdef", "Zz9", "é", "abcdefgh", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert secrets.strong_spans(text) == plain_spans(text), text


def kinds(text):
    strong = secrets.strong_spans(text)
    return [s[2] for s in secrets.linked(strong, secrets.apart(strong, secrets.weak_spans(text)), secrets.SCOPE_CHARS)]


def test_weak_parts_need_company():
    far = " word" * 100
    assert kinds("login = maria") == []
    assert kinds("see https://db.example.org/x") == []
    assert kinds("login = maria pwd = tulip7") == ["identifier", "key"]
    assert kinds("login = maria" + far + "pwd = tulip7") == []
    assert kinds("login = maria pwd = tulip7 at https://db.example.org/x") == ["identifier", "key", "endpoint"]


def test_prose_is_no_credential():
    assert kinds("The monkey: banana, and a user: anna") == []
    assert kinds("A user: anna. The key: practice. A ghost: story, pwd = tulip7") == ["identifier", "key"]
    assert kinds("dbUser = maria, dbPass = tulip7") == ["identifier", "key"]


def test_no_secret_is_reported_twice():
    assert kinds("user = maria api_key = tulip7tulip7") == ["identifier"]
    opaque = "Ab1" + "x" * 37
    assert kinds(f"user = maria key = {opaque}") == ["identifier", "key"]
    assert kinds("user = maria pwd = tulip7 endpoint = https://db.example.org/x") == ["identifier", "key", "endpoint"]


def test_overlaps_equal_plain_comparison():
    rng = random.Random(2)
    for _ in range(500):
        spans = [(a, a + rng.randint(1, 9), rng.choice(secrets.WEAK)) for a in rng.choices(range(40), k=8)]
        strong = sorted((a, a + rng.randint(1, 9), "hex") for a in rng.choices(range(40), k=2))
        kept = []
        for span in sorted(spans):
            others = strong + [k for k in kept if k[2] == span[2]]
            if all(span[1] <= o[0] or o[1] <= span[0] for o in others):
                kept.append(span)
        assert secrets.apart(strong, spans) == kept


def test_names_of_aligned_settings():
    text = "client_id" + " " * 40 + "= maria\n'pwd'" + " " * 30 + ": tulip7"
    assert kinds(text) == ["identifier", "key"]
    assert secrets.weak_spans(text)[0] == (0, text.index("\n"), "identifier")


def test_whole_job(spark, documents, tmp_path):
    texts = [None, "", "token = abcdefgh12", "é AKIAABCDEFGHIJKL12 pwd: rose99", "token = abcdefgh12"]
    docs = documents(texts).withColumnRenamed("lang", "strong").withColumnRenamed("source", "linked")
    assert secrets.find_secrets(docs).count() == len(texts)
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(5)] == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 1, 0), (1, 0, 0)]
    assert got[0].base_sha256 == hashlib.sha256(b"").hexdigest() and got[0].spans == ""
    assert got[3].base_sha256 == hashlib.sha256(b"access:2:20").hexdigest()
    assert got[3].spans == "access:2:20,key:21:32"
    assert secrets.find_secrets(documents([])).count() == 0
