"""Benchmark leaks against laying every item over every place of every text."""

from __future__ import annotations

import random
import re
from itertools import combinations

from riskbeam.llm import decontaminate

ITEMS = "item_id bigint, text string, lang string"


def plain_leaks(docs, items):
    found = {}
    split = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    for i, item in items:
        b = split(item)
        for d, text in docs:
            a = split(text)
            for start in range(-len(b) + 1, len(a)):
                same = sum(a[start + k] == b[k] for k in range(len(b)) if 0 <= start + k < len(a))
                if b and same / len(b) >= 0.8:
                    found[d, i] = max(found.get((d, i), 0), same / len(b))
    return found


def test_replaced_words_and_odd_rows(spark, documents):
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 40)))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "too short"), items[0]]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.randint(0, 80))]
        passage = rng.choice(items[:12])[1].split()
        for at in rng.sample(range(len(passage)), rng.choice([0, 0, 1, 2, 3, len(passage) // 2])):
            passage[at] = "other"
        at = rng.randint(0, len(words))
        docs.append((i, " ".join([*words[:at], "«" + " ".join(passage).upper() + "»", *words[at:]])))
    docs += [(100, None), (101, ""), (None, items[0][1]), docs[0]]
    table = spark.createDataFrame([(i, t, "en") for i, t in items], ITEMS)
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(documents(docs), table).collect()}
    want = {k: v for k, v in plain_leaks(docs, items).items() if k[0] is not None and k[1] != 52}
    assert got == want and len(want) > 30
    assert decontaminate.find_leaks(documents([]), table).count() == 0
    assert decontaminate.find_leaks(documents(docs), table.limit(0)).count() == 0


def test_every_pattern_of_replaced_words_is_found(spark, documents):
    items = [(n, [f"w{n}x{k}" for k in range(n)]) for n in range(1, 16)]
    docs, want = [], set()
    for n, words in items:
        for gone in (g for size in range(n // 5 + 1) for g in combinations(range(n), size)):
            text = " ".join("other" if k in gone else w for k, w in enumerate(words))
            want.add((len(docs), n, 1 - len(gone) / n))
            docs.append(text if len(docs) % 2 else f"before {text} after")
    docs += [" ".join(items[9][1][2:]), " ".join(items[4][1][:-1])]  # cut off at the start and at the end
    want |= {(len(docs) - 2, 10, 0.8), (len(docs) - 1, 5, 0.8)}
    table = spark.createDataFrame([(n, " ".join(w) + "?", "en") for n, w in items], ITEMS)
    got = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in decontaminate.find_leaks(documents(docs), table).collect()}
    assert got == {(d, i, round(s, 9)) for d, i, s in want}


def test_scripts_without_spaces(spark, documents):
    table = spark.createDataFrame([(1, "日本の首都はどこですか。", "ja"), (2, "เมืองหลวงของไทยคืออะไร", "th")], ITEMS)
    docs = ["次の問題です日本の首都はどこですか答えは東京です", "日本の首都は何処ですか", "日本の山はどこまで高い", "คำถามเมืองหลวงของไทยคืออะไรตอบ"]
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(docs), table).collect()}
    assert got == {(0, 1), (1, 1), (3, 2)}


def test_several_passes_find_the_same(spark, documents, monkeypatch):
    item = " ".join(f"w{i}" for i in range(30))
    table = spark.createDataFrame([(1, item, "en")], ITEMS)
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", 20)
    got = decontaminate.find_leaks(documents([item, "x " + item]), table).collect()
    assert {(r.doc_id, r.similarity, r.position) for r in got} == {(0, 1.0, 0), (1, 1.0, 1)}
