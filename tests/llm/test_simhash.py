"""SimHash groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from riskbeam.llm import simhash
from riskbeam.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius=2):
    """Smallest index reachable, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_whole_job(documents):
    rng = random.Random(4)
    vocabulary = ["Über", "the", "a", "ID", "İx", "b c", *map(str, range(40))]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 200]))) for _ in range(25)]
    near = [b.replace(" 7 ", " 8 ", 1) for b in base]
    texts = [None, "", " \n", *base, *near, *base[:5]]
    docs = documents(texts).withColumnRenamed("lang", "print").withColumnRenamed("source", "component")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == prints
    assert [got[i][1] for i in range(len(texts))] == groups(prints)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_crowded_shards_lose_no_link(spark):
    rng = random.Random(6)
    values = set()
    for _ in range(6):
        base = rng.getrandbits(64)
        values |= {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(60)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "print bigint")
    want = groups(values)
    for size in (3, 10_000):
        found = connected_components(simhash.near_links(prints, shard_size=size))
        root = {r.node: r.component for r in found.collect()}
        by_root = {}
        for v, w in zip(signed, want):
            by_root.setdefault(w, set()).add(root.get(v, v))
        assert all(len(x) == 1 for x in by_root.values())
        assert len({min(x) for x in by_root.values()}) == len(by_root)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (3, 2)], "a bigint, b bigint")
    found = connected_components(links)
    assert {(r.component, r.n) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {(0, 201), (1000, 100)}
