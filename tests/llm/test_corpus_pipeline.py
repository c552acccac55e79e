"""The stages of the corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from riskbeam.llm import exact_dedup

LABELS = "doc_id bigint, quality int, toxic int"


def test_each_stage_takes_its_share(spark, documents, tmp_path):
    rng = random.Random(7)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "ir", "or", "ul")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, text(120)) for i in range(500)]
    toxic = {i for i in range(0, 500, 5)}
    rows = [(i, t + " zzgrob zzgrob zzgrob" if i in toxic else t) for i, t in rows]
    item = text(30)
    rows += [(1000, rows[1][1].replace(" ", "\n")), (1001, item + " " + text(60)), (1002, None), (1003, ""), rows[2]]
    near = text(3000)
    rows += [(1010, near), (1011, near + " end")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(500)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/stage{len(kept)}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert len(kept) == len(corpus_pipeline.STAGES) or docs.columns == columns
    assert len(toxic & set(kept[0])) <= 5 and len(kept[0]) >= 400
    assert len(kept[1]) == len(set(kept[1])) and not {1000, 1003} & set(kept[1]) and {1, 1002} <= set(kept[1])
    assert 1010 in kept[2] and 1011 not in kept[2]
    assert set(kept[2]) - set(kept[3]) == {1001}
    assert kept[4] == kept[3]


def test_missing_and_shared_ids(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SPREAD_CHARS", 1000)
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item, clean, long = text(20), text(50), text(3000)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, documents(rows), str(tmp_path)).collect()), key=str)
    leaks = [(None, f"a {item}"), (None, clean), (7, f"b {item}"), (7, clean)]
    assert kept(corpus_pipeline.drop_benchmark_leaks, leaks) == [(7, clean), (None, clean)]
    copies = [(1, long), (None, long + " "), (2, long), (2, clean)]
    assert kept(corpus_pipeline.drop_exact_copies, copies) == [(None, long + " "), (2, clean)][::-1]
    near = [(1, long), (None, long + " end"), (2, long + " end"), (2, clean)]
    assert kept(corpus_pipeline.drop_near_copies, near) == [(1, long), (2, clean)]
