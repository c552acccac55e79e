"""Merkle manifests equal a plain recursive computation, and proofs tell changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riskbeam.llm.manifest import FANOUT, folded_root, leaf_digest, merkle_manifest, proof_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root of a list of digests, and each leaf's siblings from the bottom up."""
    if len(leaves) == 1:
        return leaves[0], [""]
    runs = [leaves[i : i + FANOUT] for i in range(0, len(leaves), FANOUT)]
    root, above = plain_tree([digest(*run) for run in runs])
    return root, ["".join(run[:i] + run[i + 1 :]) + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def plain_manifest(rows):
    groups = {}
    for key, group, text in rows:
        groups.setdefault(group, []).append(((key is not None, key or 0), digest(field(key), field(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, proofs), upper in zip(names, trees, above):
        out += [(leaf, subroot, root, digest(p + upper)) for (_, leaf), p in zip(sorted(groups[name]), proofs)]
    return sorted(out)


def manifest(spark, rows):
    table = spark.createDataFrame(rows, "key bigint, group string, text string")
    # Columns named like the operator's own must not disturb it.
    table = table.withColumn("leaf", leaf_digest("key", "text")).withColumn("path", F.lit(1)).withColumn("tree", F.lit("x"))
    return merkle_manifest(table, "group", "key", "leaf")


ROWS = {
    "several levels and group sizes": [(i, "ab"[i % 7 == 0], f"text {i}") for i in range(300)] + [(5, "alone", "x")],
    "a last run of one": [(i, "a", "t") for i in range(17)],
    "more groups than fit one node": [(i, f"g{i}", "t") for i in range(20)],
    "missing values and repeated rows": [(None, None, None), (1, None, ""), (1, "", None), (2, "é", "ü"), (2, "é", "ü"), (2, "é", "a"), (None, "é", "b")],
}


@pytest.mark.parametrize("rows", ROWS.values(), ids=ROWS)
def test_equals_a_plain_computation(spark, rows):
    found = manifest(spark, rows)
    got = found.select("row.leaf", "subroot", "root", proof_digest("path"), folded_root("row.leaf", "path")).collect()
    assert sorted(tuple(r)[:4] for r in got) == plain_manifest(rows)
    assert all(r[2] == r[4] for r in got)


def test_a_changed_row_gives_another_root(spark):
    found = manifest(spark, [(i, "a", f"text {i}") for i in range(40)])
    changed = found.select("root", folded_root(leaf_digest("row.key", F.concat("row.text", F.lit("!"))), "path").alias("folded"))
    assert changed.where("root = folded").count() == 0


def test_an_empty_table_gives_no_rows(spark):
    assert manifest(spark, []).collect() == []
