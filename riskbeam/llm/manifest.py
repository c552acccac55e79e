"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per group. Every node carries the interval of
leaf ranks that it covers, so a node's parent is the node one level up whose
interval contains its own, and its siblings are the parent's children in what
is left of the parent's interval on either side. Joins look for the parent only
within the bucket of ranks that it can cover, so a group of any size is spread
over all tasks. A last tree over the groups' digests gives the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.llm.common import saved

#: Children of one node.
FANOUT = 16

PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 over the values in order: ``-`` for null, else byte count, colon and value."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def proof_digest(path: str | Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf's level upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the manifest's if the row has changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Give the leaves of each tree their rank as the interval ``lo`` to ``hi``, and the tree's ``size``.

    Rows are sorted into ranges; a rank is the row's place in its range plus the
    rows of its tree in earlier ranges. The ranges are written first, so that a
    repeated task finds the same ones.
    """
    ranged = leaves.repartitionByRange("tree", "key", "digest").withColumn("part", F.spark_partition_id())
    ranged = saved(ranged, "manifest-ranges")
    pieces = ranged.groupBy("tree", "part").count()
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("part", "tree").orderBy("key", "digest"))
    rank = F.col("before") + F.col("place") - 1
    ranked = ranged.withColumn("place", place).join(pieces, ["tree", "part"])
    return saved(ranked.select("tree", "size", rank.alias("lo"), rank.alias("hi"), "digest", "row"), "manifest-leaves")


def _bucket(level: int) -> Column:
    """Which node of ``level`` can cover a node that starts at ``lo``."""
    return F.floor(F.col("lo") / FANOUT**level)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first; each tree ends at the level that leaves it one node."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while FANOUT ** (len(levels) - 1) < largest:
        below = levels[-1].where(F.col("size") > FANOUT ** (len(levels) - 1))
        nodes = below.groupBy("tree", "size", _bucket(len(levels)).alias("bucket")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")
        )
        digest = F.sha2(F.array_join("children.digest", ""), 256)
        levels.append(saved(nodes.withColumn("digest", digest), f"manifest-level-{len(levels)}"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The single node that each tree ends in."""
    tops = [nodes.where((F.col("size") <= FANOUT**i) & (F.col("lo") == 0)).select("tree", "digest") for i, nodes in enumerate(levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def _paths(levels: list[DataFrame], upper: DataFrame) -> DataFrame:
    """The leaves with the siblings on their way up, continued by the ``path`` that ``upper`` has for each tree.

    Works from the top down, so that what all leaves below a node have in
    common is put together once for that node.
    """
    known = None
    for i in reversed(range(len(levels))):
        top = levels[i].where(F.col("size") <= FANOUT**i).join(upper, "tree")
        if known is None:
            known = top
            continue
        parents = known.select(
            "tree", _bucket(i + 1).alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"), "children", F.col("path").alias("above"), *upper.drop("tree", "path").columns
        )
        inside = (F.col("lo") >= F.col("from")) & (F.col("hi") <= F.col("to"))
        found = levels[i].withColumn("bucket", _bucket(i + 1)).join(parents.withColumnRenamed("children", "family"), ["tree", "bucket"]).where(inside)
        left = F.filter("family", lambda node: node["hi"] < F.col("lo"))
        right = F.filter("family", lambda node: node["lo"] > F.col("hi"))
        step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
        found = found.withColumn("path", F.concat(F.array(step), "above")).select(*top.columns)
        known = found.unionByName(top)
        if i:
            known = saved(known, f"manifest-paths-{i}")
    return known


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Put rows into a Merkle tree per group, and the groups into one tree.

    ``leaf`` names a column with each row's digest (see ``leaf_digest``), ``key``
    the order of rows within a group. Returns every row with all its columns as
    the struct ``row``, and ``subroot`` (its group's digest), ``root`` and
    ``path``: from the leaf up, the joined digests of the siblings on its
    ``left`` and ``right``. Keep a table of these to check rows later.

    Groups are ordered by their text, a missing group first; a missing key comes
    first in its group. Rows that share a key are ordered by digest, and wholly
    repeated rows are leaves of their own. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"), F.struct("*").alias("row"))
    levels = _levels(_ranked(saved(leaves, "manifest-rows")))

    subroots = saved(_tops(levels), "manifest-subroots")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct(F.col("tree").alias("name")).alias("row"))
    top_levels = _levels(_ranked(groups))
    root = _tops(top_levels).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    upper = _paths(top_levels, root).select(F.col("row.name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _paths(levels, saved(upper, "manifest-groups")).select("row", "subroot", "root", "path")
