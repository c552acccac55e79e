"""Connected components of links, worked out by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.common import saved


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest of them and ``a``.

    ``larger_only`` links just the neighbours above ``a`` (the large star), else
    ``a`` itself moves too (the small star). Minima are taken before the join,
    so a node with very many neighbours is never gathered in one place.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = links.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = least.select("a", F.col("root").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(own).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two non-null columns ``a`` and ``b`` of one orderable type;
    direction, repeats and links to oneself don't matter. Returns ``node`` and
    ``component`` for every node with a link to another. Large-star and
    small-star steps alternate until no link changes, which takes a number of
    rounds that grows with the logarithm of the component size.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).distinct()
        links = saved(_to_smallest(large, larger_only=False).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
