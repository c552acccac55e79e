"""URL filtering by host rules and by trust that spreads over links.

A rule names a host with its subdomains and the start of a path. Urls that no
rule fits are judged by their host: trust flows along links from hosts whose
pages are mostly allowed, and distrust flows against them from hosts whose
pages are mostly blocked, since whoever links to those is suspect. Both are
personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, saved

#: Rules as "host/path start", and what they do.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Share of a host's rank that flows on over its links.
DAMPING = 0.85
#: Propagation ends when no host is new and every host's own rank grows by a smaller share.
TOLERANCE = 1e-3
#: A host is blocked when distrust makes up more than this share of its rank.
DISTRUST_SHARE = 0.5

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host`` and ``rank`` of every host that the seeds reach.

    ``edges`` has source, target and share (of the source's links); ``seeds``
    has host and weight.
    """
    start = seeds.select("host", (F.col("weight") * (1 - DAMPING)).alias("rank"))
    ranks = start
    while True:
        flow = edges.join(ranks, edges["source"] == ranks["host"]).select(
            F.col("target").alias("host"), (F.col("share") * F.col("rank") * DAMPING).alias("rank")
        )
        now = saved(start.union(flow).groupBy("host").agg(F.sum("rank").alias("rank")), "host-ranks")
        before = ranks.withColumnRenamed("rank", "before")
        # Ranks only grow. A total over all hosts would hide the few that links reach among many seeds.
        moving = now.join(before, "host", "left").where(F.col("before").isNull() | (F.col("rank") - F.col("before") > TOLERANCE * F.col("rank")))
        ranks = now
        if moving.isEmpty():
            return ranks


def _seeds(hosts: DataFrame, count: str) -> DataFrame:
    """Hosts most of whose pages a rule allows or blocks, weighted by their share of such pages.

    No weight depends on other hosts, so adding hosts without links changes no verdict.
    """
    return hosts.where(F.col(count) * 2 > F.col("pages")).select("host", (F.col(count) / F.col("pages")).alias("weight"))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block every url.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule``
    (the longest that fits, else null) and ``verdict``: the rule's, else "block"
    if distrust outweighs trust for the host, else "allow". Missing urls and urls
    without "://" have an empty host and path, which no rule fits and no link
    reaches: they are allowed. Missing html has no links.
    """
    url = F.col(f"`{url_col}`")
    read = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), F.col(f"`{html_col}`").alias("html"))
    action = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    judged = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("action", action[F.col("rule")])

    of = lambda what: F.count(F.when(F.col("action") == what, 1))
    hosts = judged.where("host <> ''").groupBy("host").agg(F.count("*").alias("pages"), of("allow").alias("allow"), of("block").alias("block"))
    hosts = saved(hosts, "hosts")
    targets = F.explode(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lambda h: F.translate(h, UPPER, LOWER)))
    links = read.where("host <> ''").select(F.col("host").alias("source"), targets.alias("target")).where("source <> target")
    links = saved(links.groupBy("source", "target").count(), "host-links")

    def shares(source: str, target: str) -> DataFrame:
        total = links.groupBy(source).agg(F.sum("count").alias("total"))
        return links.join(total, source).select(
            F.col(source).alias("source"), F.col(target).alias("target"), (F.col("count") / F.col("total")).alias("share")
        )

    trust = spread(shares("source", "target"), _seeds(hosts, "allow")).withColumnRenamed("rank", "trust")
    distrust = spread(shares("target", "source"), _seeds(hosts, "block")).withColumnRenamed("rank", "distrust")
    blocked = (
        distrust.join(trust, "host", "left")
        .where(F.col("distrust") > DISTRUST_SHARE * (F.col("distrust") + F.coalesce("trust", F.lit(0.0))))
        .select("host", F.lit("block").alias("spread"))
    )
    return judged.drop("html").join(blocked, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("action", "spread", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(corpus_table(spark, data_dir, "pages"))
