"""Url rules, and trust that spreads over links between made-up hosts."""

from __future__ import annotations

from riskbeam.llm import url_trust

PAGES = "page_id bigint, url string, html string, rank double"


def link(*hosts):
    return "".join(f'<a href="https://{h}/x">y</a><a href="/own">z</a>' for h in hosts)


def judge(spark, rows, **options):
    pages = spark.createDataFrame([(i, u, h, 0.0) for i, (u, h) in enumerate(rows)], PAGES)
    got = {r.page_id: r for r in url_trust.judge_urls(pages, **options).collect()}
    assert len(got) == len(rows)
    return [got[i] for i in range(len(rows))]


def test_hosts_paths_and_rules(spark):
    cases = [
        ("http://Example.NET/en/1?x=/", "example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/de#://b", "a.example.net", "/de", "net/", "block"),
        ("x://a://b/c", "a:", "//b/c", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://net", "net", "", None, "allow"),
        ("http://b.org/fr/\n2", "b.org", "/fr/\n2", "org/fr/", "allow"),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    got = judge(spark, [(c[0], None) for c in cases])
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [c[1:] for c in cases]


def test_distrust_flows_back_and_trust_forward(spark):
    rows = [
        ("http://bad.test/", None),
        ("http://good.test/", link("friend.test", "torn.test")),
        ("http://farm.test/", link("bad.test")),
        ("http://feeder.test/", link("farm.test")),
        ("http://friend.test/", None),
        ("http://torn.test/", link("bad.test", "a.test", "b.test", "c.test", "d.test")),
        ("http://alone.test/", link("alone.test")),
    ]
    got = judge(spark, rows, rules={"bad.test/": "block", "good.test/": "allow"})
    verdicts = {r.host: r.verdict for r in got}
    assert {h for h, v in verdicts.items() if v == "block"} == {"bad.test", "farm.test", "feeder.test"} | (
        {"torn.test"} if verdicts["torn.test"] == "block" else set()
    )


def test_distrust_reaches_far_hosts_among_many_blocked_ones(spark):
    chain = ["bad0.test", "one.test", "two.test", "three.test"]
    rows = [(f"http://bad{i}.test/spam", None) for i in range(400)]
    rows += [(f"http://{host}/", link(to)) for to, host in zip(chain, chain[1:])]
    got = judge(spark, rows, rules={"test/spam": "block"})
    assert {r.verdict for r in got} == {"block"}


def test_unlinked_hosts_change_no_verdict(spark):
    rules = {"bad.test/": "block", "good.test/": "allow"}
    linked = [
        ("http://x.good.test/", link("torn.test", "liked.test")), ("http://torn.test/", link("x.bad.test", "a.test")),
        ("http://liked.test/", link("x.bad.test", "a.test", "b.test", "c.test")), ("http://friend.test/", link("x.bad.test")), ("http://x.bad.test/", None),
    ]
    alone = judge(spark, linked, rules=rules)
    assert [r.verdict for r in alone] == ["allow", "allow", "allow", "block", "block"]
    for more in ("good", "bad"):
        crowd = [(f"http://n{i}.{more}.test/", None) for i in range(300)]
        assert judge(spark, linked + crowd, rules=rules)[: len(linked)] == alone


def test_ranks_equal_power_iteration(spark):
    links = {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "c"): 1.0, ("c", "a"): 1.0}
    edges = spark.createDataFrame([(*k, v) for k, v in links.items()], "source string, target string, share double")
    got = {r.host: r["rank"] for r in url_trust.spread(edges, spark.createDataFrame([("a", 1.0)], "host string, weight double")).collect()}
    rank = {"a": 0.15, "b": 0.0, "c": 0.0}
    for _ in range(200):
        rank = {h: 0.15 * (h == "a") + 0.85 * sum(v * rank[s] for (s, t), v in links.items() if t == h) for h in rank}
    assert all(abs(got[h] - rank[h]) < 0.01 for h in rank)


def test_empty_table(spark):
    assert url_trust.judge_urls(spark.createDataFrame([], PAGES)).count() == 0
