"""Main text of small pages made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from riskbeam.llm.html_text import extract_text, main_text

LONG = "This sentence, which is long enough to count, goes on for a while. Another one follows it."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href="/">Home<li>News</ul></nav><!-- <p>no</p> -->
    <div class="ad box">Buy now.</div><div id="cookie-notice">We use cookies, as all do.</div>
    <article><header><h1>Head &amp; line</h1></header><p><b>Bold<br>start<p>{LONG}</p><p>Tiny</p>
    <ul><li>one<li>two</ul><pre>a  &lt;b&gt;\n c</pre><form><label>Mail</label><input></form>
    <section class="comments"><p>{LONG}</p></section></article>
    <aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page) == f"Head & line\nBold start\n{LONG}\nTiny\none\ntwo\na <b> c"


def test_page_without_an_article_goes_by_its_ratios():
    links = "".join(f"<div><span><a href='/{i}'>Go {i}</a></span></div>" for i in range(20))
    page = f"<body><div>{links}</div><div class=body><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></body>"
    assert main_text(page) == f"Title\n{LONG}\nShort.\n{LONG}"


def test_teasers_in_articles_do_not_replace_the_text():
    teasers = "".join(f"<article class=card><h3>Story {i}</h3><p>Read on</p></article>" for i in range(6))
    page = f"<body><div class=text><h1>Title</h1><p>{LONG} {LONG}</p><p>Short.</p><p>{LONG}</p></div><div>{teasers}</div></body>"
    assert main_text(page) == f"Title\n{LONG} {LONG}\nShort.\n{LONG}"
    assert main_text(page.replace("<body>", "<body><main>")).startswith(f"Title\n{LONG} {LONG}\nShort.\n{LONG}")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div class='content-sidebar-wrap'><article><p>{LONG}</p></article></div>", LONG),
        (f"<div class=sidebar-wrap><div><h1>Title</h1><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", f"Title\n{LONG}"),
        (f"<form id=page><main><p>{LONG}</p><form><p>Name</p></form></main></form>", LONG),
        (f"<article><p>{LONG}</p><p class='share-price'>Up 3.</p><p class=share>Tell a friend.</p></article>", f"{LONG}\nUp 3."),
        (f"<article><p title=don't>{LONG}</p><p>It's so.</p></article>", f"{LONG}\nIt's so."),
        (f"<article><p>{LONG}</p></article><div id=comments><article><p>{LONG} {LONG}</p></article></div>", LONG),
        (f"<article><p><span class=ad>Buy</span> {LONG}</p><span class=ad>Buy</span></article>", f"Buy {LONG}"),
        ("<article></article><div class=ad>Buy now, while it lasts.</div>", ""),
    ],
)
def test_names_that_mislead(page, text):
    assert main_text(f"<html><body class='has-sidebar comments-open'>{page}</body></html>") == text


def test_generated_pages_give_back_their_article():
    rng = random.Random(5)
    words = "river stone under light the of and market seldom green was".split()
    sentence = lambda: " ".join(rng.choices(words, k=rng.randint(8, 20))).capitalize() + ", " + rng.choice(words) + "."
    links = lambda: "<div>" + "".join(f"<div><a href=/{w}>{w}</a></div>" for w in rng.choices(words, k=9)) + "</div>"
    for _ in range(300):
        blocks = [("h1", "Title of it")]
        for _ in range(rng.randint(3, 12)):
            blocks.append(("p", " ".join(sentence() for _ in range(rng.randint(2, 6)))))
            blocks += rng.choice([[], [("h2", "Part")], [("p", "Yes.")], [("li", "one"), ("li", "two")]])
        inner = "".join(f"<ul><li>{t}</ul>" if tag == "li" else f"<{tag}>{t}</{tag}>" for tag, t in blocks)
        body = rng.choice(["<article>{}</article>", "<main>{}</main>", "<div>{}</div>", "<section id=x7><div class=k>{}</div></section>"]).format(inner)
        around = [links(), "<div><span>All rights reserved</span></div>", "<div class=ad>Buy now, today.</div>", f"<div id=comments><p>{sentence()}</p></div>"]
        page = "".join(rng.sample(around, 2)) + body + "".join(rng.sample(around, 3))
        assert main_text(f"<body><div>{page}</div></body>") == "\n".join(t for _, t in blocks), page


def test_deep_nesting_takes_linear_time():
    def seconds(depth):
        start = time.process_time()
        assert main_text("<div>x" * depth + "<ul><li><ul>" + "<b>" * depth + "<li></li>" * depth)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.02)


def test_odd_pages(spark):
    assert [main_text(p) for p in ("", " ", "<p>", "<nav>x</nav>", "<", "plain < text")] == ["", "", "", "", "<", "plain < text"]
    rows = [(1, None, 0), (2, "", 0), (2, "<article>a</article>", 0), (None, "<article>b" + "<p>c" * 20_000, 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text int")
    assert sorted(len(r.text) for r in extract_text(pages).collect()) == [0, 0, 1, 40_001]
    assert extract_text(pages.limit(0)).count() == 0
