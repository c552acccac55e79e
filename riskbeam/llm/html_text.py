"""Main text of web pages by tag-path ratios.

Text that plays one role in a page sits at the same path of tags. For every
path the text length and punctuation are added up and set against the number
of text blocks; long, punctuated text outside links marks content. Ratios are
smoothed over neighbouring paths in page order, and the paths that reach the
threshold vote for the element that holds the article. Short paragraphs,
headings and lists in that element stay with it.

Menus, adverts and the like are known by their tags or names. A name does not
count on an element that holds the page's main heading or ``<main>``, since
layouts also name wrappers after the columns inside them.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table

#: Comments, declarations, and tags. Quotes delimit a value only right after its equals sign.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^>=])*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*)")
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")
RAW_END = {t: re.compile(f"</{t}\\b[^>]*(?:>|$)", re.I) for t in RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FIELDS = {"button", "label", "select", "option"}
INLINE = FIELDS.union("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img input".split())
#: Elements that a new one of the listed kinds ends when left open, up to the next element of ENDS_AT.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_AT = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main"}
#: Elements that hold running text; they are parts of an article, never the whole of it.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption table thead tbody tr td th".split())
ARTICLE_TAGS = {"article", "main"}
PAGE_TAGS = {"", "html", "body"}
#: Elements that never belong to the main text.
ASIDE_TAGS = FIELDS.union("nav header footer aside menu dialog head".split())
#: Last words of class, id and role names: regions of a layout, and other things than the article.
REGION_WORDS = set("nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside header footer masthead complementary contentinfo search".split())
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe comment comments disqus reply replies related recommended share sharing social login signup widget pagination".split()
)
#: First words that tell what a box is about, whatever the last one says.
TOPIC_WORDS = set("advert advertisement sponsored cookie newsletter related recommended disqus".split())
#: Last words that say nothing about the content, and first words of names that describe a layout or a topic.
BOX_WORDS = set("wrap wrapper container inner outer box area block section list content body text item items bar group panel main thread".split())
STATE_WORDS = {"has", "with", "no", "without", "category", "tag", "format", "type", "status"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
WHITE = re.compile(r"\s+")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Share of the page's highest smoothed ratio that marks a path as content, and that of paths away from the article.
THRESHOLD = 0.2
FAR_THRESHOLD = 0.5


@dataclass
class Element:
    """An element of the page; those with the same tags and names from the root share a path."""

    parent: int
    name: str
    path: int
    aside: str = ""  # "region", "other" or nothing, by its names


@dataclass
class Block:
    """Text between two block boundaries."""

    element: int = -1
    linked: int = 0
    parts: list[str] = field(default_factory=list)
    text: str = ""


class OpenTags:
    """The open elements, with the places of each kind, so that no search walks through them."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, int, bool]] = []  # name, element, never main text
        self.places: dict[str, list[int]] = defaultdict(list)
        self.push("", 0, False)

    @staticmethod
    def _kinds(name: str) -> list[str]:
        return [name, *(["*block"] if name not in INLINE else []), *(["*scope"] if not name or name in ENDS_AT else [])]

    def push(self, name: str, element: int, dropped: bool) -> None:
        for kind in self._kinds(name):
            self.places[kind].append(len(self.tags))
        self.tags.append((name, element, dropped))

    def last(self, kind: str) -> int:
        places = self.places.get(kind)
        return places[-1] if places else -1

    def close(self, place: int) -> None:
        while len(self.tags) > place:
            for kind in self._kinds(self.tags.pop()[0]):
                self.places[kind].pop()

    def start(self, name: str) -> None:
        """End the elements that the start of ``name`` implies the end of."""
        block = self.last("*block")
        if name not in INLINE and self.tags[block][0] == "p":
            self.close(block)
        elif name == "a" and self.last("a") > block:
            self.close(self.last("a"))
        scope = self.last("*scope")
        ended = [i for i in map(self.last, ENDS.get(name, ())) if i > scope]
        if ended:
            self.close(min(ended))

    def end(self, name: str) -> None:
        place = self.last(name)
        if place > 0 and (name not in INLINE or place > self.last("*block")):
            self.close(place)


def named_aside(names: str, tag: str) -> str:
    """What class, id and role names make of an element: "region", "other" or nothing."""
    found = ""
    for name in names.split():
        words = [w.lower() for w in WORD.findall(name)]
        if not words or words[0] in STATE_WORDS:
            continue
        topic = len(words) > 1 and tag not in TEXT_TAGS and words[0] in TOPIC_WORDS
        while len(words) > 1 and words[-1] in BOX_WORDS:
            words.pop()
        if topic or words[-1] in OTHER_WORDS:
            return "other"
        if words[-1] in REGION_WORDS:
            found = "region"
    return found


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, parents first, and its non-empty blocks in order."""
    elements = [Element(-1, "", 0)]
    known: dict[tuple[int, str, str], int] = {}
    opened = OpenTags()
    found: list[Block] = []
    current: Block | None = None

    def add(text: str) -> None:
        nonlocal current
        _, element, dropped = opened.tags[-1]
        if dropped:
            return
        if current is None:
            current = Block()
            found.append(current)
        current.parts.append(text)
        if not text.isspace():
            # Names of an inline element count for the block if all of its text is inside.
            current.element = element if current.element in (-1, element) else opened.tags[opened.last("*block")][1]
            current.linked += len(text) if opened.last("a") > 0 else 0

    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        if tag is None or tag.start() > at:
            add(page[at : tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add("\n")
        elif name not in INLINE:
            current = None
        if tag[1]:
            opened.end(name)
        elif name in RAW:
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            opened.start(name)
            if tag[3].endswith("/") and name not in INLINE:
                continue
            _, parent, dropped = opened.tags[-1]
            marks = " ".join(v.strip("\"'") for k, v in ATTRIBUTE.findall(tag[3]) if k.lower() in ("class", "id", "role"))
            if name in ASIDE_TAGS:  # the header of an article holds its heading
                dropped = dropped or name != "header" or max(map(opened.last, ARTICLE_TAGS)) < 0
            elif name == "main":
                dropped = False
            element = parent
            if marks or name not in INLINE:
                step = (elements[parent].path, name, re.sub(r"\d+", "", marks))
                aside = "region" if name == "form" else "" if name in PAGE_TAGS or name == "main" else named_aside(marks, name)
                element = len(elements)
                elements.append(Element(parent, name, known.setdefault(step, len(known) + 1), aside))
            opened.push(name, element, dropped)
    for block in found:
        block.text = WHITE.sub(" ", html.unescape("".join(block.parts))).strip()
    return elements, [b for b in found if b.text]


def _summed(elements: list[Element], own: dict[int, float]) -> list[float]:
    """Sums over each element and all elements in it."""
    total = [own.get(i, 0.0) for i in range(len(elements))]
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i].parent] += total[i]
    return total


def _inside(elements: list[Element], marked: set[int]) -> list[bool]:
    """Whether each element is marked or lies in a marked one."""
    inside: list[bool] = []
    for i, element in enumerate(elements):
        inside.append(i in marked or (i > 0 and inside[element.parent]))
    return inside


def _around(elements: list[Element], inner: int) -> Iterator[int]:
    while inner > 0:
        inner = elements[inner].parent
        yield inner


def asides(elements: list[Element], found: list[Block]) -> list[bool]:
    """Elements that their names set apart from the main text."""
    named = {i for i, e in enumerate(elements) if e.aside}
    heading = next((b.element for b in found if elements[b.element].name == "h1"), 0)
    main = next((i for i, e in enumerate(elements) if e.name == "main"), 0)
    named -= {*_around(elements, heading), *_around(elements, main)}
    inside = _inside(elements, named)

    # An article with more text than all that is left shows that a region's name means its layout.
    lengths: dict[int, float] = defaultdict(float)
    for block in found:
        lengths[block.element] += len(block.text)
    total = _summed(elements, lengths)
    article = max((i for i, e in enumerate(elements) if e.name == "article" and i not in named), key=total.__getitem__, default=0)
    if inside[article] and total[article] > sum(n for i, n in lengths.items() if not inside[i]):
        outer = named.intersection(_around(elements, article))
        if all(elements[i].aside == "region" for i in outer):
            inside = _inside(elements, named - outer)
    return inside


def path_ratios(elements: list[Element], found: list[Block]) -> tuple[dict[int, float], set[int]]:
    """Smoothed ratio of each tag path as a share of the highest, and the paths of mostly links."""
    totals: dict[int, list[float]] = {}
    parents: dict[int, int] = {}
    for block in found:
        element = elements[block.element]
        parents[element.path] = elements[element.parent].path
        total = totals.setdefault(element.path, [0, 0, 0, 0])
        for i, x in enumerate((_unlinked(block), len(PUNCTUATION.findall(block.text)), 1, block.linked / len(block.text))):
            total[i] += x
    ratio = {p: length / n * math.log2(2 + marks / n) for p, (length, marks, n, _) in totals.items()}
    order = list(totals)
    smooth = {}
    for i, p in enumerate(order):
        near = [q if parents[q] == parents[p] else p for q in (order[max(0, i - 1)], order[min(i + 1, len(order) - 1)])]
        smooth[p] = ratio[p] / 2 + sum(ratio[q] for q in near) / 4
    highest = max(smooth.values(), default=1)
    return {p: r / highest for p, r in smooth.items()}, {p for p, (_, _, n, linked) in totals.items() if linked > n / 2}


def _unlinked(block: Block) -> float:
    """Length of a block's text, in which text of links counts a tenth."""
    return len(block.text) - 0.9 * min(block.linked, len(block.text))


def content_elements(elements: list[Element], found: list[Block]) -> set[int]:
    """Elements in the one that most text of high ratio lies in, and those of similar text elsewhere."""
    ratio, links = path_ratios(elements, found)
    own: dict[int, float] = defaultdict(float)
    for block in found:
        if ratio[elements[block.element].path] >= THRESHOLD:
            own[block.element] += _unlinked(block)
    votes = _summed(elements, own)

    def holds_most(i: int) -> bool:  # a box around one paragraph is no article
        return votes[i] > votes[0] / 2 and own.get(i, 0) <= votes[i] / 2 and elements[i].name not in TEXT_TAGS | INLINE

    holder = max((i for i in range(1, len(elements)) if holds_most(i)), default=0)
    outer = next((i for i in (holder, *_around(elements, holder)) if elements[i].name in ARTICLE_TAGS), 0)
    holder = outer or holder
    kind = elements[holder].name
    inside = _inside(elements, {holder})
    running: list[bool] = []  # text of the holder itself, without boxes between
    for i, e in enumerate(elements):
        running.append(i == holder or (i > 0 and running[e.parent] and e.name in TEXT_TAGS | INLINE))

    def chosen(i: int) -> bool:
        path = elements[i].path
        if not inside[i]:
            return not outer and ratio[path] >= FAR_THRESHOLD
        if kind == "article" or ratio[path] >= THRESHOLD:
            return True
        return path not in links and (kind not in PAGE_TAGS or running[i])

    return {b.element for b in found if chosen(b.element)}


def main_text(page: str) -> str:
    """The page's content blocks, one a line; asides never count."""
    elements, found = parse(page)
    aside = asides(elements, found)
    found = [b for b in found if not aside[b.element]]
    chosen = content_elements(elements, found)
    kept: list[str] = []
    following = False
    for block in reversed(found):
        # The main heading may stand right before the element that holds the article.
        following = block.element in chosen or (following and elements[block.element].name == "h1")
        if following:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row: the id column and ``text``, empty for missing
    or empty pages and for pages of nothing but menus and notices. Repeated rows
    give repeated results, and other columns are ignored.
    """
    return _extract(pages, [id_col], html_col)


def _extract(pages: DataFrame, kept: list[str], html_col: str) -> DataFrame:
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column(batch.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its url and length."""
    texts = _extract(corpus_table(spark, data_dir, "pages"), ["page_id", "url"], "html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
