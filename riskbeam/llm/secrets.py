"""Credentials in texts, including weak ones that only count in company.

Three patterns find credentials that stand on their own. Login names, short or
unnamed secrets and service addresses are common in clean text, so they are
reported only where complementary parts lie within the same stretch of text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, id_and_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Kinds in the order that breaks ties between spans.
STRONG = ("assign", "access", "hex")
WEAK = ("identifier", "key", "endpoint")
#: Parts at most this many characters apart belong together.
SCOPE_CHARS = 200
#: Names that assign each weak part, looked for before a colon or equals sign. They begin a word or a part of one.
NAMED = re.compile(
    r"""(?-i:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))(?:(?P<identifier>client_?id|access_?key_?id|user_?name|user|login)|(?P<key>pwd|pass|key|private_?key|auth|credential)"""
    r"""|(?P<endpoint>host|endpoint|server|base_?url))["']?\x20*$""",
    re.ASCII | re.IGNORECASE,
)
VALUE = re.compile(r"""\x20*["']?([^\s"',;<>]{4,})""")
OPAQUE_KEY = re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
#: Named keys hold more than letters, as words in prose do.
KEY_SIGN = re.compile(r"[0-9+/=_@#$%^&*]")
NAME_CHARS = 24

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Spans that count on their own, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], STRONG.index(s[2])))


def weak_spans(text: str) -> list[Span]:
    """Possible parts of a credential: identifiers, keys and endpoints."""
    found = []
    for at in re.finditer("[:=]", text):
        if text.startswith("://", at.start()):
            scheme = re.search(r"[A-Za-z]+$", text[max(0, at.start() - NAME_CHARS) : at.start()])
            if scheme and (address := VALUE.match(text, at.start())):
                found.append((at.start() - len(scheme[0]), address.end(), "endpoint"))
            continue
        end = at.start()
        while end and text[end - 1] == " ":  # aligned settings have many blanks before the sign
            end -= 1
        before = max(0, end - NAME_CHARS)
        name = NAMED.search(text[before : at.start()])
        value = VALUE.match(text, at.end()) if name else None
        if value and (name.lastgroup != "key" or KEY_SIGN.search(value[1])):
            found.append((before + name.start(), value.end(), name.lastgroup))
    found += [(*m.span(), "key") for m in OPAQUE_KEY.finditer(text)] if len(text) >= 40 else []
    return found


def apart(strong: list[Span], weak: list[Span]) -> list[Span]:
    """The weak spans by start, without those that overlap a strong one or an earlier one of their kind."""
    starts = [s[0] for s in strong]
    reach = list(accumulate((s[1] for s in strong), max))
    last = dict.fromkeys(WEAK, 0)
    kept = []
    for start, end, kind in sorted(weak):
        before = bisect_left(starts, end)
        if start >= last[kind] and not (before and reach[before - 1] > start):
            kept.append((start, end, kind))
            last[kind] = end
    return kept


def linked(strong: list[Span], weak: list[Span], scope: int) -> list[Span]:
    """The weak spans that other parts within ``scope`` complete to a credential.

    An identifier needs a key nearby, a key needs an identifier or an endpoint,
    and an endpoint needs an identifier and a key. Spans that count on their own
    serve as parts too: an access identifier as identifier, the rest as keys.
    """
    role = {"access": "identifier", "assign": "key", "hex": "key"}
    parts = {kind: [] for kind in WEAK}
    for start, end, kind in [*strong, *weak]:
        parts[role.get(kind, kind)].append((start, end))
    bounds = {k: (np.sort([s for s, _ in v]), np.sort([e for _, e in v])) for k, v in parts.items()}

    def near(span: Span, kind: str) -> bool:
        starts, ends = bounds[kind]
        # Parts that begin before the scope ends, less those that end before it begins.
        return np.searchsorted(starts, span[1] + scope, "right") > np.searchsorted(ends, span[0] - scope, "left")

    def complete(span: Span) -> bool:
        if span[2] == "identifier":
            return near(span, "key")
        if span[2] == "key":
            return near(span, "identifier") or near(span, "endpoint")
        return near(span, "identifier") and near(span, "key")

    return [span for span in weak if complete(span)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """Find credentials in every whole text.

    Returns one row per input row: the id column, ``strong`` and ``linked``,
    arrays of (start, end, kind) in code points, end exclusive, by start. Missing
    and empty texts have none; repeated rows give repeated results. Linking needs
    no shuffle: a scope never crosses documents.
    """
    texts = id_and_text(docs, id_col, text_col)
    fields = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
    spans = pa.list_(pa.struct(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                strong = strong_spans(text)
                weak = apart(strong, weak_spans(text))
                found.append((strong, linked(strong, weak, scope) if weak else []))
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in x[i]] for x in found], spans) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "strong", "linked"])

    kind = texts.schema["id"].dataType.simpleString()
    span = "array<struct<start: bigint, end: bigint, kind: string>>"
    return texts.mapInArrow(run, f"id {kind}, strong {span}, linked {span}").withColumnRenamed("id", id_col)


def _joined(spans) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of the credentials in every document."""
    found = find_secrets(corpus_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.array(*map(F.lit, [*STRONG, *WEAK]))
    keyed = F.transform(
        F.concat("strong", "linked"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return found.select(
        "doc_id",
        *map(count, STRONG),
        F.sha2(_joined("strong"), 256).alias("base_sha256"),
        _joined(F.sort_array(keyed)).alias("spans"),
    )
