"""Byte-level BPE encoding and decoding of whole corpora.

Frequent words are looked up in a lexicon compiled from the corpus: a minimal
acyclic automaton whose states share common suffixes. Counting the words that
sort before a path numbers each word, and the number leads to its token ids.
Executors map the compiled file into memory, so the workers of one machine
share its pages. Words outside the lexicon are merged exactly by the
tokenizer's merge ranks; the lexicon changes the speed, never the ids.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import struct
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.common import corpus_table, id_and_text
from riskbeam.session import fresh_dir

#: A word enters the lexicon if it makes up this share of all characters. At
#: most 1 / share words can, so the lexicon is bounded whatever the corpus.
LEXICON_SHARE = 1e-5
#: Longest lexicon word in characters; longer ones are hardly ever repeated.
LEXICON_WORD_CHARS = 64
#: Pieces of text remembered with their ids in each Python worker (about 170 bytes each).
MEMO_PIECES = 900_000
#: Words of more symbols than this are merged with a queue instead of by scanning.
QUEUE_FROM = 200
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62

#: White space as the pre-tokenizer defines it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pre-tokenizer's split pattern.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
WIDE_SPACE = re.compile(f" [{WHITE}]")
WORD_START = re.compile(f"(?= [^{WHITE}])")

TOKENIZER_FILE = "byte_bpe_50k.json"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Token ids, their bytes, and the merge ranks of a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = ids[letter]
        self.merges: dict[tuple[int, int], int] = {}  # by pair: rank above, merged id below ID_BITS
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[a], ids[b]] = (rank + 1) << ID_BITS | ids[a + b]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: always apply the merge of lowest rank, leftmost first."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > QUEUE_FROM:
            return self._merge_queued(ids)
        get = self.merges.get
        ranks = list(map(get, zip(ids, ids[1:]), repeat(NO_MERGE)))
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [best & ID_MASK]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_queued(self, ids: list[int]) -> list[int]:
        """The same merges for long words, in n log n steps."""
        get, n = self.merges.get, len(ids)
        left, right = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(found, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := get(pair))]
        heapq.heapify(queue)
        while queue:
            found, i, pair = heapq.heappop(queue)
            j = right[i]
            if ids[i] != pair[0] or j < 0 or ids[j] != pair[1]:
                continue
            ids[i], ids[j] = found & ID_MASK, -1
            right[i] = right[j]
            if right[j] >= 0:
                left[right[j]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b >= 0 and (found := get((ids[a], ids[b]))):
                    heapq.heappush(queue, (found, a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """A minimal acyclic automaton over ``entries`` with their ids, as one block of bytes.

    Words go in sorted order. Once a word leaves an earlier path, the states of
    that path are final: a state equal to a registered one is replaced by it.
    """
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]  # per open state: accepts a word, edges (byte, state)
    before = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            key = (accepts, tuple(edges))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            path[-1][1].append((before[len(path) - 1], register[key]))

    for word in words:
        common = len(os.path.commonprefix([before, word]))
        close(common)
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = True
        before = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))

    below: list[int] = []  # words accepted from each state on
    for accepts, edges in states:
        below.append(accepts + sum(below[s] for _, s in edges))
    labels, targets, skips, first, final = bytearray(), [], [], [0], bytearray()
    for accepts, edges in states:
        passed = int(accepts)
        for byte, state in edges:
            labels.append(byte)
            targets.append(state)
            skips.append(passed)
            passed += below[state]
        first.append(len(labels))
        final.append(accepts)
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [bytes(labels), bytes(final)] + [
        np.asarray(x, "<u4").tobytes() for x in (targets, skips, first, ends, [i for x in ids for i in x])
    ]
    padded = [p + b"\0" * (-len(p) % 4) for p in parts]
    return struct.pack("<7I", *map(len, parts)) + b"".join(padded)


class Lexicon:
    """Looks words up in a compiled lexicon that is mapped into memory."""

    def __init__(self, block):
        sizes, at, views = struct.unpack_from("<7I", block), 28, []
        self.block, self.labels_at = block, at
        for n in sizes:
            views.append(memoryview(block)[at : at + n])
            at += n + -n % 4
        self.final = views[1]
        self.targets, self.skips, self.first, self.ends, self.ids = (v.cast("I") for v in views[2:])
        self.root = len(self.final) - 1

    def find(self, word: bytes) -> bytes | None:
        """Little-endian ids of ``word``, or None."""
        state, number, base = self.root, 0, self.labels_at
        for i in range(len(word)):
            edge = self.block.find(word[i : i + 1], base + self.first[state], base + self.first[state + 1]) - base
            if edge < 0:
                return None
            number += self.skips[edge]
            state = self.targets[edge]
        return bytes(self.ids[self.ends[number] : self.ends[number + 1]]) if self.final[state] else None


class _Pieces(dict):
    """Ids by piece of text; pieces not remembered are worked out."""

    def __init__(self, work, limit: int):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, piece: str) -> bytes:
        ids = self.work(piece)
        if len(self) >= self.limit:
            self.clear()
        self[piece] = ids
        return ids


class Codec:
    """Encodes texts to little-endian 32-bit ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.token_bytes = np.array(vocabulary.token_bytes, object)
        self.words = _Pieces(self._word, MEMO_PIECES // 8)
        self.pieces = _Pieces(self._piece, MEMO_PIECES // 8)
        self.spaced = _Pieces(lambda p: self._piece(" " + p), MEMO_PIECES)
        self.specials = re.compile("(" + "|".join(map(re.escape, vocabulary.added)) + ")") if vocabulary.added else None

    def _piece(self, piece: str) -> bytes:
        if len(piece) <= LEXICON_WORD_CHARS and self.lexicon and (ids := self.lexicon.find(piece.encode())) is not None:
            return ids
        words = WORDS.findall(piece)
        return self._word(piece) if len(words) == 1 else b"".join(map(self.words.__getitem__, words))

    def _word(self, word: str) -> bytes:
        ids = self.vocabulary.merge(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        """A space before a visible character always starts a word, so such pieces stand alone."""
        if WIDE_SPACE.search(text):
            return b"".join(map(self.pieces.__getitem__, WORD_START.split(text)))
        first, *rest = text.split(" ")
        return self.pieces[first] + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if self.specials is None or not self.specials.search(text):
            return self._plain(text)
        added = self.vocabulary.added
        return b"".join(
            struct.pack("<I", added[part]) if part in added else self._plain(part) for part in self.specials.split(text)
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(self.token_bytes[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


def frequent_words(texts: DataFrame, share: float) -> list[str]:
    """Space-separated words that make up at least ``share`` of all characters."""
    total = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    words = texts.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
    spent = F.col("count") * (F.length("word") + 1)
    common = words.where(F.length("word").between(1, LEXICON_WORD_CHARS - 1) & (spent >= share * total))
    return [r.word for r in common.select("word").collect()]


def _publish(spark: SparkSession, block: bytes) -> str:
    """Put the compiled lexicon in the shared folder and have every executor fetch it."""
    folder = fresh_dir(spark, "lexicon")
    name = f"{os.path.basename(folder)}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(block))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


_CODECS: dict[str, Codec] = {}  # of this Python worker; only the latest lexicon stays


def _codec(name: str, tokenizer_json) -> Codec:
    if name not in _CODECS:
        _CODECS.clear()
        with open(SparkFiles.get(name), "rb") as f:
            block = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        _CODECS[name] = Codec(Vocabulary(tokenizer_json.value), Lexicon(block))
    return _CODECS[name]


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon_share: float = LEXICON_SHARE,
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: the id column, ``ids`` (binary, little-endian
    unsigned 32-bit token ids) and ``decoded`` (text). Missing and empty texts
    have no ids. Repeated rows and ids give repeated results; other columns are
    not read. Added tokens written out in a text become their own id.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    exact = Codec(Vocabulary(tokenizer_json))
    words = frequent_words(texts, lexicon_share)
    entries = {f" {w}".encode(): np.frombuffer(exact.encode(f" {w}"), "<u4").tolist() for w in words}
    entries = {w: ids for w, ids in entries.items() if not WIDE_SPACE.match(w.decode())}
    name, shared = _publish(spark, compile_lexicon(entries)), spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [codec.encode(t) for t in part.column(1).to_pylist()]
                decoded = pa.array([codec.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), decoded], ["id", "ids", "decoded"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of the ids and of the decoded text."""
    return encoded.withColumns(
        {
            "n_tokens": (F.octet_length("ids") / 4).cast("long"),
            "ids_sha256": F.sha2("ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and round-tripped text."""
    encoded = encode_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file())
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
