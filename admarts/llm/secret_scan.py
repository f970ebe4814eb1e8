"""Finds credentials in whole texts: by known forms, and by how badly a tokenizer compresses them.

Known forms are assignments to names such as ``password`` (kind ``assign``),
access key ids (``access``) and long runs of hexadecimal digits (``hex``).
Beyond them, key characters that mix letters with digits or cases are a random
string (kind ``random``) if a vocabulary trained on natural text needs a token
for every few of them. Names, paths and known forms beside a random string are
judged apart from it. Digests of the usual lengths and UUIDs
are identifiers, not secrets, and are left out of that test.

NULL and empty texts have no spans. Spans of a kind never overlap.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from admarts.llm.batches import slices
from admarts.llm.tokens import tokenizer_file

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|(?:.*[a-z][A-Z]){2}", re.S)
PART = re.compile(r"[A-Za-z0-9+]+")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                        r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9+])")
# Any text with a span holds one of these. A superset of the patterns above, for a fast first look.
HINT = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[A-Za-z0-9+/_=-]{20}"
CHARS_PER_TOKEN = 2.0
LEAST = 20  # characters of a random string
SHORT = 3  # parts up to this length look alike in names and in keys
CLEAR_NAME = 1.5  # so many times the characters per token make a part a name for certain
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secret_scan", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of the known forms."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]


def outside(begin: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the ranges of ``taken`` leave of a range."""
    for a, b in sorted(taken):
        if begin < a:
            yield begin, min(a, end)
        begin = max(begin, b)
    if begin < end:
        yield begin, end


def random_ranges(run: str, encoding, most: float) -> list[tuple[int, int]]:
    """The random strings in a run of key characters.

    Keys may hold ``/``, ``_`` and ``-`` themselves, so neighbouring parts are
    taken together up to a ``=`` or a part that reads like a name. Short parts
    of a key can look like names, so first only clear names count. A run
    without such a string is judged as a whole.
    """
    def random(a: int, b: int, most: float = most) -> bool:
        return b - a < most * len(encoding.encode_ordinary(run[a:b]))

    def key(a: int, b: int) -> bool:
        return b - a >= LEAST and bool(MIXED.match(run[a:b])) and random(a, b)

    if not MIXED.match(run):
        return []
    for limit in (CLEAR_NAME * most, most):
        joined, last = [], None  # last: the end of the part before, if it can belong to a key
        for a, b in (m.span() for m in PART.finditer(run)):
            if b - a > SHORT and not random(a, b, limit):
                last = None
                continue
            if last is None or "=" in run[last:a]:
                joined.append((a, b))
            else:
                joined[-1] = (joined[-1][0], b)
            last = b
        found = [x for x in joined if key(*x)]
        if found:
            return found
    return [(0, len(run))] if key(0, len(run)) else []


def random_spans(text: str, known: list[tuple[int, int, int]], encoding, most: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Random strings outside the known spans and identifiers."""
    found = []
    for m in CANDIDATE.finditer(text):
        if not MIXED.match(m[0]):
            continue
        taken = [(a, b) for a, _, b in known if a < m.end() and m.start() < b]
        taken += [i.span() for i in IDENTIFIER.finditer(text, m.start(), m.end())]
        for begin, end in outside(m.start(), m.end(), taken):
            if end - begin >= LEAST:
                found += [(begin + a, 3, begin + b) for a, b in random_ranges(text[begin:end], encoding, most)]
    return found


def batch_spans(texts: pa.Array, encoding) -> list[list[tuple[int, int, int]]]:
    """The spans of each text, by start and then kind."""
    spans = [[]] * len(texts)
    for i in pc.indices_nonzero(pc.match_substring_regex(texts, HINT)).to_pylist():
        text = texts[i].as_py()
        known = known_spans(text)
        spans[i] = sorted(known + random_spans(text, known, encoding))
    return spans


def find_secrets(docs: DataFrame, vocabulary_file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """doc_id and spans of every row, an array of (start, end, kind) in code points, by start and then kind."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(tokenizer_file(vocabulary_file, folder))
        for batch in slices(batches):
            spans = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in found] for found in batch_spans(batch.column(1), encoding)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def without_spans(text: str, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, *keep: Column, vocabulary_file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """The columns of ``keep``, and masked: the text without its secrets, or NULL for texts that have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(tokenizer_file(vocabulary_file, folder))
        for batch in slices(batches):
            texts = batch.column(0)
            masked = [without_spans(texts[i].as_py(), found) if found else None for i, found in enumerate(batch_spans(texts, encoding))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(masked, pa.string())], names)

    columns = docs.select(F.col("text").cast("string"), *keep)
    schema = StructType(list(columns.schema)[1:]).add("masked", "string")
    names = schema.names
    return columns.mapInArrow(scan, schema)
