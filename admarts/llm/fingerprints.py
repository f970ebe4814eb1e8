"""Fingerprints of documents that tell how much of a text a changed version keeps.

A text is cut into paragraphs: lines, and in them sentences, and in endless
sentences runs of 64 characters. Its fingerprint is an invertible Bloom lookup
table of the distinct paragraphs' digests: each digest is added to three cells
as a count, a sum and a checksum. Subtracting two tables cancels what both
texts have. Cells that hold one digest give it away, taking it out lays others
bare, and in the end the differing paragraphs are known one by one. If that
stalls, the two texts are compared again with four times the cells.

The likeness of two texts is the share of their paragraphs that both have.
Equal texts have equal fingerprints; two empty texts are alike.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from admarts.llm.batches import mix, slices, text_hash

CELLS = 12
HASHES = 3
PARAGRAPH = re.compile(r"[^\n.!?]{1,64}[.!?]*|[.!?]+")
FIRST = -(1 << 63)


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paragraph digests of all texts, and the position of the text each belongs to."""
    parts = [[p for x in PARAGRAPH.findall(text) if (p := x.strip())] for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    digests = text_hash(pa.array([p for x in parts for p in x], pa.large_string()))
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))[: len(owner)]
    return owner[new], digests[new]


def add(tables: np.ndarray, owner: np.ndarray, digests: np.ndarray, times: np.ndarray | int) -> None:
    """Adds digests ``times`` times to the tables of their owners; sums wrap around."""
    cells = tables.shape[1]
    width = cells // HASHES
    times = np.broadcast_to(np.asarray(times, np.int64), len(digests)).astype(np.uint64)
    flat = tables.reshape(-1, 3)
    for k in range(HASHES):
        at = owner * cells + k * width + (mix(digests, k + 1) % np.uint64(width)).astype(np.int64)
        for column, value in enumerate((times, digests * times, mix(digests, 0) * times)):
            np.add.at(flat[:, column], at, value)


def sketch(count: int, owner: np.ndarray, digests: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """One table of ``cells`` rows (count, sum, checksum) for each of ``count`` texts."""
    tables = np.zeros((count, cells, 3), np.uint64)
    add(tables, owner, digests, 1)
    return tables


def peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each difference of two tables: digests only in the first, only in the second, and if all were found."""
    only = np.zeros((2, len(tables)), np.int64)
    while True:
        sign = tables[:, :, 0].view(np.int64)
        owner, cell = np.nonzero((sign == 1) | (sign == -1))
        sign = sign[owner, cell]
        digests = tables[owner, cell, 1] * sign.astype(np.uint64)
        pure = mix(digests, 0) == tables[owner, cell, 2] * sign.astype(np.uint64)
        owner, digests, sign = owner[pure], digests[pure], sign[pure]
        if not len(owner):
            return only[0], only[1], ~tables.any(axis=(1, 2))
        order = np.lexsort((digests, owner))
        owner, digests, sign = owner[order], digests[order], sign[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))
        owner, digests, sign = owner[new], digests[new], sign[new]
        for side, value in enumerate((1, -1)):
            only[side] += np.bincount(owner[sign == value], minlength=len(tables))
        add(tables, owner, digests, -sign)


def likeness(count: int, one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The share of paragraphs that texts ``one[i]`` and ``two[i]`` have in common, for all i."""
    sizes = [np.bincount(owner, minlength=count) for owner, _ in (one, two)]
    out, left, cells = np.zeros(count), np.arange(count), CELLS
    while len(left):
        place = np.full(count, -1)
        place[left] = np.arange(len(left))
        tables = [sketch(len(left), place[owner][kept], digests[kept], cells) for owner, digests in (one, two) for kept in [place[owner] >= 0]]
        first, second, done = peel(tables[0] - tables[1])
        both = sizes[0][left] - first
        union = both + first + second
        out[left[done]] = np.where(union, both / np.maximum(1, union), 1.0)[done]
        left, cells = left[~done], cells * 4
    return out


def as_text(tables: np.ndarray) -> list[str]:
    return [base64.b64encode(t.astype("<u8").tobytes()).decode() for t in tables]


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text in ranges of doc_id, each range closed by a copy of the row that follows it.

    The last range is followed by the first row of all. Rows without a doc_id
    come first. Ranges are columns ``part``; ``ahead`` marks the copies.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("place"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranges = 3 * partitions
    cuts = docs.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)])).first()[0] or []
    cuts = sorted(set(cuts))
    # Which range: first among every stride-th cut, then among the cuts between two of those.
    stride = max(1, int(len(cuts) ** 0.5))
    cut, coarse = (F.array(*map(F.lit, x)).cast("array<long>") for x in (cuts, cuts[::stride]))
    passed = F.size(F.filter(coarse, lambda c: c <= F.col("place")))
    begin = (F.greatest(passed, F.lit(1)) - 1) * stride
    part = (begin + F.size(F.filter(F.slice(cut, begin + 1, F.lit(stride)), lambda c: c <= F.col("place")))).cast("int")
    firsts = sorted((row["first"], row["part"]) for row in docs.groupBy(part.alias("part")).agg(F.min("place").alias("first")).collect())
    before = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)}
    parts = F.array(F.struct(part.alias("part"), F.lit(False).alias("ahead")))
    if before:
        copied = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("place")]
        parts = F.when(F.col("place").isin(list(before)), F.concat(parts, F.array(F.struct(copied.alias("part"), F.lit(True).alias("ahead"))))).otherwise(parts)
    rows = docs.select(F.explode(parts).alias("to"), "place", "doc_id", "text").select("to.part", "to.ahead", "place", "doc_id", "text")
    return rows.repartition(partitions, "part").sortWithinPartitions("part", "ahead", "place", "text").drop("place")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Each text against itself with the latter half taken from the next text, and against the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Of the last floor(n_chars / 2) characters, as
    many are replaced as go out, or by all of the next text if it is shorter.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, which needs the text after it
        for batch in slices(batches):
            rows = list(zip(*(batch.column(k).to_pylist() for k in range(4))))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            pairs = [(a[2], a[3], b[3]) for a, b in zip(rows, rows[1:]) if not a[1]]
            if not pairs:
                continue
            ids, texts, following = map(list, zip(*pairs))
            edited = [t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(texts, following)]
            n = len(texts)
            own, new, after = map(paragraph_digests, (texts, edited, following))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(as_text(sketch(n, *own))), pa.array(as_text(sketch(n, *new))),
                pa.array(likeness(n, own, new)), pa.array(likeness(n, own, after))], names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [field.split()[0] for field in schema.split(", ")]
    return with_next(docs).mapInArrow(compare, schema)
