"""Exact near duplicates: documents whose sets of word n-grams overlap enough.

All sets are sorted by one order: rare n-grams first, and of those the ones with
a rare word. Two similar sets must then share an n-gram near their beginnings, so

1. documents with equal sets become one class;
2. of the few classes that share an early n-gram, each two are compared by
   sketches, which tell most unrelated sets apart and never similar ones. Where
   many share one, they are lined up by size, and neighbours are tied unless
   their sizes differ too much. The connected ones form a block, and no two
   similar sets lie in different blocks;
3. inside a block the sets are stored as a prefix tree. Each set walks the tree
   once: sets below a branch share the overlap counted on the way there, and a
   branch is left when even its longest set could not reach the threshold, or
   when all below it is already linked to the set;
4. linked classes make the components.

A block too large for one task is cut into parts, and each two parts meet in a
task of their own, so no link is lost and no task holds an unbounded group.

The order only steers the cost: passages that many documents quote come late,
so few unrelated documents share an early n-gram. Every n-gram is looked at, and
any order gives the same result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from admarts.llm.batches import HELD_WORDS, Words, merged, mix, slices, text_hash, windows
from admarts.llm.components import components, stored

WORDS = 4
MIN_PERCENT = 85
RANKED = 1 << 20  # most frequent words and n-grams; all others rank as rarest in the order
HELD_NGRAMS = 1 << 22  # n-grams a task looks through for repeated ones at a time
TRIED = 16  # classes with the same early n-gram that are compared two by two
SLICE_BYTES = 4 << 20  # text a task cuts into n-grams at a time; each takes eight bytes in several arrays
SKETCH_BYTES = 16, 1024  # least and most counts in a sketch
MARKS = 1 << 20  # hashes that tell which documents may be in a block
BLOCK_NGRAMS = 2_000_000  # n-grams in a part of a large block


class Ranks:
    """How frequent words and n-grams are: 1 to 31 for the known ones, 0 for all others."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.known = hashes[order]
        self.ranks = np.clip(np.log2(np.maximum(2, counts[order])), 1, 31).astype(np.uint8)
        self.maybe = np.zeros(1 << 24, bool)  # by the last bits of a hash: most n-grams are unknown
        self.maybe[self.known & np.uint64(len(self.maybe) - 1)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.uint64)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        if len(at):
            place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            out[at] = np.where(self.known[place] == hashes[at], self.ranks[place], 0)
        return out


def ngram_sets(texts: pa.Array, width: int, ranks: Ranks) -> list[np.ndarray]:
    """The distinct n-grams of every text as sorted numbers: by rank, by the rank of the rarest word, then by hash."""
    words = Words(texts, lower=True)
    distinct = text_hash(words.distinct)
    hashes, rank = distinct[words.codes], ranks(distinct)[words.codes]
    grams = windows(hashes, width)
    if len(grams):
        rarest = np.lib.stride_tricks.sliding_window_view(rank, width).min(axis=1)
        grams = grams >> np.uint64(10) | rarest << np.uint64(54) | ranks(grams) << np.uint64(59)
    out = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= width:
            out.append(np.unique(grams[a : b - width + 1]))
        else:  # fewer words than an n-gram has: all of them as one, kept apart by their number
            out.append(mix(windows(hashes[a:b], b - a), int(b - a)) >> np.uint64(10) if b > a else hashes[:0])
    return out


def frequent(docs: DataFrame, width: int, limit: int = RANKED) -> Ranks:
    """Ranks of the ``limit`` most frequent words and n-grams of all texts.

    A task passes on the n-grams it meets twice or more in ``HELD_NGRAMS``; what
    is frequent in the corpus is so in most of its parts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, grams = [], [], []

        def rows(hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(n)], ["hash", "n"])

        def repeated() -> pa.RecordBatch:
            found = np.concatenate(grams)
            grams.clear()
            found.sort()
            again = np.zeros(len(found), bool)
            again[1:] = found[1:] == found[:-1]
            again[:-1] |= again[1:]
            return rows(*np.unique(found[again], return_counts=True))

        for batch in slices(batches, limit=SLICE_BYTES):
            words = Words(batch.column(0), lower=True)
            hashes = text_hash(words.distinct)
            keys.append(hashes)
            counts.append(np.bincount(words.codes, minlength=len(hashes)))
            grams.append(windows(hashes[words.codes], width))
            if sum(map(len, keys)) > HELD_WORDS:
                yield rows(*merged(keys, counts))
                keys, counts = [], []
            if sum(map(len, grams)) > HELD_NGRAMS:
                yield repeated()
        if keys:
            yield rows(*merged(keys, counts))
        if grams:
            yield repeated()

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    top = counts.where("n > 1").orderBy(F.desc("n"), "hash").limit(limit).toArrow().to_pandas()
    return Ranks(top["hash"].to_numpy(np.int64).astype(np.uint64), top["n"].to_numpy(np.float64))


def linked_pairs(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Pairs of positions that tie together exactly the sets connected by links.

    The sorted sets are the prefix tree: ``shared[i]`` is the depth at which set
    i leaves the path of set i - 1, and the sets before ``after[i]`` lie below it.
    """
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    rows = np.split(dense.astype(">u4"), np.cumsum(sizes)[:-1])
    order = sorted(range(len(rows)), key=lambda i: rows[i].tobytes())
    rows, sizes = [rows[i].astype(np.int64) for i in order], sizes[order]
    n = len(rows)
    shared = np.zeros(n, np.int64)
    for i in range(1, n):
        m = min(sizes[i - 1], sizes[i])
        differ = np.flatnonzero(rows[i - 1][:m] != rows[i][:m])
        shared[i] = differ[0] if len(differ) else m
    after, longest, open_ = np.full(n, n), sizes.copy(), []
    for i in range(n):
        while open_ and shared[open_[-1]] >= shared[i]:
            closed = open_.pop()
            after[closed] = i
            if open_:
                longest[open_[-1]] = max(longest[open_[-1]], longest[closed])
        open_.append(i)
    while len(open_) > 1:
        closed = open_.pop()
        longest[open_[-1]] = max(longest[open_[-1]], longest[closed])

    group, pairs = np.arange(n), []
    present = np.zeros(int(dense.max()) + 1, np.int64)
    overlap = np.zeros(int(sizes.max()) + 1, np.int64)
    for y in range(n):
        changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        linked = (changes[after - 1] == changes) & (group == group[y])  # all below i is linked to y
        left = np.flatnonzero(~linked).tolist()
        if not left:
            continue
        present[rows[y]] = 1
        k, own, found = 0, sizes[y], []
        while k < len(left):
            i = left[k]
            depth, most = shared[i], longest[i]
            # Even if all that follows matched: overlap * (100 + percent) >= percent * (both sizes).
            if (overlap[depth] + most - depth) * (100 + percent) < percent * (most + own):
                k = bisect_left(left, after[i], k)
                continue
            overlap[depth + 1 : sizes[i] + 1] = overlap[depth] + np.cumsum(present[rows[i][depth:]])
            if overlap[sizes[i]] * (100 + percent) >= percent * (sizes[i] + own) and group[i] != group[y]:
                found.append(i)
            k += 1
        present[rows[y]] = 0
        for i in found:
            if group[i] != group[y]:
                pairs.append((order[y], order[i]))
                group[group == group[i]] = group[y]
    return pairs


def sketch(grams: np.ndarray) -> bytes:
    """How many n-grams end in each pattern of bits, at most 255; about four to eight n-grams a count."""
    least, most = SKETCH_BYTES
    size = min(most, max(least, 1 << (len(grams) // 8).bit_length()))
    counts = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_be_linked(one: pa.Array, two: pa.Array, sizes: np.ndarray, percent: int) -> np.ndarray:
    """False where two sketches differ by more than linked sets of together ``sizes`` n-grams can."""
    lengths = np.stack([pc.binary_length(x).to_numpy() for x in (one, two)], axis=1)
    apart = np.zeros(len(sizes), np.int64)
    for pair in np.unique(lengths, axis=0):
        at = np.flatnonzero((lengths == pair).all(axis=1))
        a, b = (np.frombuffer(b"".join(x.take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1, pair.min()).sum(axis=1, dtype=np.int64)
                for x in (one, two))
        apart[at] = np.abs(a - b).sum(axis=1)
    return apart * (100 + percent) <= sizes * (100 - percent)


def likely_neighbours(classes: DataFrame, percent: int, sketches: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) that connect all ``classes`` (rep, n_shingles, early) which might be linked.

    The early n-grams are sorted over all tasks, with the sizes of their sets, so
    one that very many sets share is spread over several tasks. Each task also
    returns its first and last row, to tie what lies on either side of a border.
    ``sketches`` (rep, n_shingles, sketch) sort out pairs that only share a
    passage; without them the pairs connect more classes than need be.
    """
    line = ["key", "n_shingles", "rep"]

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = None, None
        many = True  # classes share the n-gram of the held rows; the task's first one may have more in the task before

        def pairs(rows: np.ndarray, at: np.ndarray, step: int, sure: bool) -> pa.RecordBatch:
            at = at[100 * rows[1, at] >= percent * rows[1, at + step]]
            none = pa.nulls(len(at), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, pa.array(rows[2, at]), pa.array(rows[2, at + step]), pa.array([sure] * len(at), pa.bool_())],
                                              [*line, "next", "sure"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            first = rows[:, :1] if first is None else first
            rows = rows if held is None else np.hstack([held, rows])
            starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
            counts = np.diff(np.append(starts, rows.shape[1]))
            crowded = counts > TRIED
            crowded[0] |= many
            many = crowded[-1]
            held = rows[:, -1:] if many else rows[:, starts[-1] :]
            left = np.repeat(starts + counts, counts) - np.arange(rows.shape[1])  # rows from here on with the same n-gram
            lined_up = np.repeat(crowded, counts)
            yield pairs(rows, np.flatnonzero(lined_up & (left > 1)), 1, True)
            few = ~lined_up & (np.arange(rows.shape[1]) < starts[-1])
            for step in range(1, TRIED):
                yield pairs(rows, np.flatnonzero(few & (left > step)), step, False)
        if first is not None:
            yield pairs(held, np.arange(held.shape[1] - 1), 1, True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.hstack([first, held[:, -1:]])), pa.nulls(2, pa.int64()), pa.nulls(2, pa.bool_())],
                                             [*line, "next", "sure"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = may_be_linked(batch.column(2), batch.column(3), batch.column(4).to_numpy(), percent)
            yield batch.select([0, 1]).filter(pa.array(close))

    keys = classes.select(F.explode("early").alias("key"), "n_shingles", "rep")
    tied = stored(keys.repartitionByRange(*line).sortWithinPartitions(*line).mapInArrow(
        tie, "key long, n_shingles long, rep long, next long, sure boolean"), "neighbours")
    border = Window.orderBy(*line)  # two rows for each task
    ends = tied.where("next IS NULL").select(
        "rep", *(F.lead(c).over(border).alias(f"next_{c}") for c in line), "key", "n_shingles").where(
        f"key = next_key AND 100 * n_shingles >= {percent} * next_n_shingles")
    sure = tied.where("sure").select(F.col("rep").alias("a"), F.col("next").alias("b")).union(ends.select("rep", "next_rep"))
    tried = tied.where("NOT sure AND rep != next").select(F.least("rep", "next").alias("a"), F.greatest("rep", "next").alias("b")).distinct()
    if sketches is None:
        return sure.union(tried)
    one, two = (sketches.select(F.col("rep").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return sure.union(tried.join(one, "a").join(two, "b").select("a", "b", "sketch_a", "sketch_b", F.expr("n_a + n_b AS sizes")).mapInArrow(
        compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    component_id is the smallest doc_id reachable over links, the row's own
    included. Texts without words have no n-grams and no links; texts shorter
    than an n-gram have one. Rows without a doc_id keep a NULL component unless
    they equal a row that has one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sent = docs.sparkSession.sparkContext.broadcast(frequent(docs, width))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            sets = ngram_sets(batch.column(1), width, sent.value)
            order = [mix(s, np.arange(len(s), dtype=np.uint64)) for s in sets]
            digests = [[int(np.bitwise_xor.reduce(x)) for x in (o, mix(o, 7))] for o in order]
            early = [s[: len(s) + (-len(s) * percent) // 100 + 1].astype(np.int64) if len(s) else [] for s in sets]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([f"{a:016x}{b:016x}" for a, b in digests]),
                       pa.array(early, pa.list_(pa.int64())), pa.array([sketch(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "early", "sketch"])

    outlines = stored(docs.mapInArrow(outline, "doc_id long, n_shingles long, digest string, early array<long>, sketch binary"), "outlines")
    filled = outlines.where("n_shingles > 0")
    classes = stored(filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("rep"), F.min_by("sketch", "doc_id").alias("sketch")), "classes")

    # The early n-grams are the bulk of the outlines: they are read from there once, not stored again with the classes.
    early = filled.select(F.col("doc_id").alias("rep"), "n_shingles", "early").join(classes.select("rep"), "rep", "left_semi")
    blocks = stored(components(likely_neighbours(early, percent, classes.where("rep IS NOT NULL"))), "blocks")

    sized = blocks.join(classes, blocks["node"] == classes["rep"])
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))))
    # Most documents are in no block. A table of at most MARKS hashes of those that are keeps their texts from the shuffle.
    mark = lambda column: F.pmod(F.xxhash64(column), F.lit(MARKS)).alias("mark")
    marks = blocks.select(mark("node")).distinct()
    likely = docs.withColumn("mark", mark("doc_id")).join(F.broadcast(marks), "mark", "left_semi").drop("mark")
    members = likely.join(blocks, likely["doc_id"] == blocks["node"]).join(parts, "component").withColumn("part", part)

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            sets = [s.astype(np.int64) for s in ngram_sets(batch.column(4), width, sent.value)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.list_(pa.int64()))], ["component", "parts", "part", "doc_id", "grams"])

    def link(group: pa.Table) -> pa.Table:
        sets = group["grams"].combine_chunks()
        ends = sets.offsets.to_numpy()
        values = sets.values.to_numpy().astype(np.uint64)
        ids = group["doc_id"].to_numpy()
        pairs = np.array(linked_pairs([values[a:b] for a, b in zip(ends[:-1], ends[1:])], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    sets = members.select("component", "parts", "part", "doc_id", "text").mapInArrow(
        read_sets, "component long, parts int, part int, doc_id long, grams array<long>").withColumn("other", other)
    links = sets.groupBy("component", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")).applyInArrow(
        link, "a long, b long")
    found = components(links)

    named = classes.join(found, classes["rep"] == found["node"], "left").select(
        "digest", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    alone = outlines.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(named, ["digest", "n_shingles"]).select("doc_id", "n_shingles", "component_id").union(alone)
