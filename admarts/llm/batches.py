"""Helpers for Arrow batches of texts inside tasks.

Natural text repeats its words, so the operators work on the distinct words of
a batch and spread the results over the occurrences. ``WordMemo`` also carries
results from batch to batch within one Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text per slice; a single longer document is a slice of its own.
SLICE_BYTES = 8 << 20
# Distinct words a task counts before it passes the counts on.
HELD_WORDS = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of at most ``limit`` bytes of text, NULL texts made empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, pa.field(text, pa.large_string()), column)
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
    pa.default_memory_pool().release_unused()  # the worker process outlives the task


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)


def offsets_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for every i."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, axis=0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class WordMemo:
    """Values of distinct words, computed once per worker while they stay in the memo.

    ``compute`` takes an array of words and returns how many values each word has
    and all values in order. Past ``words`` entries or 32 MB of text the memo
    starts afresh; that costs time, never results.
    """

    def __init__(self, compute: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], words: int = 600_000):
        self.compute, self.limit = compute, words
        self.known = None

    def __call__(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct word, where its values begin in the third result, and how many there are."""
        if self.known is None or len(self.known) > self.limit or self.known.nbytes > 32 << 20:
            self.known = distinct.slice(0, 0)
            self.starts, self.counts, self.values = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        found = pc.fill_null(pc.index_in(distinct, value_set=self.known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = np.flatnonzero(found < 0)
        if len(missing) or self.values is None:
            new = distinct.take(pa.array(missing))
            counts, values = self.compute(new)
            used = 0 if self.values is None else len(self.values)
            found[missing] = len(self.known) + np.arange(len(missing))
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, used + offsets_of(counts)[:-1]])
            self.counts = np.concatenate([self.counts, counts])
            self.values = values if self.values is None else np.concatenate([self.values, values])
        return self.starts[found], self.counts[found], self.values


_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_SPACES_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in _SPACES)


class Words:
    """The words of a slice of texts: runs of characters other than blank, tab, line breaks and feeds.

    ``distinct[codes[offsets[i]:offsets[i + 1]]]`` are the words of text i.
    ``lower`` puts A to Z in lower case and leaves other letters.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        _, ends, data = texts.buffers()
        data = (data.to_pybytes() if data else b"").translate(_SPACES_LOWER if lower else _SPACES)
        texts = pa.Array.from_buffers(texts.type, len(texts), [None, ends, pa.py_buffer(data)], offset=texts.offset)
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
        full = codes != empty
        self.offsets = offsets_of(sum_by_row(full, offsets_of(pc.list_value_length(split).to_numpy())))
        self.codes, self.distinct = codes[full], coded.dictionary


def text_hash(texts: pa.Array) -> np.ndarray:
    """64-bit hashes that depend on the texts alone."""
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two hashes in order."""
    spread_b = np.uint64(b * 0x9E3779B97F4A7C15 & (1 << 64) - 1) if isinstance(b, int) else b * np.uint64(0x9E3779B97F4A7C15)
    x = (a ^ spread_b) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` neighbours, for the positions where a window can begin."""
    n = len(hashes) - width + 1
    out = hashes[: max(0, n)]
    for k in range(1, width):
        out = mix(out, hashes[k : k + n] if n > 0 else hashes[:0])
    return out


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several lists, sorted, and the sums of their counts."""
    distinct, code = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(code, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
