"""Quality rules on whole texts, and a likelihood ratio against trusted documents.

Every word and pair of neighbouring words is hashed to a bucket. The buckets
are counted in one pass over all documents: once for documents marked as
trusted, once for the raw corpus. A document's score is
the mean over its words and pairs of the log-likelihood ratio of the two, so it
doesn't depend on length. Documents under a fixed score are rejected, as are
those that fail the plain rules.

NULL and empty texts have no words and fail the rules. Without trusted
documents every score is 0 and the plain rules alone decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from admarts.llm.batches import Words, mix, offsets_of, slices, sum_by_row, text_hash, windows

BUCKETS = 1 << 16
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Rejected are texts whose words and pairs are, in the geometric mean, under nine tenths as likely
# among trusted documents as in the whole corpus.
MIN_SCORE = math.log(0.9)
TRUSTED_DOCUMENTS = 20_000
# Every bucket counts as seen this often more, at the trusted documents' usual share. So a rare bucket tells
# little, a frequent one as much in a small table as in a large one.
PRIOR = 100
SYMBOLS = "[#*$%&|<>]"


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, then pairs, row by row, and the offsets of the rows."""
    hashes = text_hash(words.distinct)[words.codes]
    n = np.diff(words.offsets)
    pairs = np.ones(len(hashes), bool)
    pairs[words.offsets[1:][n > 0] - 1] = False  # a text's last word begins no pair
    both = np.concatenate([hashes[:, None], np.append(mix(hashes[:-1], hashes[1:]), hashes[:0] if len(hashes) == 0 else hashes[:1])[:, None]], axis=1)
    used = np.stack([np.ones(len(hashes), bool), pairs], axis=1)
    return (both[used] >> np.uint64(48)).astype(np.int64) % BUCKETS, offsets_of(np.maximum(0, 2 * n - 1))


def repeated_words(words: Words, width: int = 8) -> np.ndarray:
    """For each text, the words inside windows of ``width`` words that occur at least twice in it."""
    rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    covered = np.zeros(len(rows) + 1, np.int64)
    found = windows(text_hash(words.distinct)[words.codes], width)
    inside = np.flatnonzero(rows[: len(found)] == rows[width - 1 :]) if len(found) else np.zeros(0, np.int64)
    keys = mix(found[inside], rows[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = inside[order[np.append(same, False) | np.append(False, same)]] if len(order) else inside
    np.add.at(covered, again, 1)
    np.add.at(covered, again + width, -1)
    return sum_by_row(np.cumsum(covered)[:-1] > 0, words.offsets)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
    wordy = pc.match_substring_regex(coded.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy().astype(np.int64)
    kept = wordy[codes]
    keys = rows[kept] * max(1, len(coded.dictionary)) + codes[kept]
    distinct = np.unique(keys) // max(1, len(coded.dictionary))
    return np.bincount(rows[kept], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of up to ``limit`` documents labelled as good, the same ones for the same labels."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each bucket, from counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            buckets, offsets = ngram_buckets(Words(batch.column(0)))
            good = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(offsets))
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[good], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used]) for x in totals)], ["bucket", "raw", "good"])

    marked = docs.join(F.broadcast(trusted.withColumn("good", F.lit(True))), docs["doc_id"] == trusted["doc_id"], "left")
    texts = marked.select(docs["text"].cast("string").alias("text"), F.coalesce("good", F.lit(False)).alias("good"))
    found = texts.mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good")).toArrow().to_pandas().to_numpy(np.int64)
    raw, good = np.zeros((2, BUCKETS))
    raw[found[:, 0]], good[found[:, 0]] = found[:, 1], found[:, 2]
    share = good.sum() / max(1, raw.sum())
    if not share:
        return np.zeros(BUCKETS, np.float32)
    return np.log((good + PRIOR * share) / (raw + PRIOR) / share).astype(np.float32)


def assess(docs: DataFrame, weights: np.ndarray, *keep: Column, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, the columns of ``keep``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score of every row."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1)
            words = Words(texts)
            n = np.diff(words.offsets)
            length, symbols = (f.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes] for f in (
                pc.utf8_length(words.distinct), pc.count_substring_regex(words.distinct, SYMBOLS)))
            repeated = repeated_words(words)
            buckets, offsets = ngram_buckets(words)
            score = sum_by_row(sent.value[buckets], offsets) / np.maximum(1, np.diff(offsets))
            failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
            columns = [n, sum_by_row(length, words.offsets), sum_by_row(symbols, words.offsets), duplicate_lines(texts), repeated,
                       failed, ~failed & (score >= min_score), score]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *map(pa.array, columns)], names)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    schema = StructType([f for f in columns.schema if f.name != "text"])
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean").add("score", "double")
    names = schema.names
    return columns.mapInArrow(judge, schema)
