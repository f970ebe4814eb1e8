"""A quality classifier learned from trusted documents and unlabelled text.

Only good examples are needed by name. All other text is a mixture of good and
bad in a known proportion, the class prior. What good documents would cost if
they were called bad is taken off what the mixture costs, which leaves the cost
of the bad ones alone; that rest can't truly be negative, so it counts as 0
where it is (the non-negative risk). A logistic model is fitted to this risk by
full passes over all documents given for training.

A text is described by how it is written, not by its words: the shapes of its
words (runs of capitals, small letters and digits, with the marks between
them), repeats, variety and length. These few numbers are stored once for each
document, and every pass reads them instead of the texts.

NULL and empty texts are described by their length alone and scored like
others. Repeated rows count and are scored each. Without trusted documents or
without any for training every score is the class prior. An empty table gives
an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructType

from admarts.llm.batches import Words, offsets_of, slices, sum_by_row, text_hash
from admarts.llm.components import stored

SHAPES = 1 << 12
SHARES, LENGTHS = 11, 16
# Features: hashed word shapes, then a document's variety and length in one, then words equal to the one before.
REPEAT = SHAPES + SHARES * LENGTHS
FEATURES = REPEAT + 1
STEPS = 30


def shapes(words: pa.Array) -> pa.Array:
    """"Hello," becomes "Aa,", "ISBN-10" "A-0"."""
    for runs, mark in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, runs, mark)
    return words


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and their weights, text by text, and the offsets of the texts."""
    words = Words(texts)
    n = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(n)), n)
    coded = shapes(words.distinct).dictionary_encode()
    hashed = (text_hash(coded.dictionary) % np.uint64(SHAPES)).astype(np.int64)[coded.indices.to_numpy()]
    again = 1 + np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1]))
    found = np.concatenate([rows * FEATURES + hashed[words.codes], rows[again] * FEATURES + REPEAT])
    keys, counts = np.unique(found, return_counts=True)
    varied = np.bincount(np.unique(rows * max(1, len(words.distinct)) + words.codes) // max(1, len(words.distinct)), minlength=len(n))
    share = (SHARES - 1) * varied // np.maximum(1, n)
    length = np.minimum(LENGTHS - 1, np.log2(n + 1)).astype(np.int64)
    weights = np.concatenate([np.sqrt(counts / n[keys // FEATURES]), np.full(len(n), 0.5)])
    keys = np.concatenate([keys, np.arange(len(n)) * FEATURES + SHAPES + share * LENGTHS + length])
    order = np.argsort(keys)
    return keys[order] % FEATURES, weights[order], offsets_of(np.bincount(keys // FEATURES, minlength=len(n)))


def described(docs: DataFrame, *keep: Column) -> DataFrame:
    """doc_id, the columns of ``keep``, features and weights of every row, stored in the shared folder."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, weights, offsets = describe(batch.column(1))
            ends = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((features, pa.int32()), (weights, pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *lists], names)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    schema = StructType([f for i, f in enumerate(columns.schema) if i != 1]).add("features", ArrayType(IntegerType())).add("weights", ArrayType(FloatType()))
    names = schema.names
    return stored(columns.mapInArrow(rows, schema), "quality_features")


def logits(features: pa.ListArray, weights: pa.ListArray, model: np.ndarray) -> np.ndarray:
    values = model[features.flatten().to_numpy()] * weights.flatten().to_numpy()
    return sum_by_row(values, offsets_of(pc.list_value_length(features).to_numpy())) + model[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def slopes(rows: DataFrame, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all and over the trusted documents: how the cost of calling them bad, and that of not
    calling them good, changes with each feature, then with the constant; and last that cost and their number."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, FEATURES + 3))
        for batch in batches:
            features, weights = batch.column(0), batch.column(1)
            trusted = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
            x = logits(features, weights, sent.value)
            bad = sigmoid(x)
            at = np.repeat(np.arange(len(x)), pc.list_value_length(features).to_numpy())
            for k, (slope, cost, count) in enumerate(((bad, np.logaddexp(0, x), np.ones(len(x))), (trusted * bad, trusted * np.logaddexp(0, x), trusted),
                                                      (trusted * (bad - 1), 0 * x, trusted))):
                total[k, :FEATURES] += np.bincount(features.flatten().to_numpy(), slope[at] * weights.flatten().to_numpy(), minlength=FEATURES)
                total[k, FEATURES:] += slope.sum(), cost.sum(), count.sum()
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(part[used]) for part in total)], ["at", "all", "trusted", "good"])

    sums = rows.select("features", "weights", "trusted").mapInArrow(add, "at long, all double, trusted double, good double")
    found = sums.groupBy("at").agg(F.sum("all"), F.sum("trusted"), F.sum("good")).toArrow()
    total = np.zeros((3, FEATURES + 3))
    total[:, found.column(0).to_numpy()] = [found.column(k).to_numpy() for k in (1, 2, 3)]
    return total


def train(rows: DataFrame, prior: float, steps: int = STEPS, rate: float = 1.0) -> np.ndarray:
    """Weights of the features, then the constant.

    ``rows`` are described documents with a boolean column ``trusted``, and
    ``prior`` is the share of good documents among all of them.
    """
    model = np.append(np.zeros(FEATURES), math.log(prior / (1 - prior)))
    mean, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps + 1):
        everything, trusted, good = slopes(rows, model)
        if not everything[-1] or not trusted[-1]:
            break
        # per document; the good ones' share of the mixture is taken off it
        rest = everything / everything[-1] - prior * trusted / trusted[-1]
        slope = (prior * good / good[-1] + (rest if rest[-2] > 0 else 0))[: FEATURES + 1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        model = model - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
    return model


def class_prior(labels: DataFrame) -> float:
    """The share of good documents among the labelled ones, kept off 0 and 1 as by one more of each."""
    good, count = labels.where("quality IS NOT NULL").agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    return (good + 1) / (count + 2)


def score(rows: DataFrame, model: np.ndarray, min_score: float = 0.3) -> DataFrame:
    """The columns of ``rows`` without the features, score (0 to 1, higher is better) and predicted (1 from ``min_score`` on)."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sigmoid(logits(batch.column(0), batch.column(1), sent.value))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(found), pa.array((found >= min_score).astype(np.int32))], names)

    others = [c for c in rows.columns if c not in ("features", "weights")]
    schema = StructType([rows.schema[c] for c in others]).add("score", "double").add("predicted", "integer")
    names = schema.names
    return rows.select("features", "weights", *others).mapInArrow(judge, schema)


def classify(docs: DataFrame, labels: DataFrame, trusted: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id, held_out, score, predicted of every row.

    The model learns from the rows of ``docs`` and ``labels`` for which ``learn_from``, a condition on
    ``doc_id``, holds. ``trusted`` has the ids of good documents; it is sent to every task, so its size must be bounded.
    """
    known = trusted.select(F.col("doc_id").cast("long").alias("known")).distinct()
    marked = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("known"), "left")
    learned = F.coalesce(learn_from, F.lit(True))
    rows = described(marked, (~learned).alias("held_out"), (learned & F.col("known").isNotNull()).alias("trusted"))
    model = train(rows.where("NOT held_out"), class_prior(labels.where(learned)))
    return score(rows.drop("trusted"), model)
