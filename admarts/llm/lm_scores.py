"""Scores whole texts with a language model and with plain word frequencies.

One pass over the training documents counts all their words and subword ids,
and lays all ids out in windows. Each round of training takes its own share of
the windows, so every id is learned from once. Tasks train copies of a small
attention model on their parts of the share. After each round the copies are
joined by a mean of each row of weights, weighted by how often a task trained
it, and the next round starts from there. A last pass scores every text.

Word counts are kept by 64-bit hash. The ``COMMON_WORDS`` most frequent ones are
sent to the scoring tasks; rarer words are looked up by a join, so the
vocabulary may have any size and every word counts.

NULL and empty texts are an end token alone. Without training documents the
counts are zero and the frequencies even.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from admarts.llm import attention
from admarts.llm.batches import HELD_WORDS, Words, merged, slices, sum_by_row, text_hash
from admarts.llm.components import stored
from admarts.llm.tokens import encoder, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
END_ID = 50256
WINDOWS_PER_STEP = 32
ROUNDS = 3
COMMON_WORDS = 1 << 19
END_WORD = int(text_hash(pa.array([""]))[0].astype(np.int64))  # no word is empty


def lowered(texts: pa.Array) -> pa.Array:
    """A to Z in lower case."""
    table = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    _, ends, data = texts.buffers()
    return pa.Array.from_buffers(texts.type, len(texts), [None, ends, pa.py_buffer((data.to_pybytes() if data else b"").translate(table))], offset=texts.offset)


def learn(training: DataFrame, folder: str | None = None) -> DataFrame:
    """Rows of kind "word" (hash, count), "id" (subword id, count) and "window" (number, ids in it, ids)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file(TOKENIZER, folder))
        ids_seen, words, counts, texts, laid_out = np.zeros(encode.size, np.int64), [], [], 0, 0

        def rows(kind: str, keys: np.ndarray, n: np.ndarray, values: pa.Array | None = None) -> pa.RecordBatch:
            values = pa.nulls(len(keys), pa.list_(pa.int32())) if values is None else values
            return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys)), pa.array(keys, pa.int64()), pa.array(n, pa.int64()), values], ["kind", "key", "n", "ids"])

        for batch in slices(batches):
            found = Words(batch.column(0), lower=True)
            n = np.bincount(found.codes, minlength=len(found.distinct))
            words.append(text_hash(found.distinct).astype(np.int64)[n > 0])
            counts.append(n[n > 0])
            texts += len(batch)
            words, counts = ([x] for x in merged(words, counts))
            if len(words[0]) > HELD_WORDS:
                yield rows("word", words[0], counts[0])
                words, counts = [], []
            ids, offsets = encode(lowered(batch.column(0)), END_ID)
            ids_seen += np.bincount(ids, minlength=encode.size)
            windows = attention.Windows(ids, offsets, END_ID).rows(1)
            values = pa.FixedSizeListArray.from_arrays(pa.array(windows.ravel().astype(np.int32)), windows.shape[1]).cast(pa.list_(pa.int32()))
            yield rows("window", laid_out + np.arange(len(windows)), np.full(len(windows), windows.shape[1]), values)
            laid_out += len(windows)
        if texts:
            yield rows("word", *merged([*words, np.array([END_WORD])], [*counts, np.array([texts])]))
            yield rows("id", np.flatnonzero(ids_seen), ids_seen[ids_seen > 0])

    return stored(training.select(F.col("text").cast("string")).mapInArrow(gather, "kind string, key long, n long, ids array<int>"), "learned")


def share_of(windows: DataFrame, turn: int) -> DataFrame:
    """The ids of the windows of one round, in as many parts as tasks can run at once, read where they lie."""
    return windows.where(F.col("key") % ROUNDS == turn).select("ids").coalesce(windows.sparkSession.sparkContext.defaultParallelism)


def train(windows: DataFrame, base: np.ndarray) -> np.ndarray:
    """Weights of the model after ``ROUNDS`` rounds, each over its share of ``windows`` (key, ids)."""
    context = windows.sparkSession.sparkContext
    weights = attention.fresh_weights()
    for turn in range(ROUNDS):
        sent = context.broadcast((weights, base))

        def learn_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, base = sent.value
            trainer, order = attention.Trainer(weights), np.random.default_rng(7)
            for batch in batches:
                rows = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
                rows = rows[order.permutation(len(rows))]  # a step mixes documents
                for i in range(0, len(rows), WINDOWS_PER_STEP):
                    trainer.step(base, rows[i : i + WINDOWS_PER_STEP])
            moved = np.flatnonzero(trainer.seen)
            columns = [moved, trainer.seen[moved], *trainer.weights[moved].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["row", "n", *dims])

        dims = [f"d{k}" for k in range(attention.DIM)]
        copies = share_of(windows, turn).mapInArrow(learn_share, ", ".join(["row long, n long", *(f"{d} float" for d in dims)]))
        means = copies.groupBy("row").agg(*((F.sum(F.col(d) * F.col("n")) / F.sum("n")).alias(d) for d in dims)).toArrow().to_pandas()
        weights = weights.copy()  # a row that no task trained stays
        weights[means["row"].to_numpy(np.int64)] = means[dims].to_numpy(np.float32)
        sent.unpersist()
    return weights


def score_texts(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row.

    Learns from the rows that aren't held out. Tokens are words and one end.
    base_score is the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) for word
    counts c, their sum N and their number V; score is the model's log10
    probability of the text and its end.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    learned = learn(docs.where("NOT held_out"), folder)
    words = stored(learned.where("kind = 'word'").groupBy("key").agg(F.sum("n").alias("c")), "words")
    total, distinct = (int(x or 0) for x in words.agg(F.sum("c"), F.count("*")).first())
    common = words.orderBy(F.desc("c"), "key").limit(COMMON_WORDS).toArrow().to_pandas().sort_values("key")
    ids = learned.where("kind = 'id'").groupBy("key").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    ids_seen = np.bincount(ids["key"].to_numpy(np.int64), ids["n"].to_numpy(np.float64), minlength=END_ID + 1)
    base = attention.log_frequencies(ids_seen)
    weights = train(learned.where("kind = 'window'").select("key", "ids"), base)
    sent = docs.sparkSession.sparkContext.broadcast(
        (common["key"].to_numpy(np.int64), np.log10(common["c"].to_numpy(np.float64) + 0.5), weights, base))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file(TOKENIZER, folder))
        known, logs, weights, base = sent.value
        at_end = np.searchsorted(known, END_WORD)
        end_log = logs[at_end] if len(known) and known[min(at_end, len(known) - 1)] == END_WORD else np.log10(0.5)
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            found = Words(batch.column(1), lower=True)
            hashes = text_hash(found.distinct).astype(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            log = np.where(hit, logs[at], 0.0) if len(known) else np.zeros(len(hashes))
            common_words = hit[found.codes]
            n_rare = sum_by_row(~common_words, found.offsets)
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)).astype(np.int32)), pa.array(hashes[found.codes][~common_words]))
            ids, offsets = encode(lowered(batch.column(1)), END_ID)
            scores = sum_by_row(attention.log10_scores(weights, base, ids, offsets, END_ID), offsets)
            columns = [row + np.arange(len(batch)), np.diff(found.offsets) + 1, sum_by_row(common_words, found.offsets) + (total > 0),
                       sum_by_row(log[found.codes], found.offsets) + end_log, scores]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *map(pa.array, columns), rare], names)
            row += len(batch)

    schema = "doc_id long, held_out boolean, row long, n_tokens long, known long, logs double, score double, rare array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    scored = stored(docs.select("doc_id", "text", "held_out").mapInArrow(score, schema), "scored")
    lone = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    found = lone.join(words, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"))
    each = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score")
