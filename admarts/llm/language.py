"""Language of whole texts by known words, then by ever shorter character n-grams.

A model holds the log frequency of known words in each language. A word the
model doesn't know is scored by its character 4-grams; if none of those is
known, by its 3-grams, and so on down to single letters. A text's language is
the one under which its words are likeliest.

Repeated rows each get their own result, and count as often as they occur in
training. An empty table gives an empty result, or a model that knows nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from admarts.llm.batches import Words, WordMemo, mix, offsets_of, slices, spread, sum_by_row, text_hash

TRAINING_DOCUMENTS = 20_000
WORD = 0
LEVELS = (WORD, 4, 3, 2, 1)  # words, then n-grams by their length
# Words, and n-grams of each length, are known by hashes of this many values.
SLOTS = 1 << 22
UNDETERMINED = "und"


def letters_only(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


def gram_hashes(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all words, each word between two blanks, and the word each belongs to."""
    text = " " + " ".join(words.to_pylist()) + " "
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2 - (n - 1)
    if n == 1:
        lengths -= 2
    begins = offsets_of(lengths + (n - 1 if n > 1 else 2) - 1)[:-1] + (n == 1)
    lengths = np.maximum(0, lengths)
    at = spread(begins, lengths)
    hashes = np.full(len(at), n, np.uint64)
    for k in range(n):
        hashes = mix(hashes, points[at + k])
    return hashes, np.repeat(np.arange(len(words)), lengths)


def parts(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all n-grams of the words, or with WORD those of the words themselves, and the word each belongs to."""
    hashes, owner = (text_hash(words), np.arange(len(words))) if n == WORD else gram_hashes(words, n)
    return (hashes % np.uint64(SLOTS)).astype(np.int64), owner


@dataclass
class LanguageModel:
    """Log frequencies by language of words and then of n-grams, longest first: for each level its slots in use and their scores."""

    languages: list[str]
    prior: np.ndarray
    levels: list[tuple[int, np.ndarray, np.ndarray]]

    def score(self, words: pa.Array) -> np.ndarray:
        """A row for each word: its log frequency in each language, then whether it has a letter."""
        plain = letters_only(words)
        out = np.zeros((len(words), len(self.languages) + 1))
        out[:, -1] = pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0
        left = np.flatnonzero(out[:, -1])
        for n, slots, scores in self.levels:
            if not len(left) or not len(slots):
                continue
            found, owner = parts(plain.take(pa.array(left)), n)
            at = np.minimum(np.searchsorted(slots, found), len(slots) - 1)
            hit = slots[at] == found
            many = np.bincount(owner[hit], minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(owner[hit], scores[at[hit], k], minlength=len(left))
                out[left, k] = total / np.maximum(1, many)
            left = left[many == 0]
        return out


def log_share(counts: np.ndarray) -> np.ndarray:
    """Log frequencies in each column; what never occurred there counts as a tenth."""
    counts = counts + 0.1
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns from about ``documents`` of the rows with a text and a lang, chosen by a hash of doc_id.

    That limit bounds the rows learned from, not those scored. Every word of
    the chosen rows counts; ``SLOTS`` bounds the size of the model.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    share = min(1.0, documents / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column(0))
            langs = batch.column(1).dictionary_encode()
            kinds, rows = len(langs.dictionary), np.diff(words.offsets)
            times = np.bincount(np.repeat(langs.indices.to_numpy(), rows) + words.codes.astype(np.int64) * kinds, minlength=len(words.distinct) * kinds).reshape(-1, kinds)
            plain = letters_only(words.distinct)
            lettered = np.flatnonzero(pc.binary_length(plain).to_numpy(zero_copy_only=False))
            plain, times = plain.take(pa.array(lettered)), times[lettered]
            for n in LEVELS:
                found, owner = parts(plain, n)
                slots, code = np.unique(found, return_inverse=True)
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    total = np.bincount(code, times[owner, k], minlength=len(slots)).astype(np.int64)
                    used = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), n, np.int32)), pa.array(slots[used].astype(np.int32)),
                                                      pa.array([lang] * len(used), pa.string()), pa.array(total[used])], ["level", "slot", "lang", "n"])

    prior = {row["lang"]: row["n"] for row in chosen.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(prior)
    counts = chosen.select("text", "lang").mapInArrow(count, "level int, slot int, lang string, n long")
    counts = counts.groupBy("level", "slot", "lang").agg(F.sum("n").alias("n")).toArrow()
    level, slot, times = (counts[c].to_numpy() for c in ("level", "slot", "n"))
    lang = pc.index_in(counts["lang"], value_set=pa.array(languages, pa.string())).to_numpy()
    levels = []
    for n in LEVELS:
        own = level == n
        slots, code = np.unique(slot[own], return_inverse=True)
        table = np.bincount(code * len(languages) + lang[own], times[own], minlength=len(slots) * len(languages)).reshape(len(slots), len(languages))
        levels.append((n, slots, log_share(table)))
    total = np.array([prior[x] for x in languages], np.float64)
    return LanguageModel(languages, np.log(total / total.sum()) if languages else total, levels)


def identify(docs: DataFrame, model: LanguageModel, *keep: Column) -> DataFrame:
    """doc_id, the columns of ``keep``, lang_pred and score, the share of belief in it, for every row.

    Texts that are NULL or have no letter, and all texts if the model knows no
    language, get "und" and 0. Ties go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        width = len(model.languages) + 1
        memo = WordMemo(lambda new: (np.ones(len(new), np.int64), model.score(new)))
        for batch in slices(batches):
            words = Words(batch.column(0))
            rows, _, values = memo(words.distinct)
            totals = np.zeros((len(batch), width))
            for k in range(width):
                totals[:, k] = sum_by_row(values[rows, k][words.codes], words.offsets)
            belief = totals[:, :-1] + model.prior
            best = belief.argmax(axis=1) if width > 1 else np.zeros(len(batch), np.int64)
            share = 1 / np.exp(belief - belief.max(axis=1, keepdims=True)).sum(axis=1) if width > 1 else np.zeros(len(batch))
            lettered = (totals[:, -1] > 0) & (width > 1)
            named = np.array([*model.languages, UNDETERMINED], object)[np.where(lettered, best, -1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(named, pa.string()), pa.array(np.where(lettered, share, 0.0))], names)

    columns = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), *keep)
    schema = StructType(list(columns.schema)[1:]).add("lang_pred", "string").add("score", "double")
    names = schema.names
    return columns.mapInArrow(predict, schema)
