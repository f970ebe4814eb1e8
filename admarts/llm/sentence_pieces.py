"""SentencePiece ids of whole texts, and texts from ids, for byte-pair models.

A sequence of pieces is a text's encoding exactly if each two neighbours are
the encoding of their own joined text. So encoding is a path through the
lattice of pieces found in the text, with weight 0 between fitting neighbours
and minus infinity between others, and the one path of weight 0 is the result.

Such paths can be searched in parallel. A text over ``CHUNK`` characters is cut
into chunks, each handled on its own:

1. a chunk gives a matrix: the best weight from each piece that may reach over
   its beginning to each piece that may reach over its end. No piece spans the
   start of a word, so the matrix is the product of two small ones, up to the
   first start of a word and from the last one;
2. the matrices of a text are multiplied, with maximum for plus and plus for
   times. That product is associative, and tells the piece at each boundary;
3. each chunk is traced back between its two known pieces.

NULL and empty texts have no ids. Repeated rows are encoded as often as they
occur. The model must leave texts as they are (normalizer "identity").
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from admarts.llm.batches import WordMemo, offsets_of, slices, spread, sum_by_row
from admarts.llm.tokens import MARK, tokenizer_file

SPACE = "▁"
CHUNK = 50_000
REACH = 16  # characters of the longest piece; a model with longer ones is refused
NONE = -np.inf


class PieceModel:
    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(self.pieces))]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i] and not model.is_byte(i)}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        if max(map(len, self.ids), default=0) > REACH:
            raise ValueError(f"{path} has pieces of more than {REACH} characters")
        by_start: dict[str, set[int]] = {}
        for p in self.ids:
            if len(p) > 2:
                by_start.setdefault(p[:3], {1, 2}).add(len(p))
        self.lengths = {start: sorted(lengths, reverse=True) for start, lengths in by_start.items()}  # of pieces that begin so
        self.spelled = [p.encode() for p in self.pieces]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.fit: dict[tuple[str, str], bool] = {}
        self.memo = WordMemo(self._encode_units)

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: the best-scored pair is joined first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, NONE), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NONE:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def fits(self, one: str, two: str) -> bool:
        known = self.fit.get((one, two))
        if known is None:
            if len(self.fit) > 1_000_000:
                self.fit.clear()
            known = self.fit[one, two] = self.merged(one + two) == [one, two]
        return known

    def starting(self, text: str, at: int) -> list[str]:
        """The pieces that begin at a position; a character without a piece is one."""
        return [p for n in reversed(self.lengths.get(text[at : at + 3], (2, 1))) if len(p := text[at : at + n]) == n and (n == 1 or p in self.ids)]

    def entries(self, text: str, begin: int) -> list[tuple[int, str]]:
        """(start, piece) of all pieces that begin before a position and reach it."""
        return [(i, p) for i in range(max(0, begin - REACH), begin) for p in self.starting(text, i) if i + len(p) >= begin]

    def walk(self, text: str, begin: int, end: int, entries: list[tuple[int, str]]) -> list[dict[str, tuple[int, str | None]]]:
        """For each position the pieces that end there, with the entries (as bits) that lead to them and the piece before."""
        ending: list[dict[str, tuple[int, str | None]]] = [{} for _ in range(min(len(text), end + REACH) + 1)]
        for bit, (start, piece) in enumerate(entries):
            ending[start + len(piece)][piece] = (1 << bit, None)
        for at in range(begin, end):
            arrived = ending[at]
            if not arrived and (at or entries):
                continue
            for piece in self.starting(text, at):
                bits, last = (0, None) if at or entries else (1, None)
                for before, (found, _) in arrived.items():
                    if self.fits(before, piece):
                        bits, last = bits | found, before
                if bits:
                    ending[at + len(piece)][piece] = (bits, last)
        return ending

    def trace(self, ending: list[dict[str, tuple[int, str | None]]], at: int, piece: str, begin: int) -> list[str]:
        """The pieces of the path that ends with ``piece`` at a position, from the first that begins at ``begin`` or later."""
        path = []
        while piece is not None and at - len(piece) >= begin:
            path.append(piece)
            at, piece = at - len(piece), ending[at][piece][1]
        return path[::-1]

    def word_starts(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """The first and the last start of a word between two positions."""
        first, last = text.find(SPACE, begin, end), text.rfind(SPACE, begin, end)
        while first > 0 and text[first - 1] == SPACE:
            first = text.find(SPACE, first + 1, end)
        while last > 0 and text[last - 1] == SPACE:
            last = text.rfind(SPACE, begin, last)
        return None if first < 0 else (first, last)

    def transfer(self, text: str, begin: int, end: int, entries: list[tuple[int, str]], exits: list[tuple[int, str]]) -> np.ndarray:
        """The best weight from each entry, or from the start of the text, to each exit."""
        rows = range(max(1, len(entries)))
        starts = self.word_starts(text, begin, end)
        if starts:
            first, last = starts
            reached = functools.reduce(int.__or__, (bits for bits, _ in self.walk(text, begin, first, entries)[first].values()), int(first == 0))
            head = np.array([[0.0 if reached >> row & 1 else NONE] for row in rows])
            return best_through(head, self.transfer_within(text[last:], 0, end - last, [], [(i - last, p) for i, p in exits]))
        return self.transfer_within(text, begin, end, entries, exits)

    def transfer_within(self, text: str, begin: int, end: int, entries: list[tuple[int, str]], exits: list[tuple[int, str]]) -> np.ndarray:
        ending = self.walk(text, begin, end, entries)
        bits = [ending[i + len(p)].get(p, (0, None))[0] for i, p in exits]
        return np.array([[0.0 if b >> row & 1 else NONE for b in bits] for row in range(max(1, len(entries)))])

    def between(self, text: str, begin: int, end: int, entry: tuple[int, str] | None, leave: tuple[int, str]) -> list[int]:
        """The ids after ``entry`` up to ``leave``, which is among them."""
        taken = [entry] if entry else []
        starts, ids = self.word_starts(text, begin, end), []
        if starts:
            first, last = starts
            if first > begin:
                ending = self.walk(text, begin, first, taken)
                ids = self.to_ids(self.trace(ending, first, next(iter(ending[first])), begin))
            ids += self.encode(pa.array([text[first:last]], pa.large_string()))[0].tolist()
            text, begin, end, taken, leave = text[last:], 0, end - last, [], (leave[0] - last, leave[1])
        return ids + self.to_ids(self.trace(self.walk(text, begin, end, taken), leave[0] + len(leave[1]), leave[1], begin))

    def to_ids(self, pieces: list[str]) -> list[int]:
        return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]

    def straight(self, text: str) -> list[str] | None:
        """The path of weight 0 if always taking the longest fitting piece leads to the end, as in most words."""
        ids, fit, path, at, before = self.ids, self.fit, [], 0, None
        while at < len(text):
            for n in self.lengths.get(text[at : at + 3], (2, 1)):
                piece = text[at : at + n]
                if n > 1 and piece not in ids:
                    continue
                known = fit.get((before, piece)) if path else True
                if known or known is None and self.fits(before, piece):
                    break
            else:
                return None
            path.append(piece)
            at, before = at + len(piece), piece
        return path

    def encode_unit(self, text: str) -> list[int]:
        """The path of weight 0 through a word, searched depth first with long pieces before short ones."""
        if (found := self.straight(text)) is not None:
            return self.to_ids(found)
        path, at, dead = [], 0, set()  # dead: pieces with their ends from which no path leads on
        options = [self.starting(text, 0)]
        while at < len(text):
            while options[-1]:
                piece = options[-1].pop()
                if (at + len(piece), piece) not in dead and (not path or self.fits(path[-1], piece)):
                    path.append(piece)
                    at += len(piece)
                    options.append(self.starting(text, at))
                    break
            else:
                options.pop()
                dead.add((at, path[-1]))
                at -= len(path.pop())
        return self.to_ids(path)

    def _encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode_unit(u) for u in units.to_pylist()]
        return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one text after the other, and the offsets of the texts. No piece spans the start of a word."""
        units = pc.split_pattern(pc.replace_substring(texts, SPACE, MARK + SPACE), MARK)
        unsafe = pc.match_substring_regex(texts, f"{SPACE}{SPACE}|{MARK}").to_numpy(zero_copy_only=False)
        if unsafe.any():
            rows = units.to_pylist()
            for i in np.flatnonzero(unsafe):
                rows[i] = re.split(f"(?<=[^{SPACE}])(?={SPACE})", texts[i].as_py())
            units = pa.array(rows, units.type)
        coded = units.flatten().dictionary_encode()
        starts, counts, values = self.memo(coded.dictionary)
        codes = coded.indices.to_numpy()
        return values[spread(starts[codes], counts[codes])], offsets_of(sum_by_row(counts[codes], offsets_of(pc.list_value_length(units).to_numpy())))

    def decode(self, ids: list[int]) -> str:
        """The text with its spaces marked; a whole text begins with one mark more than it has."""
        return b"".join([self.spelled[i] for i in ids]).decode()


@functools.lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def best_through(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The matrix product with maximum for plus and plus for times."""
    return (one[:, :, None] + two[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The exit taken at the end of each chunk by the best path through all of them."""
    after = [np.zeros((matrices[-1].shape[1], 1))]
    for matrix in matrices[:0:-1]:
        after.append(best_through(matrix, after[-1]))
    states, row = [], 0
    for matrix, rest in zip(matrices, reversed(after)):
        row = int((matrix[row] + rest[:, 0]).argmax())
        states.append(row)
    return states


def encode_pieces(docs: DataFrame, file: str = "piece_bpe_32k.model", folder: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """doc_id, chunk, n_tokens, ids_crc32, round_trip and ids: a row for each text, and for each chunk of longer ones.

    A chunk's ids are those of the pieces that begin in it. round_trip tells
    that the ids decode to the text, or to the part the chunk's pieces cover.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = F.when(F.col("text") != "", F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))).otherwise("").alias("text")
    is_long = F.length("text") >= chunk  # a marked text has one character more
    schema = "doc_id long, chunk int, n_tokens long, ids_crc32 long, round_trip boolean, ids array<int>"
    names = [field.split()[0] for field in schema.split(", ")]

    def batch_of(ids: list, chunks: list, found: list[np.ndarray], wanted: list[str], model: PieceModel) -> pa.RecordBatch:
        columns = [pa.array(ids, pa.int64()), pa.array(chunks, pa.int32()), pa.array([len(x) for x in found], pa.int64()),
                   pa.array([zlib.crc32(np.asarray(x, "<u4")) for x in found], pa.int64()),
                   pa.array([model.decode(x.tolist()) == w for x, w in zip(found, wanted)]), pa.array(found, pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, names)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(tokenizer_file(file, folder))
        for batch in slices(batches):
            ids, offsets = model.encode(batch.column(1))
            yield batch_of(batch.column(0).to_pylist(), [0] * len(batch), np.split(ids, offsets[1:-1]), batch.column(1).to_pylist(), model)

    short = texts.where(~is_long).select("doc_id", marked).mapInArrow(whole, schema)

    # A chunk's row holds REACH characters more on either side.
    long = texts.where(is_long).select("doc_id", marked).withColumn("text_key", F.sha2("text", 256))
    parts = long.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int")))).select(
        "doc_id", "text_key", "chunk", F.least(F.lit(chunk), F.length("text") - F.col("chunk") * chunk).alias("size"),
        F.substring("text", F.greatest(F.lit(1), F.col("chunk") * chunk + 1 - REACH), F.lit(chunk + 2 * REACH) - F.when(F.col("chunk") == 0, REACH).otherwise(0)).alias("text"))

    def edges(model: PieceModel, number: int, size: int, text: str):
        """Where a chunk begins in its row's text, and the pieces that may reach over its beginning and its end."""
        begin = REACH if number else 0
        exits = model.entries(text, begin + size)
        if begin + size == len(text):  # the end of the whole text: nothing may reach over it
            exits = [(i, p) for i, p in exits if i + len(p) == len(text)]
        return begin, model.entries(text, begin) if number else [], exits

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(tokenizer_file(file, folder))
        for batch in batches:
            for key, number, size, text in zip(*(c.to_pylist() for c in batch.columns)):
                begin, entries, exits = edges(model, number, size, text)
                weights = model.transfer(text, begin, begin + size, entries, exits).ravel()
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([number], pa.int32()), pa.array([len(exits)], pa.int32()), pa.array([weights], pa.list_(pa.float64()))],
                                                 ["text_key", "chunk", "exits", "weights"])

    def join_chunks(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        matrices = [np.array(w).reshape(-1, n) for w, n in zip(group["weights"], group["exits"])]
        states = boundary_states(matrices)
        return pd.DataFrame({"text_key": group["text_key"], "chunk": group["chunk"], "entry": [-1, *states[:-1]], "leave": states})

    distinct = parts.select("text_key", "chunk", "size", "text").dropDuplicates(["text_key", "chunk"])
    states = distinct.select("text_key", "chunk", "size", "text").mapInArrow(
        transfer, "text_key string, chunk int, exits int, weights array<double>").groupBy("text_key").applyInPandas(
        join_chunks, "text_key string, chunk int, entry int, leave int")

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(tokenizer_file(file, folder))
        for batch in batches:
            for doc_id, number, size, text, entry, leave in zip(*(c.to_pylist() for c in batch.columns)):
                begin, entries, exits = edges(model, number, size, text)
                taken, left = entries[entry] if number else None, exits[leave]
                ids = model.between(text, begin, begin + size, taken, left)
                covered = text[taken[0] + len(taken[1]) if taken else 0 : left[0] + len(left[1])]
                yield batch_of([doc_id], [number], [np.array(ids, np.int32)], [covered], model)

    traced = parts.join(states, ["text_key", "chunk"]).select("doc_id", "chunk", "size", "text", "entry", "leave").mapInArrow(trace, schema)
    return short.union(traced)


def decode_pieces(encoded: DataFrame, file: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """doc_id and text, from the doc_id, chunk and ids that :func:`encode_pieces` gives.

    Chunks may come in any order. Each doc_id must stand for one text, and NULL
    texts come back empty. The model writes blanks as "▁", so that character comes back as a blank.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(tokenizer_file(file, folder))
        for batch in batches:
            texts = [model.decode(ids or []) for ids in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "chunk", "part"])

    parts = encoded.select(F.col("doc_id").cast("long"), F.col("chunk").cast("int"), F.col("ids").cast("array<int>")).mapInArrow(spell, "doc_id long, chunk int, part string")
    whole = F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "part")))["part"], "")
    return parts.groupBy("doc_id").agg(whole.alias("text")).withColumn("text", F.replace(F.substring("text", 2, 2**31 - 1), F.lit(SPACE), F.lit(" ")))
