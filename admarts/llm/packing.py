"""Packs documents into training sequences of a fixed number of tokens.

Each document is tokenized, closed by an end id and cut every ``length`` ids.
The pieces are dealt at random into groups of bounded size, and each group is
packed on its own by first-fit decreasing: pieces in falling length go to the
first sequence with room, which a tournament tree of free room finds in
logarithmic time. Only piece lengths are shuffled, unless ids are kept.

NULL and empty texts are documents of the end id alone. Repeated rows are
packed as often as they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from admarts.llm.batches import offsets_of, slices, spread
from admarts.llm.tokens import encoder, tokenizer_file

SEQUENCE_LENGTH = 4096
END_ID = 2
GROUP_PIECES = 4000


def token_pieces(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                 length: int = SEQUENCE_LENGTH, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Each document's ids cut every ``length``: start, length, checksum and, if asked for, the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file(tokenizer, folder))
        for batch in slices(batches):
            ids, offsets = encode(batch.column(1), end_id)
            ids = ids.astype("<u4")
            totals = np.diff(offsets)
            pieces = -(-totals // length)
            owner = np.repeat(np.arange(len(totals)), pieces)
            start = spread(np.zeros(len(totals), np.int64), pieces) * length
            size = np.minimum(length, totals[owner] - start)
            begin = offsets[owner] + start
            columns = [batch.column(0).take(pa.array(owner)), pa.array(start), pa.array(size),
                       pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + size)], pa.int64()),
                       pa.array(totals[owner])]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def first_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset there of each size, taken in the order given; no size is over ``capacity``."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room of the bins below it; room[1] is the root
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def place(pieces: DataFrame, groups: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds sequence_id and offset: each of ``groups`` random groups packed by first-fit decreasing."""

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns("part").sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit(group["length"].to_pylist(), length)
        sequences = (key[0].as_py() << 32) + np.array(bins, np.int64)
        return group.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets, pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("long")
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                   length: int = SEQUENCE_LENGTH, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, [ids,] sequence_id, offset."""
    groups = -(-docs.count() // GROUP_PIECES) or 1
    return place(token_pieces(docs, tokenizer, folder, length, end_id, keep_ids), groups, length)


def describe(packed: DataFrame) -> DataFrame:
    """The rows of ``pack_documents`` with the length and checksum of the ids they hold in place of the ids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.flatten().to_numpy().astype("<u4"), offsets_of(ids.value_lengths().to_numpy())
            held = {"length": pa.array(np.diff(ends)), "ids_crc32": pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())}
            yield pa.RecordBatch.from_arrays([held[n] if n in held else batch.column(n) for n in names], names)

    schema = packed.drop("ids").schema
    names = schema.names
    return packed.mapInArrow(measure, schema)
