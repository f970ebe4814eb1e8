"""Writes token ids to bit-packed files in document order, and reads them back.

Each id takes as many bits as the vocabulary's largest id needs. The files are
a Parquet table of blocks, so that they can lie in any store Spark writes to
and a lost executor's part is written again. A block holds whole documents:

    shard, block        position of the block; together they follow doc_id order
    first_doc, last_doc range of doc_id, for reading single documents
    doc_ids, lengths    the block's documents and how many ids each has
    start               ids of the shard before this block
    n_ids, bits         how many ids the payload holds, and the bits of each
    payload             the ids, lowest bit first, without gaps

Document k begins at bit ``bits * sum(lengths[:k])`` of the payload.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from admarts.llm.batches import offsets_of, slices
from admarts.llm.tokens import encoder, tokenizer_file

END_ID = 2
BLOCK_IDS = 1 << 18
BLOCKS = ("shard int, block int, first_doc long, last_doc long, doc_ids array<long>, lengths array<long>, "
          "start long, n_ids long, bits int, payload binary")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint64)[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of a payload, without reading what lies before them."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    begin, end = first * bits, (first + count) * bits
    each = np.unpackbits(np.frombuffer(payload, np.uint8)[begin // 8 : -(-end // 8)], bitorder="little")
    each = each[begin % 8 :][: count * bits].reshape(count, bits)
    return (each.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None,
                      end_id: int = END_ID) -> None:
    """Encodes every text (NULL: empty), closes it with ``end_id`` and writes all ids in doc_id order.

    Rows without a doc_id come first; rows that share one stay documents of their own.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file(tokenizer, folder))
        bits = max(end_id, encode.size - 1).bit_length()
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches):
            ids, offsets = encode(batch.column(1), end_id)
            docs, begin = batch.column(0), 0
            while begin < len(docs):
                end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK_IDS, side="right")) - 1)
                part, n = docs.slice(begin, end - begin), int(offsets[end] - offsets[begin])
                row = [shard, block, part[0].as_py(), part[-1].as_py(), part.to_pylist(), np.diff(offsets[begin : end + 1]),
                       start, n, bits, pack_bits(ids[offsets[begin] : offsets[end]], bits)]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)
                begin, block, start = end, block + 1, start + n

    names = [field.split()[0] for field in BLOCKS.split(", ")]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, [ids]."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pydict() for i in range(batch.num_rows)):
                block = {k: v[0] for k, v in row.items()}
                offsets = offsets_of(np.array(block["lengths"]))
                ids = unpack_bits(block["payload"], block["bits"], 0, block["n_ids"])
                columns = [pa.array([block["before"]] * len(block["doc_ids"]), pa.int64()), pa.array(block["doc_ids"], pa.int64()),
                           pa.array(block["start"] + offsets[:-1]), pa.array(np.diff(offsets)),
                           pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "before long, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids
    names = [field.split()[0] for field in schema.split(", ")]
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: a shard's documents begin after the ids of all shards before it.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = blocks.join(F.broadcast(before), "shard").select("before", "doc_ids", "lengths", "start", "n_ids", "bits", "payload")
    return rows.mapInArrow(documents, schema).withColumn("start", F.col("before") + F.col("start")).drop("before")
