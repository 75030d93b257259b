"""Token files: ids stored in the fewest bits that the vocabulary needs.

A file is a little-endian byte string:

* header: magic ``b"TOKB"``, bits per id (u8), three zero bytes, ids per block
  (u32), number of ids (u64);
* the byte offset of each block from the start of the file (u64 each);
* the blocks: ids of ``bits`` bits each, lowest bit first, padded to a whole byte.

Any range of ids can be read without touching other blocks.  A data set holds many
such files, one per row of a Parquet table, beside the documents that each one
holds; Spark's writer commits them, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import text_encoder
from ledgerlens.llm.staging import staged

HEADER = struct.Struct("<4sB3xIQ")
MAGIC = b"TOKB"
BLOCK_IDS = 4096
FILE_IDS = 1 << 18


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``pack_bits``'s result."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype(np.uint32)
    raw = np.frombuffer(data + bytes(8), dtype=np.uint8)
    at = np.arange(count, dtype=np.int64) * bits
    window = np.zeros(count, dtype=np.uint64)
    for k in range((bits + 14) // 8):
        window |= raw[(at >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
    return ((window >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def write_file(ids: np.ndarray, bits: int, block_ids: int = BLOCK_IDS) -> bytes:
    """A token file of ``ids``."""
    blocks = [pack_bits(ids[k : k + block_ids], bits) for k in range(0, len(ids), block_ids)]
    sizes = np.array([0, *map(len, blocks[:-1])], dtype=np.uint64)[: len(blocks)]
    offsets = (np.cumsum(sizes) + np.uint64(HEADER.size + 8 * len(blocks))).astype("<u8")
    return HEADER.pack(MAGIC, bits, block_ids, len(ids)) + offsets.tobytes() + b"".join(blocks)


def read_file(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive; the end by default) of a token file."""
    magic, bits, block_ids, count = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    first, last = start // block_ids, (stop - 1) // block_ids
    offsets = np.frombuffer(data, dtype="<u8", count=-(-count // block_ids), offset=HEADER.size)
    ends = [*offsets[1:].tolist(), len(data)]
    parts = [
        unpack_bits(data[int(offsets[b]) : ends[b]], bits, min(block_ids, count - b * block_ids))
        for b in range(first, last + 1)
    ]
    return np.concatenate(parts)[start - first * block_ids : stop - first * block_ids]


FILES = "part int, file int, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, data binary"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` in ascending order of id and write them as token files.

    Returns the written table (columns of ``FILES``); files are ordered by
    ``part``, then ``file``.  Each document ends with ``end_id``.  A null text
    counts as empty; null ids come first; rows that share an id stay separate
    documents, ordered by a hash of their text.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        bits = bits_for(max(encoder.vocabulary, end_id + 1))
        end = np.array([end_id], dtype="<u4").tobytes()
        part, files = TaskContext.get().partitionId(), 0
        ids, lengths, held, size = [], [], [], 0

        def file() -> pa.RecordBatch:
            data = write_file(np.frombuffer(b"".join(held), dtype="<u4"), bits)
            columns = [[part], [files], [size], [ids], [lengths], [data]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "file", "n_ids", "doc_ids", "doc_lengths", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(encoder.encode(text.as_py()) + end)
                ids.append(doc_id)
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= FILE_IDS:
                    yield file()
                    ids, lengths, held, size, files = [], [], [], 0, files + 1
        if ids:
            yield file()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(ordered.mapInArrow(encode, FILES), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    return _documents(files, "ids binary", lambda ids: ids.astype("<u4").tobytes(), pa.binary())


def token_digests(files: DataFrame) -> DataFrame:
    """As ``read_documents``, with the ids' CRC-32 (``ids_crc32``) in their place."""
    return _documents(files, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64())


def _documents(files: DataFrame, column: str, derive, kind: pa.DataType) -> DataFrame:
    # One row per written partition, then a running sum inside each: no task sees all files.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", "file", F.coalesce(inside, F.lit(0)).alias("file_start")).join(parts, "part")
    starts = staged(starts.select("part", "file", (F.col("part_start") + F.col("file_start")).alias("start")), "token-starts")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, data = (batch.column(k)[row].as_py() for k in range(4))
                ids, n = read_file(data), np.array(lengths, dtype=np.int64)
                ends = np.cumsum(n)
                values = [derive(ids[e - k : e]) for e, k in zip(ends.tolist(), lengths)]
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - n), pa.array(n), pa.array(values, kind)],
                    names=["doc_id", "start", "n_tokens", column.split()[0]],
                )

    rows = files.join(starts, ["part", "file"]).select("start", "doc_ids", "doc_lengths", "data")
    return rows.mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {column}")
