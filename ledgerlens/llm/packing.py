"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length decides how they fit together, so the
plan is made from a histogram with at most ``capacity`` entries, whatever the size
of the corpus.  Sums of one, two and three lengths that fill the rest of a sequence
exactly are used as often as the pieces last; what remains is packed best-fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import WORD_CACHE, text_encoder
from ledgerlens.llm.staging import staged


class _Lengths:
    """How many pieces of each length are left, and which sequences took the others."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []

    def take(self, members: list[int]) -> None:
        """Fill as many sequences with ``members`` as the pieces allow."""
        kinds, each = np.unique(members, return_counts=True)
        times = int((self.left[kinds] // each).min())
        offset = 0
        for length in members:
            self.runs.append((length, int(self.used[length]), times, self.sequences, offset))
            self.used[length] += times
            self.left[length] -= times
            offset += length
        self.sequences += times

    def exact_fill(self, length: int, parts: int) -> list[int]:
        """``parts`` lengths that fill a sequence exactly beside a piece of ``length``; none if there are none."""
        free, gap = self.left.copy(), len(self.left) - 1 - length
        free[length] -= 1
        if parts == 1:
            return [gap] if free[gap] > 0 else []
        if parts == 2:
            return self._pair(free, gap)
        for first in np.flatnonzero(free[: max(gap - 1, 0)] > 0)[::-1].tolist():
            free[first] -= 1
            pair = self._pair(free, gap - first)
            free[first] += 1
            if pair:
                return [first, *pair]
        return []

    def best_fit(self, length: int) -> list[int]:
        """The longest pieces that fit beside a piece of ``length``, one after the other."""
        free, gap, fill = self.left.copy(), len(self.left) - 1 - length, []
        free[length] -= 1
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            best = int(fitting[-1])
            repeat = min(int(free[best]), gap // best)
            fill += [best] * repeat
            free[best] -= repeat
            gap -= best * repeat
        return fill

    @staticmethod
    def _pair(free: np.ndarray, total: int) -> list[int]:
        large = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (free[large] > 0) & (free[total - large] > (2 * large == total))
        if not fits.any():
            return []
        best = int(large[fits.argmax()])
        return [best, total - best]


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``counts[n]`` pieces of each length n, at most ``capacity``, into sequences.

    Returns runs ``(length, first, times, sequence, offset)``: the pieces of that
    length numbered ``first`` to ``first + times - 1`` go to consecutive sequences
    from ``sequence`` on, each at ``offset``.
    """
    lengths = _Lengths(counts)
    if lengths.left[capacity]:
        lengths.take([capacity])
    # Fills of one length first: they leave most pieces for the others.
    for length in range(capacity - 1, 0, -1):
        while lengths.left[length] and (fill := lengths.exact_fill(length, 1)):
            lengths.take([length, *fill])
    # Then long pieces before short ones, which still fit when little room is left.
    for length in range(capacity - 1, 0, -1):
        while lengths.left[length]:
            fill = lengths.exact_fill(length, 2) or lengths.exact_fill(length, 3) or lengths.best_fit(length)
            lengths.take([length, *fill])
    return np.array(lengths.runs, dtype=np.int64).reshape(-1, 5)


PIECES = "doc_id bigint, piece int, start bigint, length bigint, {content}, part int, nth bigint"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, digest: bool = False, id_col: str = "doc_id", text_col: str = "text", word_cache: int = WORD_CACHE) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than ``capacity``.

    All pieces of a cut document are full but the first.  Returns per piece its
    document, number, start in the document, length and ``ids`` (little-endian
    unsigned 32-bit; their CRC-32 as ``ids_crc32`` with ``digest``), and in
    ``part`` and ``nth`` its place among the pieces of this length that one task made.
    """
    name, kind, derive = ("ids_crc32", pa.int64(), zlib.crc32) if digest else ("ids", pa.binary(), bytes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer, word_cache), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encoder.encode(text.as_py()) + end
                total = len(data) // 4
                start, piece = 0, 0
                stop = (total - 1) % capacity + 1
                while start < total:
                    length = stop - start
                    rows.append((doc_id, piece, start, length, derive(data[4 * start : 4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), kind, pa.int32(), pa.int64()]
            columns = list(zip(*rows)) if rows else [[]] * len(types)
            names = ["doc_id", "piece", "start", "length", name, "part", "nth"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, PIECES.format(content=f"{name} {'bigint' if digest else 'binary'}"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, digest: bool = False, id_col: str = "doc_id", text_col: str = "text", word_cache: int = WORD_CACHE) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as the plan finds.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``; the
    pieces of a sequence follow each other without gaps from offset 0.  A null or
    empty text is its end id alone; rows that share an id stay separate documents;
    an empty table gives no rows.  Other columns are not read.  ``word_cache`` bounds the
    bytes that each Python worker keeps of known words.
    """
    pieces = staged(token_pieces(docs, tokenizer, end_id, capacity, digest, id_col, text_col, word_cache), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = staged(counts.select("part", "length", "n", F.coalesce(before, F.lit(0)).alias("before")), "piece-counts")

    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["n"]
    runs = packing_plan(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    wide = int(histogram.max()) + 1
    keys = runs[:, 0] * wide + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (np.asarray(batch.column(name)) for name in ("length", "nth"))
            run = np.searchsorted(keys, length * wide + nth, side="right") - 1
            sequence, offset = runs[run, 3] + nth - runs[run, 1], runs[run, 4]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(counts.drop("n"), ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    content = "ids_crc32" if digest else "ids"
    columns = ["doc_id", "piece", "start", "length", content]
    schema = f"doc_id bigint, piece int, start bigint, length bigint, {content} {'bigint' if digest else 'binary'}, sequence_id bigint, offset bigint"
    return numbered.select(*columns, "nth").mapInArrow(place, schema)
