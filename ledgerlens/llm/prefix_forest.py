"""Approximate nearest neighbours from a forest of hash prefixes.

Every tree gives each vector a hash string of several digits and keeps the strings
sorted.  A digit names the axis, and its side, that a randomly turned vector lies
nearest to, so close vectors tend to share digits.  A query finds the rows that share
its longest prefix in each tree, then shortens the prefix in all trees together until
there are enough candidates; those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.staging import staged
from ledgerlens.llm.vectors import NEIGHBOURS, best_per_query, every_pair, in_blocks, members, multiple_of, usable_vectors

TREES = 48
DIGITS = 4
DIGIT_BITS = 8
CANDIDATE_SHARE = 0.1
SHARD_ROWS = 8192
QUERY_BLOCK = 4096


@lru_cache(maxsize=4)
def _turns(dimensions: int, trees: int, seed: int = 7) -> np.ndarray:
    """Random axes for every digit of every tree; at most 127, so that a digit fits its bits."""
    random = np.random.default_rng(seed)
    axes = min(dimensions, 2 ** (DIGIT_BITS - 1) - 1)
    return np.stack([np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0][:, :axes] for _ in range(trees * DIGITS)]).astype(np.float32)


def hash_strings(vectors: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The hash string of each vector in each tree (trees x vectors), first digit highest."""
    strings = np.zeros((len(turns) // DIGITS, len(vectors)), dtype=np.uint32)
    rows = np.arange(len(vectors))
    for k, turn in enumerate(turns):
        turned = vectors @ turn
        axis = np.abs(turned).argmax(axis=1)
        digit = 2 * axis + (turned[rows, axis] > 0)
        strings[k // DIGITS] |= digit.astype(np.uint32) << np.uint32(DIGIT_BITS * (DIGITS - 1 - k % DIGITS))
    return strings


@dataclass
class Shard:
    """The forest over some rows of the table."""

    ids: np.ndarray
    vectors: np.ndarray
    strings: np.ndarray  # sorted, trees x rows
    order: np.ndarray  # the row behind each sorted string
    first: np.ndarray  # whether a row is the first with its vector

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, trees: int) -> Shard:
        """Index rows.  A further component evens out their lengths, so that the largest inner
        product is the nearest direction."""
        lengths = np.linalg.norm(vectors, axis=1)
        even = np.sqrt(np.maximum(lengths.max() ** 2 - lengths**2, 0))
        strings = hash_strings((np.column_stack([vectors, even]) / lengths.max()).astype(np.float32), _turns(vectors.shape[1] + 1, trees))
        order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        first = np.zeros(len(ids), dtype=bool)
        first[np.unique(vectors, axis=0, return_index=True)[1]] = True
        return cls(ids, vectors, np.take_along_axis(strings, order, axis=1), order, first)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, strings: np.ndarray, k: int, share: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per query its id, the best rows found and their inner products."""
        least = max(k + 1, share * self.first.sum())
        spans = []
        for digits in range(DIGITS, 0, -1):
            rest = np.uint32(DIGIT_BITS * (DIGITS - digits))
            low = (strings >> rest) << rest
            high = low | np.uint32((1 << int(rest)) - 1)
            spans.append([np.stack([np.searchsorted(tree, at, side=side) for tree, at in zip(self.strings, ends)]) for ends, side in ((low, "left"), (high, "right"))])
        rough = self.vectors.astype(np.float32)
        slack = 1e-5 * np.linalg.norm(self.vectors, axis=1).max()
        for q, (query_id, query) in enumerate(zip(query_ids, queries)):
            for low, high in spans:
                met = np.zeros(len(self.ids), dtype=bool)
                if (high[:, q] - low[:, q]).sum() >= least:
                    met[np.concatenate([order[a:b] for order, a, b in zip(self.order, low[:, q], high[:, q])])] = True
                if np.count_nonzero(met & self.first) >= least:
                    break
            else:
                met = np.ones(len(self.ids), dtype=bool)
            met &= self.ids != query_id
            rows = np.flatnonzero(met)
            scores = rough[rows] @ query.astype(np.float32)
            if len(rows) > k:
                rows = rows[scores >= np.partition(scores, -k)[-k] - 2 * slack * np.linalg.norm(query)]
            # Row by row, so that equal vectors get equal scores.
            exact = (self.vectors[rows] * query).sum(axis=1)
            best = np.lexsort((self.ids[rows], -exact))[:k]
            yield np.full(len(best), query_id), self.ids[rows[best]], exact[best]


_PARTS = {"ids": "<i8", "vectors": "<f8", "strings": "<u4", "order": "<i4", "first": "|b1"}
INDEX = ", ".join(["shard bigint", *(f"{name} binary" for name in _PARTS)])


def build_forest(rows: DataFrame, trees: int = TREES) -> DataFrame:
    """Index every row of ``usable_vectors``: one shard of about ``SHARD_ROWS`` rows per row."""

    def build(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in range(batch.num_rows):
                shard = Shard.build(*members(batch.column(1), row), trees)
                parts = [pa.array([getattr(shard, name).astype(kind).tobytes()]) for name, kind in _PARTS.items()]
                yield pa.record_batch([batch.column(0)[row : row + 1], *parts], names=["shard", *_PARTS])

    blocks = in_blocks(rows, SHARD_ROWS, "shard")
    return staged(blocks.repartition("shard").mapInArrow(build, INDEX), "prefix-forest")


def _shard(batch: pa.RecordBatch, row: int, trees: int) -> Shard:
    ids, vectors, strings, order, first = (np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind) for name, kind in _PARTS.items())
    return Shard(ids, vectors.reshape(len(ids), -1), strings.reshape(trees, -1), order.reshape(trees, -1), first)


def nearest_neighbours(
    table: DataFrame, k: int = 20, query_every: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    trees: int = TREES, candidate_share: float = CANDIDATE_SHARE,
) -> DataFrame:
    """About the ``k`` nearest rows of each query by largest inner product.

    Queries are the rows whose id is divisible by ``query_every``; candidates are all
    rows but the query's own.  In each shard a query looks at rows with shorter and
    shorter common prefixes until they hold ``candidate_share`` of its distinct vectors,
    at worst at all.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact
    ``score``; ties go to the smaller id.  Zero vectors take no part, nor do the rows
    that ``usable_vectors`` leaves out.  Other columns are not read.
    """
    rows = usable_vectors(table, id_col, vector_col, nonzero=True)
    queries = in_blocks(rows.where(multiple_of(query_every)(rows)), QUERY_BLOCK, "queries")
    pairs = every_pair(queries, build_forest(rows, trees)).select("queries_rows", *_PARTS)
    found = pairs.mapInArrow(_searcher(k, trees, candidate_share), NEIGHBOURS.format(kind="double"))
    return best_per_query(staged(found, "neighbours"), k)


def _searcher(k: int, trees: int, share: float):
    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in range(batch.num_rows):
                query_ids, queries = members(batch.column(0), row)
                lengths = np.linalg.norm(queries, axis=1, keepdims=True)
                level = np.column_stack([queries / lengths, np.zeros(len(queries))]).astype(np.float32)
                strings = hash_strings(level, _turns(queries.shape[1] + 1, trees))
                columns = zip(*_shard(batch, row, trees).search(query_ids, queries, strings, k, share))
                yield pa.record_batch([pa.array(np.concatenate(column)) for column in columns], names=["query_id", "vec_id", "score"])

    return search
