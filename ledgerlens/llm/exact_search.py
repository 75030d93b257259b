"""Exact top-k search by integer inner product, in three phases with one cutoff.

1. Every task scores its rows roughly and gathers its list of best scores per query.
2. The k-th best score over all lists, less the rounding error, is a safe cutoff: any
   row of the true answer reaches it.  It travels with the query to every shard, where
   tasks collect the rows that reach it.
3. Only those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.vectors import NEIGHBOURS, best_per_query, every_pair, in_blocks, members, multiple_of, usable_vectors

SCALE = 1024
ROWS = 4096
QUERY_BLOCK = 2048


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Each component times ``SCALE``, rounded down."""
    return np.floor(vectors * SCALE).astype(np.int64)


def _rough_scores(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single-precision inner products, and how far each query's may be off."""
    scores = queries.astype(np.float32) @ rows.astype(np.float32).T
    norms = np.linalg.norm(queries.astype(float), axis=1)
    largest = np.linalg.norm(rows.astype(float), axis=1).max(initial=0.0)
    return scores, (queries.shape[1] + 4) * 2.0**-22 * norms * largest


def top_scores(table: DataFrame, k: int = 10, query_every: int = 100, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query.

    Components become ``floor(1024 * x)``.  Queries are the rows whose id is divisible
    by ``query_every``; candidates are all rows but the query's own.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id; with fewer candidates all are returned.  ``usable_vectors`` says which rows
    take part.  Other columns are not read.
    """
    rows = usable_vectors(table, id_col, vector_col)
    shards = in_blocks(rows, ROWS, "shard")
    queries = rows.where(multiple_of(query_every)(rows))
    lists = every_pair(in_blocks(queries, QUERY_BLOCK, "queries"), shards).select("queries_rows", "shard_rows").mapInArrow(_gatherer(k), "vec_id bigint, scores array<double>")
    merged = F.element_at(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), k)
    cutoffs = staged(lists.groupBy("vec_id").agg(merged.alias("cutoff")), "cutoffs")
    bounded = in_blocks(queries.join(cutoffs, "vec_id"), QUERY_BLOCK, "queries", "cutoff")
    found = every_pair(bounded, shards).select("queries_rows", "shard_rows").mapInArrow(_collector(k), NEIGHBOURS.format(kind="bigint"))
    return best_per_query(staged(found, "top-scores"), k)


def _gatherer(k: int):
    """Each query's ``k`` best scores in a shard, each as low as it may be."""

    def gather(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in range(batch.num_rows):
                (query_ids, queries), (ids, vectors) = (members(column, row) for column in batch.columns)
                scores, error = _rough_scores(whole_numbers(queries), whole_numbers(vectors))
                scores = scores - error[:, None]
                scores[query_ids[:, None] == ids] = -np.inf
                scores = np.hstack([np.full((len(query_ids), k), -np.inf), scores])
                yield pa.record_batch([pa.array(query_ids), pa.array(list(np.partition(scores, -k, axis=1)[:, -k:]))], names=["vec_id", "scores"])

    return gather


def _collector(k: int):
    """The rows of a shard that reach their query's cutoff, scored exactly; at most the ``k`` best."""

    def collect(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in range(batch.num_rows):
                (query_ids, queries, cutoffs), (ids, vectors) = (members(column, row) for column in batch.columns)
                queries, numbers = whole_numbers(queries), whole_numbers(vectors)
                scores, error = _rough_scores(queries, numbers)
                enough = scores + error[:, None] >= cutoffs[:, None]
                enough &= query_ids[:, None] != ids
                query, other = np.nonzero(enough)
                parts = [slice(start, start + ROWS) for start in range(0, len(query), ROWS)]
                exact = np.concatenate([np.zeros(0, np.int64), *((queries[query[part]] * numbers[other[part]]).sum(axis=1) for part in parts)])
                order = np.lexsort((ids[other], -exact, query))
                query, other, exact = query[order], other[order], exact[order]
                first = np.arange(len(query)) - np.searchsorted(query, query, side="left") < k
                yield pa.record_batch([pa.array(query_ids[query[first]]), pa.array(ids[other[first]]), pa.array(exact[first])], names=["query_id", "vec_id", "score"])

    return collect
