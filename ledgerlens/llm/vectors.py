"""Tables of vectors: which rows take part in a search, and how queries meet them in bounded blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged

QUERY_BLOCK = 2048


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part, dealt over tasks by id.

    Left out are null ids and vectors, empty ones, those with a null or non-finite
    component, with ``nonzero`` also those of zeros, and those of another length than
    most (of equally frequent lengths the largest counts).  Rows that share an id count as one, with the vector that sorts first.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
    if nonzero:
        rows = rows.where(F.exists(x, lambda v: v != 0))
    tasks = 2 * table.sparkSession.sparkContext.defaultParallelism
    rows = staged(rows.repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    length = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0] or 0
    return rows.where(F.size("vector") == length)


def in_blocks(rows: DataFrame, size: int, name: str, *more: str) -> DataFrame:
    """Rows in blocks of about ``size``: the block's number as ``name`` and its rows as ``<name>_rows``.

    Ids are distinct, so dealing them out by hash gives blocks of even size.
    """
    blocks = max(1, math.ceil(rows.count() / size))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)
    return staged(rows.groupBy(number).agg(F.collect_list(F.struct("vec_id", "vector", *more)).alias(f"{name}_rows")), name)


def every_pair(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Every block of queries beside every shard of the table, dealt over tasks by both numbers.

    Both sides are repeated for the other's blocks and joined on the pair of numbers, so no task
    holds more than one block and one shard at a time.  The merge hint keeps the planner from
    broadcasting a side, whose size it would take from before the repetition.
    """
    last_query = queries.agg(F.max("queries")).first()[0] or 0
    last_shard = shards.agg(F.max("shard")).first()[0] or 0
    left = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
    right = shards.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(last_query))))
    return left.join(right.hint("merge"), ["queries", "shard"])


def members(column: pa.Array, row: int) -> list[np.ndarray]:
    """One block's ids, vectors (one row each) and further columns."""
    ids, vectors, *more = column[row].values.flatten()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return [np.asarray(ids), values.reshape(len(ids), -1), *map(np.asarray, more)]


NEIGHBOURS = "query_id bigint, vec_id bigint, score {kind}"


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def multiple_of(every: int) -> Callable[[DataFrame], Column]:
    """Choose the rows whose id is divisible by ``every`` as queries."""
    return lambda rows: rows["vec_id"] % every == 0
