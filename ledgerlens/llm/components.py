"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (``u``, ``v``) with ``least``, the smallest of ``u`` and all its ``v``."""
    least = edges.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
    return edges.join(least, F.col("u") == F.col("of")).select("u", "v", F.least("u", "m").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge ``a``, ``b``.

    Larger neighbours are handed to each node's smallest one, then smaller ones, until
    every edge points at its component's smallest node.  The number of passes grows
    with the logarithm of the longest path; nothing is collected.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = staged(links.distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select("v", "u"))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        smaller = _with_least(larger)
        handed = smaller.select(F.col("v").alias("u"), F.col("least").alias("v")).union(smaller.select("u", F.col("least").alias("v")))
        links = staged(handed.where("u <> v").distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether each node points at one other at most, and none that points is pointed at."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("points")).union(links.select("v", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("points").alias("out"), F.min("points").alias("least"))
    return nodes.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("least") == 0))).isEmpty()
