"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves, ordered within their group.  Runs of ``RUN`` neighbours are hashed to a
node, and so on up to one node per group; the groups' nodes are the leaves of a tree of
the same kind, whose top is the root.

Each node is labelled with the interval of leaf ranks it covers.  Its parent is the node
of the next level whose interval contains its own.  All intervals of a level are equally
wide, so that node starts at a known rank, where no more than ``RUN`` nodes meet it.  The
siblings of a node are what lies in the parent's interval outside its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged

RUN = 16
NODE = ("lo", "hi", "digest")
PATH = "array<array<struct<lo:bigint,hi:bigint,digest:string>>>"
BESIDE = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: each ``-`` if null, else its number of UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = (F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)
    return F.sha2(F.concat(*fields), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def ranked_leaves(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each group from 0 by ``key``, as interval ``lo`` to ``hi``, and add the group's ``size``.

    Leaves are sorted over all tasks at once, so a large group is spread over many; the
    ranks in a task follow from how many leaves of the group lie in earlier tasks.
    """
    order = ("group", "key", "digest", "presented")
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = staged(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ordered-leaves")
    parts = ordered.groupBy("group", "part").agg(F.min("at").alias("begin"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = parts.select("group", "part", (before - F.col("begin")).alias("shift"), F.sum("n").over(group).alias("size"))
    rank = F.col("at") + F.col("shift")
    return ordered.join(parts, ["group", "part"]).select("group", "size", rank.alias("lo"), rank.alias("hi"), "digest", "key", "presented")


def _parents(nodes: DataFrame, width: int, *leaf_columns: str) -> DataFrame:
    """The nodes that cover ``width`` leaves each, with those inside them as ``children``."""
    start = (F.col("lo") - F.col("lo") % width).alias("start")
    found = nodes.groupBy("group", "size", start).agg(F.sort_array(F.collect_list(F.struct(*NODE, *leaf_columns))).alias("children"))
    # A lone leaf is the top of its group itself.
    digest = F.when(F.col("size") == 1, F.col("children")[0]["digest"]).otherwise(F.sha2(_joined(F.col("children")), 256))
    return found.select("group", "size", F.col("start").alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), digest.alias("digest"), "children")


def tree_levels(leaves: DataFrame, run: int) -> list[DataFrame]:
    """The nodes of each level from the first above the leaves; a group ends with the level that has one node of it."""
    levels = [staged(_parents(ranked_leaves(leaves), run, "key", "presented"), "nodes")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while (width := run ** len(levels)) < largest:
        levels.append(staged(_parents(levels[-1].where(F.col("size") > width), width * run), "nodes"))
    return levels


def group_tops(levels: list[DataFrame], run: int) -> DataFrame:
    """``group`` and ``digest`` of the one node that covers each whole group."""
    tops = [level.where(F.col("size") <= run ** k).where(F.col("size") > (run ** (k - 1) if k > 1 else 0)) for k, level in enumerate(levels, 1)]
    found = tops[0].select("group", "digest")
    for more in tops[1:]:
        found = found.union(more.select("group", "digest"))
    return found


def leaf_proofs(levels: list[DataFrame], above: DataFrame, run: int) -> DataFrame:
    """Per leaf ``group``, ``key``, ``digest``, ``presented`` and ``beside``: what is left and right of its path, level by level.

    ``above`` holds per group what is beside its top (``beside``), and any columns to pass
    on.  Nodes hand what they got, and their own children, down to those they contain.
    """
    passed = [name for name in above.columns if name != "group"]
    ancestors = None
    for k in range(len(levels), 0, -1):
        level, width = levels[k - 1], run**k
        children = F.transform("children", lambda child: F.struct(*(child[name].alias(name) for name in NODE)))
        rows = level.where(F.col("size") <= width).join(above, "group").withColumn("path", F.array().cast(PATH))
        if ancestors is not None:
            containing = ancestors.select("group", F.col("lo").alias("from"), F.col("hi").alias("to"), "path", *passed)
            inside = level.where(F.col("size") > width).withColumn("from", F.col("lo") - F.col("lo") % (width * run))
            rows = rows.unionByName(inside.join(containing, ["group", "from"]).where("hi <= to").drop("from", "to"))
        path = F.when(F.col("size") > 1, F.concat(F.array(children), "path")).otherwise(F.col("path"))
        ancestors = rows.withColumn("path", path)
    leaves = ancestors.select("group", "path", *passed, F.explode("children").alias("leaf"))

    def around(nodes: Column) -> Column:
        left = F.filter(nodes, lambda node: node["hi"] < F.col("leaf.lo"))
        right = F.filter(nodes, lambda node: node["lo"] > F.col("leaf.hi"))
        return F.struct(_joined(left).alias("left"), _joined(right).alias("right"))

    beside = F.concat(F.transform("path", around), "beside")
    others = [name for name in passed if name != "beside"]
    return leaves.select("group", "leaf.key", "leaf.digest", "leaf.presented", beside.alias("beside"), *others)


def prove_rows(leaves: DataFrame, run: int = RUN) -> DataFrame:
    """Check for every row of a dataset whether a presented copy of it is the same.

    :param leaves: ``doc_id``, ``source`` (the row's group), ``digest`` of the row in the
        dataset, and ``presented``, the digest of the copy to check; see ``row_digest``.

    Returns per row ``doc_id``, ``leaf`` (its digest), ``subroot`` (the top of its group),
    ``root``, ``proof_sha256`` (over the digests beside its path to the root, level by
    level and left to right), ``folded_root`` (computed from the presented digest and
    those) and ``verified`` (whether that is the root).

    Groups follow each other by UTF-8 bytes, null first; leaves by ``doc_id``, null first,
    then by digest.  Repeated rows are leaves of their own; an empty table gives no rows;
    other columns are not read.
    """
    # A null group comes before all others, the empty string included.
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group")
    leaves = staged(leaves.select(group, F.col("doc_id").alias("key"), "digest", "presented"), "leaves")
    lower = tree_levels(leaves, run)
    tops = staged(group_tops(lower, run), "group-tops")
    upper = tree_levels(tops.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", F.lit("").alias("presented")), run)
    root = group_tops(upper, run).select("group", F.col("digest").alias("root"), F.array().cast(BESIDE).alias("beside"))
    above = leaf_proofs(upper, root, run).select(F.col("key").alias("group"), F.col("digest").alias("subroot"), "root", "beside")
    proofs = leaf_proofs(lower, staged(above, "above-groups"), run)

    siblings = F.array_join(F.transform("beside", lambda level: F.concat(level["left"], level["right"])), "")
    folded = F.aggregate("beside", F.col("presented"), lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))
    proofs = proofs.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
