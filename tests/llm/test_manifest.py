"""Merkle proofs against a tree built row by row in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import prove_rows, row_digest

SCHEMA = "doc_id bigint, source string, text string, copy string, leaf string, group string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, run):
    """The top of a list of digests, and per leaf what is left and right of its path on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            start = at - at % run
            path.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + run])))
        nodes = [sha("".join(nodes[k : k + run])) for k in range(0, len(nodes), run)]
        places = [at // run for at in places]
    return nodes[0], paths


def expected_rows(rows, run):
    groups = {}
    for doc_id, source, text, copy in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, digest(doc_id, text), digest(doc_id, copy), doc_id))
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: climb([leaf[2] for leaf in sorted(groups[source])], run) for source in order}
    root, above = climb([trees[source][0] for source in order], run)
    found = []
    for source, upper in zip(order, above):
        subroot, paths = trees[source]
        for (*_, leaf, presented, doc_id), path in zip(sorted(groups[source]), paths):
            folded = presented
            for left, right in path + upper:
                folded = sha(left + folded + right)
            proof = sha("".join(left + right for left, right in path + upper))
            found.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return found


def some_rows():
    """Groups of 1 to 70 rows; every third copy differs."""
    sources = [None, "", "b", "a", "é", "日本", "B", *(f"s{k}" for k in range(5))]
    sizes = [3, 1, 70, 17, 16, 4, 1, 5, 2, 1, 64, 65]
    rows = [(10 * s + 1000 * k, source, f"Text {k}", f"Text {k}" if k % 3 else "text") for s, (source, n) in enumerate(zip(sources, sizes)) for k in range(n)]
    return [*rows, rows[5], (None, "b", "no id", "no id"), (7, "a", None, None), (8, "a", "", None)]


@pytest.mark.parametrize("run, count", [(4, None), (16, None), (4, 1), (16, 20)])
def test_equals_plain_tree(spark, run, count):
    rows = some_rows()[:count]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(5)
    leaves = docs.withColumns({"digest": row_digest("doc_id", "text"), "presented": row_digest("doc_id", F.col("copy"))})
    found = prove_rows(leaves, run).collect()
    expected = expected_rows(rows, run)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert {row["verified"] for row in found} == {copy == text for *_, text, copy in rows}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, digest string, presented string")
    assert prove_rows(empty).collect() == []
