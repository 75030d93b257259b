"""Finding credentials in texts, and telling live-looking ones from copied examples.

Patterns give the candidates.  A candidate's value is then followed through the whole
corpus: one that many owners publish, each in a document of its own, is an example from
documentation or a shared snippet; one that stays with a few may be live.  Copies of one
document say nothing about its values, so they count once.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import find_near_duplicates
from ledgerlens.llm.staging import staged

# (kind, pattern, group that holds the value, least characters of the value)
PATTERNS = (
    ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
# Opaque strings without a keyword beside them: candidates only; corpus-wide ownership decides.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}")
LEAST_BITS = 3.5
EXAMPLE_OWNERS = 5

_HEX = re.compile(r"[0-9a-f]{24,}")
_KEYWORD = re.compile(PATTERNS[0][1])
_ACCESS = re.compile(PATTERNS[1][1])

Span = tuple[str, int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end, value)`` of every match, by start and then kind."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[2]) for m in _KEYWORD.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def bits_per_character(value: str) -> float:
    """Shannon entropy of the characters of ``value``."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def opaque_spans(text: str, known: list[Span]) -> list[Span]:
    """Random-looking strings outside the ``known`` spans."""
    return [
        ("opaque", *m.span(), m[0])
        for m in OPAQUE.finditer(text)
        if bits_per_character(m[0]) >= LEAST_BITS and not any(m.start() < end and start < m.end() for _, start, end, _ in known)
    ]


def spell(spans: list) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{span[0]}:{span[1]}:{span[2]}" for span in spans)


FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"


def _documents_of(scanned: DataFrame, one: DataFrame) -> DataFrame:
    """``copy`` and ``document`` for the rows that share a value with another row: near copies are one document."""
    shared = one.groupBy(F.col("at.value").alias("value")).agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    rows = one.select("row", F.col("at.value").alias("value")).join(shared, "value", "left_semi").select("row").distinct()
    found = find_near_duplicates(scanned.select("row", "text").join(rows, "row", "left_semi"), id_col="row")
    return found.select(F.col("doc_id").alias("copy"), F.col("component_id").alias("document"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Find secrets in every whole text and judge them by who else has them.

    Returns per document ``doc_id``, the number of spans of each pattern (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` over the patterns' spans, ``spans`` with
    live opaque strings added, and ``findings``: every span with the SHA-256 of its value,
    the distinct repositories and owners that have the value, and ``verdict``: ``example``
    from ``example_owners`` owners and as many repositories on, else ``live``.  Near copies
    of a document count as one, with the owner and repository that sort first.  Values
    themselves are not returned.  Positions count code points, the end is exclusive.

    A null text is empty; a null owner or repository is one of its own; rows that share
    an id are scanned each, and their findings stay apart.  Other columns are not read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base = pattern_spans(text or "")
                counts = Counter(span[0] for span in base)
                spelled = spell(base)
                extra = opaque_spans(text, base) if text else []
                found = [(kind, start, end, hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()) for kind, start, end, value in base + extra]
                rows.append((*(counts[kind] for kind in KINDS), hashlib.sha256(spelled.encode()).hexdigest(), found, text if found else None))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "found", "text"])
            yield pd.concat([batch[["doc_id", "repository", "owner"]].reset_index(drop=True), out], axis=1)

    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.col(text_col).alias("text"),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    scanned = texts.mapInPandas(scan, f"doc_id {id_type}, repository string, owner string, {counted}, found {FOUND}, text string")
    scanned = staged(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    one = scanned.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("at"))
    placed = one.join(_documents_of(scanned, one), F.col("row") == F.col("copy"), "left").withColumn("document", F.coalesce("document", "row"))
    # Each step is summed before it is shuffled, so that a value copied everywhere stays small.
    once = placed.groupBy(F.col("at.value").alias("value"), "document").agg(F.min(F.struct("owner", "repository")).alias("by"))
    pairs = once.groupBy("value", "by.owner", "by.repository").agg(F.count(F.lit(1)).alias("n"))
    owners = pairs.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    spread = staged(spread, "secret-owners").withColumnRenamed("value", "known")
    verdict = F.when(F.least("owners", "repositories") >= example_owners, "example").otherwise("live")
    judged = one.join(spread, F.col("at.value") == F.col("known")).select(
        "row", F.struct("at.start", _kind_order("at.kind").alias("rank"), "at.kind", "at.end", F.col("known").alias("value_sha256"), "repositories", "owners", verdict.alias("verdict")).alias("finding")
    )
    judged = judged.groupBy("row").agg(F.sort_array(F.collect_list("finding")).alias("findings")).withColumnRenamed("row", "of")
    kept = F.filter("findings", lambda f: (f["kind"] != "opaque") | (f["verdict"] == "live"))
    spans = F.array_join(F.transform(kept, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    joined = scanned.join(judged, F.col("row") == F.col("of"), "left")
    shown = F.transform("findings", lambda f: f.dropFields("rank"))
    return joined.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(spans, F.lit("")).alias("spans"), F.coalesce(shown, F.array()).alias("findings"))


def _kind_order(name: str) -> Column:
    order = F.lit(len(KINDS))
    for rank, kind in enumerate(KINDS):
        order = F.when(F.col(name) == kind, rank).otherwise(order)
    return order
