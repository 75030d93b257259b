"""Mixing the sources of a corpus to target weights.

Each source gets a share of a word budget.  Which documents make up that share is
settled by a threshold on a hash of the document, found from histograms of words by
source and hash range: only the range that holds the threshold is looked at more
closely, and documents are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_COPIES = 2
# Each histogram takes the next bits of the hash, so that one has at most 4096 buckets a
# source; the last holds only the documents that share their first 24 bits.
LEVEL_BITS = (12, 12, 40)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_hash(doc_id: Column, size: Column) -> Column:
    """The hash that decides which documents of a source are taken."""
    return F.xxhash64(doc_id, size)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` words to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  Together they
    get ``budget`` times all words, but none more than ``most_copies`` times its own
    words; what is over goes to the others by weight until every source fits.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    sources = staged(sources.withColumn("weight", weight.cast("double")), "source-sizes")
    limit = F.col("source_size") * float(most_copies)
    per_weight, capped = 0.0, -1
    while True:  # each pass stops at least one more source at its limit, or ends
        full = F.lit(capped >= 0) & (F.col("weight") * per_weight >= limit)
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, limit)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count_if(full).alias("capped"),
        ).first()
        if row["capped"] == capped or not row["open"]:
            break
        capped = row["capped"]
        per_weight = (budget * row["words"] - (row["fixed"] or 0.0)) / row["open"]
    if not row["open"]:
        per_weight = float("inf")
    return sources.withColumn("target", F.least(F.when(limit > 0, F.col("weight") * per_weight).otherwise(0.0), limit))


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: every document is taken ``copies`` times, and once more if its hash is below ``threshold``.

    ``sizes`` has ``source``, ``size`` and ``hash`` per document.  A histogram by the
    leading bits of the hash gives those of the threshold; further ones of the documents
    that share them give the rest.  A null threshold takes no document once more.
    """
    limits = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("copies"),
    )
    limits = limits.withColumn("need", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("bigint"))
    limits = staged(limits, "mix-limits")
    rest = 64
    for bits in LEVEL_BITS:
        shared, rest = rest, rest - bits
        rows = sizes.where(F.col("size") > 0)
        narrowed = limits.select("source", "prefix").alias("limit")
        inside = rows["source"].eqNullSafe(F.col("limit.source"))
        if shared < 64:
            inside = inside & (F.shiftrightunsigned(rows["hash"], shared) == F.col("limit.prefix"))
        rows = rows.join(narrowed, inside, "left_semi")
        histogram = rows.groupBy("source", F.shiftrightunsigned("hash", rest).alias("bucket")).agg(F.sum("size").alias("words"))
        below = F.sum("words").over(Window.partitionBy("source").orderBy(_unsigned("bucket")).rowsBetween(Window.unboundedPreceding, -1))
        histogram = histogram.withColumn("below", F.coalesce(below, F.lit(0)))
        joined = limits.select("source", "source_size", "target", "copies", "need").join(histogram.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")) & (F.col("below") <= F.col("need")), "left")
        last = F.max_by(F.struct("bucket", "below", "words"), F.col("below"))
        limits = joined.groupBy("source", "source_size", "target", "copies", "need").agg(last.alias("at"))
        limits = staged(
            limits.select(
                "source", "source_size", "target", "copies",
                (F.col("need") - F.col("at.below")).alias("need"),
                F.col("at.bucket").alias("prefix"),
                F.col("at.words").alias("words"),
            ),
            "mix-limits",
        )
    # The threshold is one document's hash; that document is taken if this comes nearer the target.
    taken = F.col("need") * 2 >= F.col("words")
    return limits.select("source", "source_size", "target", "copies", F.col("prefix").alias("threshold"), taken.alias("with_threshold"))


def _unsigned(name: str) -> Column:
    """Order of a 64-bit value without sign."""
    return F.col(name).bitwiseXOR(F.lit(-(2**63)))


def copies_taken(value: Column) -> Column:
    """How often a document with this hash is taken, beside the columns of ``source_thresholds``."""
    sign = F.lit(-(2**63))
    own, limit = value.bitwiseXOR(sign), F.col("threshold").bitwiseXOR(sign)
    once_more = (own < limit) | ((own == limit) & F.col("with_threshold"))
    return F.col("copies") + F.coalesce(once_more, F.lit(False)).cast("int")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Choose how many words the mix takes of each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken``:
    0, 1 or 2 times the size (up to ``most_copies``).  A source ends within half its
    document at the threshold of its target.  Null texts have no words; a null source
    is a source; rows that repeat are each counted, and chosen alike.  The choice
    depends on the rows alone, so a rerun agrees.  Other columns are not read.
    """
    size = word_count(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
    rows = staged(rows.withColumn("hash", document_hash(F.col("doc_id"), F.col("size"))), "document-sizes")
    limits = thresholds_of(rows, weights, budget, most_copies).withColumnRenamed("source", "of")
    joined = rows.join(limits, F.col("source").eqNullSafe(F.col("of")))
    taken = (copies_taken(F.col("hash")) * F.col("size")).alias("taken")
    return joined.select("doc_id", "size", "source_size", "target", taken)


def thresholds_of(sizes: DataFrame, weights: tuple[float, ...], budget: float, most_copies: int) -> DataFrame:
    """``source_thresholds`` of a table of ``source``, ``size`` and ``hash``, with targets from its own sums."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return staged(source_thresholds(sizes, source_targets(sources, weights, budget, most_copies)), "mix-thresholds")


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES,
) -> DataFrame:
    """The documents that the mix takes, with their own columns; one taken twice is there twice.

    Documents without words take no part in the budget and stay once.
    """
    columns = [F.col(f"`{name}`").alias(f"doc.{name}") for name in docs.columns]
    size = word_count(F.col(f"`{text_col}`"))
    sizes = docs.select(F.col(source_col).alias("source"), size.alias("size"), F.col(id_col).alias("id"))
    sizes = staged(sizes.select("source", "size", document_hash(F.col("id"), F.col("size")).alias("hash")), "document-sizes")
    limits = thresholds_of(sizes, weights, budget, most_copies)
    value = document_hash(F.col(f"`{id_col}`"), size)
    rows = docs.select(*columns, size.alias("size"), value.alias("hash"))
    joined = rows.join(limits, F.col(f"`doc.{source_col}`").eqNullSafe(F.col("source")))
    times = F.when(F.col("size") > 0, copies_taken(F.col("hash"))).otherwise(1)
    repeated = joined.withColumn("nth", F.explode(F.array_repeat(F.lit(0), times)))
    return repeated.select(*(F.col(f"`doc.{name}`").alias(name) for name in docs.columns))
