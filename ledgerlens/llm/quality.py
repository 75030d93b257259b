"""Scoring documents for quality with boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.boosted_trees import BoostedTrees, train_trees

KEEP_FROM = 0.3
SAMPLE_ROWS = 20_000

STATISTICS = (
    "characters", "words", "characters per word", "distinct words per word", "words equal to the one before",
    "lines per word", "upper case", "digits", "punctuation of sentences", "other ASCII symbols", "vertical bars",
    "exclamation marks", "not ASCII", "words that end a sentence", "most frequent word", "white space",
)
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"#$%&*+/<=>@[\\]^_`{}~", b"|", b"!")


def _byte_groups() -> np.ndarray:
    group = np.zeros(256, dtype=np.uint8)
    for k, members in enumerate(_GROUPS, 1):
        group[list(members)] = k
    group[128:] = len(_GROUPS) + 1
    return group


_BYTE_GROUP = _byte_groups()


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one whole text; all zero for an empty or missing one."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = np.bincount(_BYTE_GROUP[data], minlength=len(_GROUPS) + 2)[1:] / len(data)
    upper, digits, sentence, symbols, bars, shouts, foreign = shares.tolist()
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    n = len(words)
    repeated = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(len(text)), np.log1p(n), (len(text) - n + 1) / n, len(counts) / n, repeated / n,
        text.count("\n") / n, upper, digits, sentence, symbols, bars, shouts, foreign,
        text.count(". ") / n, max(counts.values()) / n, sum(map(text.count, " \t\n")) / len(text),
    ]


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learn which texts are labelled 1 rather than 0.

    Fits to at most ``sample_rows`` labelled documents outside the held-out fold,
    chosen by a hash of their id.  Null ids and labels are not used; without any
    label the model gives every text the same score.
    """
    label = F.col(label_col).cast("int")
    known = labels.where(F.col(id_col).isNotNull() & label.isin(0, 1) & ~held_out(F.col(id_col)))
    known = known.groupBy(F.col(id_col).alias("labelled")).agg(F.max(label).alias("label"))
    sample = known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The limit above bounds what is broadcast.
    rows = texts.join(F.broadcast(sample), F.col("id") == F.col("labelled")).select("label", "text")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [text_statistics(t) for t in batch["text"]]})

    found = rows.mapInPandas(measure, "label int, x array<double>").limit(2 * sample_rows).toPandas()
    x = np.array(found["x"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    order = np.lexsort(x.T)
    return train_trees(x[order], found["label"].to_numpy(dtype=float)[order])


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Score of a text from 0 to 1; higher where label 1 is likelier."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            x = np.array([text_statistics(t) for t in batch], dtype=float).reshape(-1, len(STATISTICS))
            yield pd.Series(model.probability(x))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``keep_from`` on).

    Empty and null texts get the score of a text without words.  Rows that repeat
    get equal scores.  Only the text enters a score; other columns are not read.
    """
    model = train_quality_model(docs, labels, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), quality_score(model, F.col(text_col)).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score at least ``keep_from``, with all their columns."""
    model = train_quality_model(docs, labels, id_col, text_col)
    return docs.where(quality_score(model, F.col(f"`{text_col}`")) >= keep_from)
