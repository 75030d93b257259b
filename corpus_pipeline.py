"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before kept, and the folder of tables, and returns a DataFrame; it is written to
the shared checkpoint folder and read again as the next step's documents.  All steps
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, near_duplicates, packing, personal_data, quality, queries
from ledgerlens.llm.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind; no document is dropped."""
    return docs.withColumn("text", personal_data.redacted(F.col("text")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source up to its share; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    # The workers still hold memory of the steps before, so they keep fewer words here.
    return packing.pack_documents(docs, queries.default_tokenizer(), word_cache=40 << 20)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
