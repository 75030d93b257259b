"""The corpus jobs over a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (
    collocations,
    exact_search,
    html_text,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    prefix_forest,
    quality,
    secret_scan,
    token_counts,
    token_files,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), default_tokenizer(), digest=True)


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in documents, with the sources that share each one."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def written_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written and read back: each document's place and checksum."""
    files = token_files.write_token_files(_table(spark, root, "documents"), default_tokenizer(), end_id=2)
    return token_files.token_digests(files)


def best_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding."""
    return exact_search.top_scores(_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """About twenty nearest neighbours of every twentieth embedding."""
    return prefix_forest.nearest_neighbours(_table(spark, root, "embeddings"))


def visible_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_pages(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return near_duplicates.find_near_duplicates(_table(spark, root, "documents"), words=4)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in documents."""
    return personal_data.find_personal_data(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one sequence."""
    return token_counts.count_tokens(_table(spark, root, "documents"), default_tokenizer())


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.mine_collocations(_table(spark, root, "documents"))
