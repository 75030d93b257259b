"""Landed vendor responses to typed tables.

Quote fetches are landed as JSON lines ``{provider, symbol, currency,
fetched_at, body}`` where ``body`` is the vendor's raw JSON array of daily
bars (``date``, ``close`` and, for some series, ``adjusted_close``).  Symbol
searches are landed as ``{isin, searched_at, body}`` with the raw array of
hits.  Parsing is ``from_json`` + ``inline`` inside the JVM; a bad or empty
body gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = "provider string, symbol string, currency string, fetched_at timestamp, body string"
BARS = "array<struct<date:string,close:double,adjusted_close:double>>"
SEARCH_SCHEMA = "isin string, searched_at timestamp, body string"
HITS = "array<struct<Code:string,Exchange:string,Currency:string>>"


def quotes_from_payloads(fetches: DataFrame) -> DataFrame:
    """One quotes row per bar of every landed fetch (the ``quotes`` table's schema)."""
    parsed = fetches.select(
        "provider", "symbol", "currency", "fetched_at", F.from_json("body", BARS).alias("_bars")
    ).where(F.col("_bars").isNotNull())
    bars = parsed.select("provider", "symbol", "currency", "fetched_at", F.inline("_bars"))
    return bars.select(
        "provider",
        "symbol",
        F.try_to_date("date").alias("date"),
        "close",
        "adjusted_close",
        "currency",
        "fetched_at",
    ).where(F.col("date").isNotNull())


def is_complete_json(body: str):
    """Whether a text is JSON to its end; a text that breaks off is not."""
    return F.coalesce(F.try_parse_json(F.col(body)).isNotNull(), F.lit(False))


def load_quote_responses(fetches: DataFrame, quarantine: str) -> DataFrame:
    """The distinct bars of all complete responses.

    Responses that are not complete JSON give no bars, not even the readable ones at
    their beginning; they are written whole to the folder ``quarantine``.  Loading a
    response again changes nothing.
    """
    fetches.where(~is_complete_json("body")).write.mode("overwrite").parquet(quarantine)
    return quotes_from_payloads(fetches.where(is_complete_json("body"))).select(
        "provider", "symbol", "date", "close", "adjusted_close", "currency", "fetched_at"
    ).distinct()


def read_quote_payloads(spark: SparkSession, path: str) -> DataFrame:
    return quotes_from_payloads(spark.read.schema(FETCH_SCHEMA).json(path))


def listings_from_payloads(searches: DataFrame) -> DataFrame:
    """The ``listings`` table from landed symbol searches (hits kept in rank order)."""
    parsed = searches.select("isin", "searched_at", F.from_json("body", HITS).alias("_hits"))
    hits = F.transform(
        "_hits",
        lambda h: F.struct(h["Code"].alias("code"), h["Exchange"].alias("exchange"), h["Currency"].alias("currency")),
    )
    return parsed.select("isin", "searched_at", hits.alias("hits"))


def read_search_payloads(spark: SparkSession, path: str) -> DataFrame:
    return listings_from_payloads(spark.read.schema(SEARCH_SCHEMA).json(path))
