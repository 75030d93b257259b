"""Readers for the Parquet tables and the cleaning every job applies on load.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers select
only the columns a job needs so that the scan prunes the rest, and they never
filter rows themselves: jobs state their filters in the plan so that Catalyst
pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

P = "portfolio_id"

OWN_TABLES = (
    "accounts",
    "ledger",
    "trades",
    "quotes",
    "fx_rates",
    "price_cache",
    "listings",
    "listing_searches",
    "workbook_cells",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, as stored."""
    return spark.read.parquet(table_path(root, name))


def null_nan(col: str):
    """A double column with NaN turned into NULL (NaN sorts above every number in Spark)."""
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts").select(
        P, "account_id", "account_seq", "bank", "account_number", "type", "currency", "status"
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Balance observations with NaN balances as NULL.

    Rows that share a ``row_seq`` are copies of one source row; operators that
    count rows de-duplicate on it, operators that pick a winner do not need to.
    """
    return read_table(spark, root, "ledger").select(
        P,
        "account_id",
        "row_seq",
        "date",
        "transaction_number",
        null_nan("balance").alias("balance"),
        "entered_at",
    )


def read_trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades").select(
        P,
        "row_seq",
        "date",
        "isin",
        "ticker",
        "full_name",
        null_nan("shares").alias("shares"),
        null_nan("price").alias("price"),
    )


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes").select(
        "provider",
        "symbol",
        "date",
        null_nan("close").alias("close"),
        null_nan("adjusted_close").alias("adjusted_close"),
        "currency",
        "fetched_at",
    )


def read_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates").select(
        "currency", "date", null_nan("rate").alias("rate")
    )


PRICE_CACHE_SCHEMA = "isin string, date date, close double, written_at timestamp"


def read_price_cache(spark: SparkSession, root: str) -> DataFrame:
    """The stored price cache, or an empty typed table when none has been written yet."""
    path = table_path(root, "price_cache")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], PRICE_CACHE_SCHEMA)
    return spark.read.parquet(path).select("isin", "date", null_nan("close").alias("close"), "written_at")


def read_price_cache_csv(spark: SparkSession, path: str) -> DataFrame:
    """A price cache kept as CSV with a header (date, isin, close); written_at is the file's load time."""
    df = spark.read.schema("date date, isin string, close double").option("header", True).csv(path)
    return df.select("isin", "date", null_nan("close").alias("close"), F.current_timestamp().alias("written_at"))


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings").select("isin", "searched_at", "hits")


def read_listing_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol search, also those that a later one of the same ISIN replaced."""
    return read_table(spark, root, "listing_searches").select("isin", "searched_at", "hits")


def read_workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbook_cells").select(
        "book_id", "sheet", "row_num", "col_num", "kind", "value"
    )
