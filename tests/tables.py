"""Build small input tables for tests, with the same schemas as the stored tables."""

from __future__ import annotations

import datetime as dt
import os

SCHEMAS = {
    "accounts": "portfolio_id bigint, account_id string, account_seq bigint, bank string, account_number string, "
    "type string, currency string, status string",
    "ledger": "portfolio_id bigint, account_id string, row_seq bigint, date date, transaction_number double, "
    "balance double, entered_at timestamp",
    "trades": "portfolio_id bigint, row_seq bigint, date date, isin string, ticker string, full_name string, "
    "shares double, price double",
    "quotes": "provider string, symbol string, date date, close double, adjusted_close double, currency string, "
    "fetched_at timestamp",
    "fx_rates": "currency string, date date, rate double",
    "price_cache": "isin string, date date, close double, written_at timestamp",
    "listings": "isin string, searched_at timestamp, hits array<struct<code:string,exchange:string,currency:string>>",
    "listing_searches": "isin string, searched_at timestamp, hits array<struct<code:string,exchange:string,currency:string>>",
    "workbook_cells": "book_id bigint, sheet string, row_num int, col_num int, kind string, value string",
}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every table of ``SCHEMAS`` (empty unless given) as ``<folder>/<name>.parquet``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
