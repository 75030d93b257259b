"""Named workbook-ingest queries over the raw ``workbook_cells`` table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import short_money
from ledgerlens.operators.series import P
from ledgerlens.plans.holdings import HoldingsInputs, NetWorthWithHoldings, summary_figures
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import workbook as wb
from ledgerlens.sources.intake import WorkbookStore
from ledgerlens.sources.tables import read_price_cache, read_workbook_cells


def header_names(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook header normalized to snake case, with empty and repeated names flagged."""
    return wb.header_names(read_workbook_cells(spark, root))


def workbook_accounts_load(spark: SparkSession, root: str) -> DataFrame:
    """The Accounts sheet of every workbook as a typed account list."""
    return wb.load_accounts(read_workbook_cells(spark, root))


def workbook_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """Each listed account's sheet as typed balance rows with a validity flag."""
    cells = read_workbook_cells(spark, root)
    headers = wb.header_names(cells)
    return wb.load_ledger(cells, wb.load_accounts(cells, headers), headers)


def workbook_trades_load(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's Holdings sheet as typed trade rows with a validity flag."""
    return wb.load_trades(read_workbook_cells(spark, root))


def workbook_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every problem found while loading the workbooks."""
    return wb.validation_report(read_workbook_cells(spark, root))


def workbook_intake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each listed account sheet's problems and ledger rows, and whether its workbook is accepted.

    One problem anywhere refuses the whole workbook.  The accounts and ledger rows of
    accepted books are stored under ``store``, and the problems of the others; without it,
    in a new folder of the checkpoint folder.  Read them with ``WorkbookStore``."""
    cells = read_workbook_cells(spark, root)
    WorkbookStore(spark, store or f"{checkpoint_root(spark)}/workbooks-{uuid.uuid4().hex}").load(cells)
    return wb.intake(cells)


def workbook_dashboard(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Dashboard figures of every uploaded workbook on a valuation date, from its valid rows up to then."""
    cells = read_workbook_cells(spark, root)
    headers = wb.header_names(cells)
    accounts = wb.load_accounts(cells, headers)
    end = F.to_date(F.lit(as_of))
    usable = F.col("valid") & (F.col("date") <= end)
    ledger = wb.load_ledger(cells, accounts, headers).where(usable)
    trades = wb.load_trades(cells, headers).where(usable)
    book, row = F.col("book_id").alias(P), F.col("row_num").cast("bigint").alias("row_seq")
    x = NetWorthWithHoldings(
        accounts.select(book, *[c for c in accounts.columns if c != "book_id"]),
        # Row numbers start anew on every sheet, which settles ties within an account.
        ledger.select(book, "account_id", row, "date", "transaction_number", "balance"),
        HoldingsInputs(trades.select(book, row, "date", "isin", "ticker", "full_name", "shares", "price"), read_price_cache(spark, root), as_of),
    )
    x.bounds = x.bounds.withColumn("last_date", end)
    figures = summary_figures(x)
    return figures.select(
        F.col(P).alias("book_id"),
        *[F.round(c, 6).alias(c) for c in ("total", "credit", "year_change", "unrealized_gain")],
        short_money("total").alias("total_label"),
    )
