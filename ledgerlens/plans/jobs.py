"""Jobs that write tables: the persisted side of the queries.

Each job reads a data folder, runs the matching queries and writes the
results under an output folder the caller names.  Outputs are written with
``mode("overwrite")`` to a folder the job owns, so a job that is stopped and
rerun writes the same result; tables another job reads back (the price cache,
the incremental balances) are replaced part by part instead (see ``sources.parts``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import balances as bal
from ledgerlens.operators import holdings as hold
from ledgerlens.operators import prices as px
from ledgerlens.operators.series import P
from ledgerlens.plans import balances as balance_queries
from ledgerlens.plans import exports
from ledgerlens.plans.holdings import HOLDINGS_ACCOUNT, HoldingsInputs, NetWorthWithHoldings
from ledgerlens.plans.prices import RefreshInputs
from ledgerlens.session import reuse
from ledgerlens.sources import workbook as wb
from ledgerlens.sources.tables import (
    read_accounts,
    read_ledger,
    read_trades,
    read_workbook_cells,
)
from ledgerlens.sources.parts import PartTable

A = "account_id"


def _out(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def write_account_registry(spark: SparkSession, root: str, out: str) -> None:
    bal.account_registry(read_accounts(spark, root)).write.mode("overwrite").parquet(_out(out, "account_registry"))


def write_balance_tables(spark: SparkSession, root: str, out: str) -> None:
    """The daily balances table and the daily totals table, clustered by portfolio and sorted by date."""
    x = balance_queries.BalanceInputs(spark, root)
    daily = bal.daily_account_balances(x.winners, x.listed, x.bounds)
    daily.repartition(P).sortWithinPartitions(P, A, "date").write.mode("overwrite").parquet(_out(out, "daily_balances"))
    totals = bal.daily_net_worth(x.winners, x.bounds)
    totals.repartition(P).sortWithinPartitions(P, "date").write.mode("overwrite").parquet(_out(out, "daily_totals"))


def quarantine_ledger(spark: SparkSession, root: str, out: str) -> None:
    """Split the ledger into clean rows and rows with a problem (with their reasons)."""
    ledger = read_ledger(spark, root)
    listed = bal.listed_accounts(read_accounts(spark, root))
    problems = balance_queries.ledger_problems(ledger, listed)
    row_problems = problems.where(F.col("row_seq").isNotNull())
    reasons = row_problems.groupBy("row_seq").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    rows = ledger.distinct()
    rows.join(reasons, "row_seq", "left_anti").write.mode("overwrite").parquet(_out(out, "ledger_clean"))
    rows.join(reasons, "row_seq").write.mode("overwrite").parquet(_out(out, "ledger_quarantine"))
    problems.where(F.col("reason") == "no_rows").write.mode("overwrite").parquet(_out(out, "accounts_without_rows"))


def quarantine_trades(spark: SparkSession, root: str, out: str) -> None:
    """Split the trades into usable trades and rejected trades (with their reasons)."""
    trades = read_trades(spark, root)
    hold.usable_trades(trades, columns=None).write.mode("overwrite").parquet(_out(out, "trades_usable"))
    reasons = hold.reject_reasons(trades).groupBy("row_seq").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    hold.unique_trades(trades).join(reasons, "row_seq").write.mode("overwrite").parquet(_out(out, "trades_rejected"))


def write_holdings_history(spark: SparkSession, root: str, out: str) -> None:
    """The holdings history table and its CSV export with a header."""
    spans = HoldingsInputs.read(spark, root).spans().repartition(P)
    hist = hold.daily_holdings(spans).sortWithinPartitions(P, "isin", "date")
    hist.write.mode("overwrite").parquet(_out(out, "holdings_history"))
    hist.write.mode("overwrite").option("header", True).csv(_out(out, "holdings_history_csv"))


def append_holdings_account(spark: SparkSession, root: str, out: str) -> None:
    """The account list and ledger with the ``Holdings`` account and its daily cost rows appended."""
    x = NetWorthWithHoldings.read(spark, root)
    holding_accounts = x.holding_days.select(
        P,
        F.lit(HOLDINGS_ACCOUNT).alias(A),
        F.lit(None).cast("bigint").alias("account_seq"),
        F.lit(None).cast("string").alias("bank"),
        F.lit(None).cast("string").alias("account_number"),
        F.lit("Investment").alias("type"),
        F.lit("GBP").alias("currency"),
        F.lit("Active").alias("status"),
    )
    last_seq = x.accounts.groupBy(P).agg(F.max("account_seq").alias("_m"))
    holding_accounts = (
        holding_accounts.join(last_seq, P, "left")
        .withColumn("account_seq", F.coalesce(F.col("_m"), F.lit(0)) + 1)
        .drop("_m")
    )
    x.accounts.unionByName(holding_accounts).write.mode("overwrite").parquet(_out(out, "accounts_with_holdings"))
    # Own row numbers below all others, so that copies can still be told by them.
    rows = x.daily_costs().select(
        P, A, (-F.abs(F.xxhash64(P, "date"))).alias("row_seq"), "date", "transaction_number", "balance", F.col("date").cast("timestamp").alias("entered_at")
    )
    read_ledger(spark, root).unionByName(rows).write.mode("overwrite").parquet(
        _out(out, "ledger_with_holdings")
    )


def price_cache_table(spark: SparkSession, cache_root: str) -> PartTable:
    """The stored price cache, in months."""
    return PartTable(spark, cache_root, 12 * F.year("date") + F.month("date"))


def refresh_price_cache(spark: SparkSession, root: str, cache_root: str, as_of: str = "2025-12-31", max_gap_days: int = 7) -> int | None:
    """One refresh of the shared price cache, which writes only the months with new rows.

    The base is the cache stored under ``cache_root`` (the data folder's
    ``price_cache`` table on the first run).  Nothing is written when the refresh
    has no new rows.  Returns the number of the refresh, or None.
    """
    table = price_cache_table(spark, cache_root)
    stored = table.read()
    x = RefreshInputs(spark, root, as_of, max_gap_days, cache=stored)
    if x.missing().isEmpty():
        return None
    fetched, dead = x.fetched(), reuse(x.tombstones())
    if stored is None:
        months = table.parts_of(x.cache.select("date").union(fetched.select("date")).union(dead.select("date")))
        old = x.cache
    else:
        months = reuse(table.parts_of(fetched.select("date").union(dead.select("date"))))
        old = table.read(months)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    merged = px.upsert(hold.current_cache(old, stamped=True), fetched, dead)
    merged = merged.withColumn("written_at", F.coalesce("written_at", F.lit(now).cast("timestamp")))
    return table.replace(merged, months, metadata={"refreshed_at": now.isoformat()})


def load_workbooks(spark: SparkSession, root: str, out: str) -> None:
    """Typed tables from uploaded workbook cells, with quarantines and a problem report."""
    cells = read_workbook_cells(spark, root)
    headers = wb.header_names(cells)
    accounts = wb.load_accounts(cells, headers)
    accounts.write.mode("overwrite").parquet(_out(out, "accounts"))
    wb.rejected_sheets(headers).where(F.col("sheet") == wb.ACCOUNTS_SHEET).write.mode("overwrite").parquet(
        _out(out, "rejected_account_sheets")
    )
    ledger = wb.load_ledger(cells, accounts, headers)
    ledger.where("valid").drop("valid").write.mode("overwrite").parquet(_out(out, "ledger"))
    bad = ledger.where(~F.col("valid")).select("book_id", F.col("account_id").alias("sheet"), "row_num")
    raw = wb.unique_cells(cells).join(bad, ["book_id", "sheet", "row_num"], "left_semi")
    raw.write.mode("overwrite").parquet(_out(out, "ledger_quarantine_cells"))
    report = wb.validation_report(cells)
    report.where(F.col("reason") == "missing_sheet").write.mode("overwrite").parquet(_out(out, "missing_sheets"))
    report.write.mode("overwrite").parquet(_out(out, "validation_report"))
    trades = wb.load_trades(cells, headers)
    trades.where("valid").drop("valid").write.mode("overwrite").parquet(_out(out, "trades"))
    trades.where(~F.col("valid")).write.mode("overwrite").parquet(_out(out, "trades_quarantine"))


def write_exports(spark: SparkSession, root: str, out: str) -> None:
    """Per-portfolio wide CSV files of balances and holdings, and the batch report files."""
    exports.write_lines(exports.balances_wide_export(spark, root), _out(out, "balances_wide"))
    exports.write_lines(exports.holdings_wide_export(spark, root), _out(out, "holdings_wide"))
    exports.batch_report(spark, root).write.mode("overwrite").partitionBy("report").option("header", True).csv(
        _out(out, "batch_report")
    )


def write_all(spark: SparkSession, root: str, out: str) -> None:
    """Every batch job over one data folder."""
    write_account_registry(spark, root, out)
    write_balance_tables(spark, root, out)
    quarantine_ledger(spark, root, out)
    quarantine_trades(spark, root, out)
    write_holdings_history(spark, root, out)
    append_holdings_account(spark, root, out)
    load_workbooks(spark, root, out)
    write_exports(spark, root, out)


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(_out(out, name))
