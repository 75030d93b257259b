"""The table-writing jobs: every output is written and quarantines split their input exactly."""

import os

from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sources.tables import read_ledger, read_trades, read_workbook_cells

OUTPUTS = [
    "account_registry", "daily_balances", "daily_totals", "ledger_clean", "ledger_quarantine",
    "accounts_without_rows", "trades_usable", "trades_rejected", "holdings_history", "holdings_history_csv",
    "accounts_with_holdings", "ledger_with_holdings", "accounts", "ledger", "ledger_quarantine_cells",
    "missing_sheets", "validation_report", "trades", "trades_quarantine", "balances_wide", "holdings_wide",
    "batch_report",
]


def test_write_all(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "out")
    jobs.write_all(spark, root, out)
    assert all(os.path.isdir(os.path.join(out, name)) for name in OUTPUTS)

    ledger_rows = read_ledger(spark, root).select("row_seq").distinct().count()
    clean = jobs.read_output(spark, out, "ledger_clean").count()
    quarantined = jobs.read_output(spark, out, "ledger_quarantine")
    assert clean + quarantined.count() == ledger_rows
    assert quarantined.where(F.size("reasons") == 0).count() == 0

    trade_rows = read_trades(spark, root).select("row_seq").distinct().count()
    usable = jobs.read_output(spark, out, "trades_usable").count()
    rejected = jobs.read_output(spark, out, "trades_rejected").count()
    assert usable + rejected == trade_rows

    loaded = jobs.read_output(spark, out, "ledger").count()
    held_back = jobs.read_output(spark, out, "ledger_quarantine_cells").select("book_id", "sheet", "row_num").distinct().count()
    from ledgerlens.sources import workbook as wb

    cells = read_workbook_cells(spark, root)
    all_rows = wb.load_ledger(cells, wb.load_accounts(cells)).count()
    assert loaded + held_back == all_rows

    csv = spark.read.option("header", True).csv(os.path.join(out, "holdings_history_csv"))
    assert csv.count() == jobs.read_output(spark, out, "holdings_history").count()
    assert csv.columns == ["portfolio_id", "isin", "date", "shares", "invested", "price", "valuation", "unrealized"]
