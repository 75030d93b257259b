"""Reports for tax, statements, allocation over time and uploaded workbooks, on cases worked out by hand."""

import os

import pytest

from ledgerlens.operators import holdings as hold
from ledgerlens.plans import balances, holdings, workbook
from tables import d, ts, write_tables

P = "portfolio_id"
ENTERED = ts("2024-06-01 00:00:00")


def plain(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def test_holdings_on_wanted_days_equal_the_history(spark, data_dir):
    x = holdings.HoldingsInputs.read(spark, os.path.join(data_dir, "odd"))
    history = x.history()
    wanted = history.select(P, "date").where("day(date) in (1, 15, 31)").distinct()
    expected = history.join(wanted, [P, "date"]).select(history.columns).collect()
    found = x.on(wanted).collect()
    assert len(found) == len(expected) > 0
    key = lambda row: tuple(row)[:3]
    for one, other in zip(sorted(found, key=key), sorted(expected, key=key)):
        assert key(one) == key(other)
        assert tuple(one)[3:] == pytest.approx(tuple(other)[3:], abs=1e-6)


def test_price_is_taken_from_the_next_known_day(spark):
    day = "portfolio_id bigint, row_seq bigint, date date, isin string, shares double, price double"
    # A sale without a price comes first, so nothing is known until the purchase.
    trades = spark.createDataFrame([(1, 1, d("2024-01-01"), "X", -1.0, None), (1, 2, d("2024-01-10"), "X", 3.0, 7.0)], day)
    stored = "isin string, date date, close double, written_at timestamp"
    wanted = spark.createDataFrame([(1, d("2024-01-05"))], "portfolio_id bigint, date date")
    for prices, price in [([], 7.0), ([("X", d("2024-01-08"), 6.0, ENTERED)], 6.0), ([("X", d("2024-01-12"), 6.0, ENTERED)], 7.0)]:
        x = holdings.HoldingsInputs(trades, spark.createDataFrame(prices, stored), "2024-01-31")
        assert [row.price for row in x.on(wanted).collect()] == [price]
        assert [row.price for row in x.history().where("date = '2024-01-05'").collect()] == [price]


def test_realized_gains_follow_average_cost_and_tax_years(spark):
    schema = "portfolio_id bigint, row_seq bigint, date date, isin string, shares double, price double"
    trades = [
        (1, 1, d("2024-01-01"), "X", 10.0, 2.0),
        (1, 2, d("2024-01-02"), "X", 10.0, 4.0),
        (1, 3, d("2024-04-05"), "X", -5.0, 10.0),
        (1, 4, d("2024-04-06"), "X", -5.0, None),
        (1, 5, d("2024-04-07"), "X", -20.0, 5.0),
        (1, 6, d("2024-04-08"), "X", -1.0, 5.0),
    ]
    assert plain(hold.realized_gains(spark.createDataFrame(trades, schema)), "tax_year") == [
        (1, "X", 2023, 1, 0, 50.0, 15.0, 35.0),
        (1, "X", 2024, 1, 1, 50.0, 30.0, 20.0),
    ]


def test_statements_cover_active_debts_only(spark, tmp_path):
    tables = {
        "accounts": [
            (1, "card", 1, None, None, "Credit Card", "GBP", "Active"),
            (1, "old", 2, None, None, "Loan", "GBP", "Closed"),
            (1, "cash", 3, None, None, "Current", "GBP", "Active"),
        ],
        "ledger": [
            (1, "card", 1, d("2024-01-31"), 1.0, -10.0, ENTERED),
            (1, "card", 2, d("2024-02-02"), 1.0, 5.0, ENTERED),
            (1, "cash", 3, d("2024-01-30"), 1.0, 9.0, ENTERED),
            (1, "old", 4, d("2024-02-04"), 1.0, -9.0, ENTERED),
        ],
    }
    root = write_tables(spark, str(tmp_path), tables)
    assert plain(balances.monthly_account_statements(spark, root), "month_end") == [
        (1, "card", d("2024-01-31"), 0.0, -10.0, -10.0, 0.0, -5.0, 1),
        (1, "card", d("2024-02-29"), -10.0, 5.0, -10.0, 5.0, 1.25, 1),
    ]


def test_allocation_history_holds_the_tree_of_each_month(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    months = holdings.monthly_allocation_history(spark, root)
    tree = holdings.allocation_tree(spark, root)
    columns = [P, "month_end", "id", "parent", "value"]
    latest = months.join(tree.select(P, "month_end").distinct(), [P, "month_end"], "left_semi")
    assert plain(latest.select(columns), *columns[:3]) == plain(tree.select(columns), *columns[:3])


def sheet(book, name, *rows):
    """Cells of a sheet whose values are all text but dates and numbers."""
    kinds = {str: "text", float: "number"}
    return [(book, name, i, j, kinds[type(v)], str(v)) for i, row in enumerate(rows) for j, v in enumerate(row) if v is not None]


def test_workbooks_are_accepted_whole_and_valued(spark, tmp_path):
    accounts = ("Account ID", "Bank", "Type", "Currency", "Status")
    ledger = ("Date", "Transaction Number", "Balance")
    cells = [
        *sheet(1, "Accounts", accounts, ("a", "Bank", "Current", "GBP", "Active")),
        *sheet(1, "a", ledger, ("01/03/2023", 1.0, 100.0), ("01/02/2024", 2.0, -1000.0), ("01/02/2025", 3.0, 7.0)),
        *sheet(1, "Holdings", ("Date", "ISIN", "Ticker", "Full Name", "Shares", "Price"), ("01/06/2024", "X", "T", "Name", 10.0, 20.0)),
        *sheet(2, "Accounts", accounts, ("a", "Bank", "Current", "GBP", "Active"), ("b", "Bank", "Current", "GBP", "Active")),
        *sheet(2, "a", ledger, ("01/03/2023", 1.0, 500.0), ("never", 2.0, 3.0)),
    ]
    tables = {"workbook_cells": cells, "price_cache": [("X", d("2024-07-01"), 25.0, ENTERED)]}
    root = write_tables(spark, str(tmp_path), tables)
    assert plain(workbook.workbook_intake(spark, root), "book_id", "account_id") == [
        (1, "a", 0, 3, True),
        (2, "a", 1, 2, False),
        (2, "b", 1, 0, False),
    ]
    assert plain(workbook.workbook_dashboard(spark, root), "book_id") == [
        (1, -800.0, 1000.0, -900.0, 50.0, "£-0.8k"),
        (2, 500.0, 0.0, 0.0, None, "£0.5k"),
    ]
