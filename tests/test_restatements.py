"""Month-end totals as first reported and as known later, worked out by hand."""

from ledgerlens.plans import balances
from tables import d, ts, write_tables

LISTED = [(1, "A", 1, None, None, None, "GBP", "Active"), (1, "B", 2, None, None, None, "GBP", "Closed"), (1, "C", 3, None, None, None, "GBP", "Active")]


def row(account, seq, date, number, balance, entered):
    return (1, account, seq, d(date), number, balance, ts(entered + "+00:00"))


def restated(spark, tmp_path, ledger):
    root = write_tables(spark, str(tmp_path), {"accounts": LISTED, "ledger": ledger})
    return {str(r["month_end"])[:7]: tuple(r)[2:] for r in balances.net_worth_restatements(spark, root).collect()}


def test_late_rows(spark, tmp_path):
    found = restated(spark, tmp_path, [
        row("A", 1, "2024-01-10", 1.0, 100.0, "2024-01-10 12:00"),
        row("A", 2, "2024-01-20", 2.0, 150.0, "2024-03-05 00:00"),  # known from March on
        row("A", 3, "2024-02-10", 3.0, 170.0, "2024-03-07 23:59"),  # the last moment for February
        row("B", 4, "2024-02-01", 1.0, 40.0, "2024-03-08 00:00"),  # just too late for it
        row("B", 5, "2024-04-02", 2.0, 10.0, "2024-04-02 09:00"),
        row("X", 6, "2023-01-01", 1.0, 999.0, "2024-04-02 09:00"),  # not listed
    ])
    assert found == {
        "2024-01": (100.0, 150.0, 50.0, 1),
        "2024-02": (170.0, 210.0, 40.0, 1),
        "2024-03": (210.0, 210.0, 0.0, 0),
        "2024-04": (180.0, 180.0, 0.0, 0),
    }


def test_a_later_row_takes_a_balance_back(spark, tmp_path):
    """The day's new last observation has no balance, so the day before counts again."""
    found = restated(spark, tmp_path, [
        row("A", 1, "2024-01-10", 1.0, 100.0, "2024-01-10 12:00"),
        row("A", 2, "2024-01-20", 2.0, 150.0, "2024-01-20 12:00"),
        row("A", 3, "2024-01-20", 9.0, None, "2024-03-20 12:00"),
        row("A", 4, "2024-01-20", 1.0, 777.0, "2024-02-20 12:00"),  # late, but never the day's last
        row("C", 5, "2024-03-31", 1.0, -5.0, "2025-01-01 12:00"),
    ])
    assert found == {"2024-01": (150.0, 100.0, -50.0, 1), "2024-02": (150.0, 100.0, -50.0, 1), "2024-03": (100.0, 95.0, -5.0, 1)}


def test_final_totals_are_the_daily_ones(spark, data_dir):
    root = f"{data_dir}/odd"
    daily = {(r["portfolio_id"], r["date"]): r["total"] for r in balances.daily_net_worth(spark, root).collect()}
    last = {}
    for portfolio, date in daily:
        key = (portfolio, date.year, date.month)
        last[key] = max(last.get(key, date), date)
    rows = balances.net_worth_restatements(spark, root).collect()
    assert {(r["portfolio_id"], r["month_end"].year, r["month_end"].month): r["final_total"] for r in rows} == {key: daily[key[0], date] for key, date in last.items()}
