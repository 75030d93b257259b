"""Streaming and incremental jobs on small landed files, with a stop and a resume."""

import os

from pyspark.sql import functions as F

from ledgerlens.operators import balances as bal
from ledgerlens.streaming import incremental
from tables import SCHEMAS, d, ts

P, A = "portfolio_id", "account_id"

# Rows land in two files; the second holds a late row that beats an earlier
# winner, a copy of an earlier row and a row for a new day.
FIRST = [
    (1, "A", 1, d("2024-01-01"), 1.0, 100.0, ts("2024-01-01 10:00:00")),
    (1, "A", 2, d("2024-01-01"), 2.0, 110.0, ts("2024-01-01 11:00:00")),
    (1, "B", 3, d("2024-01-02"), 1.0, -5.0, ts("2024-01-02 09:00:00")),
    (2, "C", 4, d("2024-01-03"), None, 7.0, ts("2024-01-03 09:00:00")),
]
SECOND = [
    (1, "A", 5, d("2024-01-01"), 3.0, 130.0, ts("2024-03-01 08:00:00")),
    (1, "B", 3, d("2024-01-02"), 1.0, -5.0, ts("2024-01-02 09:00:00")),
    (1, "A", 6, d("2024-01-04"), 4.0, float("nan"), ts("2024-03-02 08:00:00")),
    (2, "C", 7, d("2024-01-05"), 1.0, 9.0, ts("2024-03-03 08:00:00")),
]
ACCOUNTS = [(1, "A", 1, None, None, "Current", "GBP", "Active"), (1, "B", 2, None, None, "Loan", "GBP", "Active"), (2, "C", 1, None, None, "Current", "MXN", "Active")]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["ledger"]).coalesce(1).write.parquet(os.path.join(folder, name))


def _batch(spark, rows, fn):
    return sorted(tuple(r) for r in fn(spark.createDataFrame(rows, SCHEMAS["ledger"])).collect())


def test_incremental_refresh_recomputes_changed_portfolios(spark, tmp_path):
    state = str(tmp_path / "state")
    accounts = spark.createDataFrame(ACCOUNTS, SCHEMAS["accounts"])
    first = spark.createDataFrame(FIRST, SCHEMAS["ledger"])
    full = spark.createDataFrame(FIRST + SECOND, SCHEMAS["ledger"]).withColumn("balance", F.nanvl("balance", F.lit(None).cast("double")))
    assert incremental.refresh_daily_balances(spark, first, accounts, state) == 0
    assert incremental.refresh_daily_balances(spark, full, accounts, state) == 1
    got = sorted(tuple(r) for r in incremental.current_daily_balances(spark, state).collect())
    winners = bal.listed_winners(full, accounts)
    want = sorted(tuple(r) for r in bal.daily_account_balances(winners, bal.listed_accounts(accounts), bal.date_bounds(winners)).collect())
    assert got == want
    # Nothing new: a rerun writes the same table again.
    assert incremental.refresh_daily_balances(spark, full, accounts, state) == 2
    assert sorted(tuple(r) for r in incremental.current_daily_balances(spark, state).collect()) == want
