"""Tables whose jobs replace only the parts that changed."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import balances as bal
from ledgerlens.operators import holdings as hold
from ledgerlens.plans import jobs
from ledgerlens.sources.parts import PartTable
from ledgerlens.streaming import incremental
from tables import SCHEMAS, d, ts, write_tables


def files(folder):
    """The data files under a folder, with the time of their last change."""
    found = {}
    for base, _, names in os.walk(folder):
        found |= {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns for name in names if name.endswith(".parquet")}
    return found


@pytest.fixture
def table(spark, tmp_path):
    return PartTable(spark, str(tmp_path / "table"), F.col("k") % 10)


def rows(spark, *values):
    return spark.createDataFrame(list(values), "k bigint, v string")


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_other_parts_keep_their_files(spark, table):
    assert table.read() is None
    first = rows(spark, (1, "a"), (11, "b"), (2, "c"), (3, None))
    assert table.replace(first, table.parts_of(first)) == 0
    before = files(table.path)
    some = rows(spark, (1, "new"))
    assert table.replace(some, table.parts_of(rows(spark, (1, ""), (3, ""))), {"note": "x"}) == 1
    assert content(table) == [(1, "new"), (2, "c")]  # part 3 is empty now
    after = files(table.path)
    assert {path.split("part=")[1][0] for path in before.keys() & after.keys()} == {"2"}
    assert table.metadata()["note"] == "x"
    assert content_of(table, rows(spark, (12, ""))) == [(2, "c")]


def content_of(table, some):
    return sorted(map(tuple, table.read(table.parts_of(some)).collect()))


def test_a_stopped_change_is_finished_by_the_next_reader(spark, table, monkeypatch):
    first = rows(spark, (1, "a"), (2, "b"))
    table.replace(first, table.parts_of(first))

    def stop(self):
        raise RuntimeError("stopped")

    change = rows(spark, (1, "c"))
    with monkeypatch.context() as patch:
        patch.setattr(PartTable, "_apply", stop)
        with pytest.raises(RuntimeError):
            table.replace(change, table.parts_of(change))
    # What a stop in the middle of the overwrite leaves: the part's files are gone.
    for path in files(table.path):
        if "part=1" in path:
            os.remove(path)
    assert content(table) == [(1, "c"), (2, "b")]
    assert content(table) == [(1, "c"), (2, "b")]


def test_refresh_writes_the_bucket_of_the_changed_portfolio(spark, tmp_path):
    ledger = [(p, "A", p, d("2024-01-01"), 1.0, 10.0 * p, ts("2024-01-01 10:00")) for p in range(1, 30)]
    accounts = spark.createDataFrame([(p, "A", 1, None, None, "Current", "GBP", "Active") for p in range(1, 30)], SCHEMAS["accounts"])
    state = str(tmp_path / "state")
    incremental.refresh_daily_balances(spark, spark.createDataFrame(ledger, SCHEMAS["ledger"]), accounts, state)
    before = files(f"{state}/daily_balances/rows")
    ledger.append((7, "A", 100, d("2024-01-03"), 1.0, 5.0, ts("2024-01-03 10:00")))
    full = spark.createDataFrame(ledger, SCHEMAS["ledger"])
    incremental.refresh_daily_balances(spark, full, accounts, state)
    after = files(f"{state}/daily_balances/rows")
    changed = {path.split("part=")[1].split("/")[0] for path in after.items() - before.items() for path in path[:1]}
    bucket = spark.createDataFrame([(7,)], "portfolio_id bigint").select(F.pmod(F.xxhash64("portfolio_id"), F.lit(incremental.BUCKETS))).first()[0]
    assert changed == {str(bucket)} and len(before) > 10
    winners = bal.listed_winners(full, accounts)
    want = bal.daily_account_balances(winners, bal.listed_accounts(accounts), bal.date_bounds(winners))
    assert sorted(incremental.current_daily_balances(spark, state).collect()) == sorted(want.collect())


def test_price_refresh_writes_the_months_with_new_days(spark, tmp_path):
    """The security is sold in March; a purchase in June then needs prices for June only."""
    first = [(1, 1, d("2024-01-10"), "X", "T", "Name", 5.0, 10.0), (1, 2, d("2024-03-05"), "X", "T", "Name", -5.0, 11.0)]
    quotes = [("primary", "T", d(f"2024-{month}-11"), 10.0, None, "GBP", ts("2024-07-01 00:00")) for month in ("01", "02", "06")]
    root = write_tables(spark, str(tmp_path / "a"), {"trades": first, "quotes": quotes})
    store = str(tmp_path / "cache")
    assert jobs.refresh_price_cache(spark, root, store) == 0
    assert jobs.refresh_price_cache(spark, root, store) is None
    table = jobs.price_cache_table(spark, store)
    before = files(table.path)
    later = [(1, 3, d("2024-06-10"), "X", "T", "Name", 1.0, 12.0), (1, 4, d("2024-06-12"), "X", "T", "Name", -1.0, 12.0)]
    root = write_tables(spark, str(tmp_path / "b"), {"trades": first + later, "quotes": quotes})
    assert jobs.refresh_price_cache(spark, root, store) == 1
    assert {path.split("part=")[1].split("/")[0] for path in files(table.path).keys() - before.keys()} == {str(12 * 2024 + 6)}
    stored = {(str(r["date"]), r["close"]) for r in table.read().where("date >= '2024-06-01'").collect()}
    assert stored == {("2024-06-10", None), ("2024-06-11", 10.0), ("2024-06-12", None)}


def test_tiny_holdings_are_active(spark):
    """0.1 + 0.2 - 0.3 is exactly 0; 1e-11 shares are still a holding."""
    trades = [(1, k, d("2024-01-01"), "X", ticker, None, shares, 1.0) for k, (ticker, shares) in enumerate([("A", 0.1), ("A", 0.2), ("A", -0.3), ("B", 1e-11)])]
    found = hold.active_tickers(spark.createDataFrame(trades, SCHEMAS["trades"])).collect()
    assert [tuple(r) for r in found] == [(1, "B", 1e-11)]
