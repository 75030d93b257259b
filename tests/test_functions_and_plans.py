"""Column functions, plan shape checks, partition invariance and table versioning."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import parse_day, plain_number, snake_case, whole_money
from ledgerlens.plans import balances, holdings, jobs, prices, risk, workbook
from ledgerlens.sources.versioned import VersionedTable


def test_snake_case(spark):
    headers = ["Account ID", "Balance (£)", "2024 Total", "AccountID", "Número", "£", "Account-ID", " Bank "]
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    got = [r[0] for r in df.select(snake_case("h")).collect()]
    assert got == ["account_id", "balance", "col_2024_total", "accountid", "n_mero", "", "account_id", "bank"]


def test_parse_day(spark):
    cells = [
        ("text", "03/04/2024", dt.date(2024, 4, 3)),
        ("text", "3/4/2024", dt.date(2024, 4, 3)),
        ("text", "31/02/2024", None),
        ("text", "2019-01-16T09:30:00+01:00", dt.date(2019, 1, 16)),
        ("text", "2019-01-16", dt.date(2019, 1, 16)),
        ("text", "n/a", None),
        ("date", "2019-01-01 00:00:00", dt.date(2019, 1, 1)),
        ("number", "43831", None),
    ]
    df = spark.createDataFrame([(k, v) for k, v, _ in cells], "kind string, value string")
    got = [r[0] for r in df.select(parse_day("value", "kind")).collect()]
    assert got == [want for _, _, want in cells]


def test_plain_number(spark):
    values = ["12.5", "-3", "+0.25", ".5", "abc", "1,234.50", "1e5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(plain_number("v")).collect()]
    assert got == [12.5, -3.0, 0.25, 0.5, None, None, None, None]


def test_whole_money(spark):
    df = spark.createDataFrame([(1234567.5,), (-1234.0,), (2.5,), (-0.4,), (None,)], "x double")
    got = [r[0] for r in df.select(whole_money("x")).collect()]
    assert got == ["£1,234,568", "£-1,234", "£2", "£0", None]


PLAN_QUERIES = [
    balances.daily_account_balances,
    balances.daily_net_worth,
    balances.monthly_net_worth_change,
    balances.rolling_balances,
    holdings.average_cost_basis,
    holdings.holdings_valuation_history,
    holdings.portfolio_summary,
    prices.required_price_dates,
    prices.price_cache_upsert,
    risk.daily_log_returns,
    workbook.workbook_ledger_load,
]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_plan_shape(spark, data_dir, query):
    plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    # Every window is partitioned: Spark prints the partition spec as the second list.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), plan


def test_scan_prunes_and_pushes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = balances.late_observation_report(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(date)" in plan
    assert "transaction_number" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_results_ignore_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in balances.daily_net_worth(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in balances.daily_net_worth(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_portfolios_are_independent(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first = spark.read.parquet(os.path.join(root, "ledger.parquet")).select("portfolio_id").first()[0]
    one = str(tmp_path / "one")
    for name in ("accounts", "ledger", "trades"):
        t = spark.read.parquet(os.path.join(root, f"{name}.parquet")).where(F.col("portfolio_id") == first)
        t.write.parquet(os.path.join(one, f"{name}.parquet"))
    for name in ("quotes", "fx_rates", "price_cache", "listings", "workbook_cells"):
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).write.parquet(os.path.join(one, f"{name}.parquet"))
    full = holdings.net_worth_with_holdings(spark, root).where(F.col("portfolio_id") == first)
    alone = holdings.net_worth_with_holdings(spark, one)
    assert sorted(tuple(r) for r in full.collect()) == sorted(tuple(r) for r in alone.collect())


def test_monthly_changes_telescope(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    changes = balances.monthly_net_worth_change(spark, root)
    per = changes.groupBy("portfolio_id").agg(
        F.sum(F.col("monthly_diff").cast("decimal(38,10)")).alias("s"),
        F.max_by("monthly_total", F.struct("year", "month")).alias("last"),
        F.min_by(F.col("monthly_total") - F.col("monthly_diff"), F.struct("year", "month")).alias("first"),
    )
    for r in per.collect():
        assert float(r["s"]) == pytest.approx(r["last"] - r["first"], abs=1e-6)


def test_versioned_table_commits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest() is None and table.read() is None
    v0 = table.write(spark.range(3).toDF("x"), metadata={"note": "first"})
    v1 = table.write(spark.range(5).toDF("x"))
    assert (v0, v1) == (0, 1)
    assert table.read().count() == 5 and table.read(0).count() == 3
    assert table.metadata(0)["note"] == "first"
    # An uncommitted folder (a stopped writer) is ignored and overwritten by the next write.
    spark.range(9).toDF("x").write.parquet(table.path(2))
    assert table.latest() == 1
    assert table.write(spark.range(7).toDF("x")) == 2 and table.read().count() == 7


def test_price_refresh_law(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    cache_root = str(tmp_path / "cache")
    assert jobs.refresh_price_cache(spark, root, cache_root) == 0
    stored = spark.read.parquet(f"{root}/price_cache.parquet").groupBy("isin", "date").agg(F.max("written_at").alias("was"))
    kept = jobs.price_cache_table(spark, cache_root).read().join(stored, ["isin", "date"]).where("close IS NOT NULL")
    assert kept.where("written_at = was").count() > 0.9 * kept.count() > 0  # fetched blocks may replace a few
    refreshed = jobs.price_cache_table(spark, cache_root).read()
    inputs = prices.RefreshInputs(spark, root)
    from ledgerlens.operators import prices as px

    assert px.missing_dates(inputs.required(), refreshed).count() == 0
    assert jobs.refresh_price_cache(spark, root, cache_root) is None


def test_series_helpers(spark):
    from ledgerlens.operators.series import dedupe_last, fill_gaps, latest_rows, slice_dates

    df = spark.createDataFrame(
        [("a", dt.date(2024, 1, d), v) for d, v in [(1, None), (2, 5.0), (3, None), (4, 7.0), (5, None)]],
        "k string, date date, v double",
    )
    fwd = [r["v"] for r in fill_gaps(df, ["k"], "date", ["v"]).orderBy("date").collect()]
    bwd = [r["v"] for r in fill_gaps(df, ["k"], "date", ["v"], "backward").orderBy("date").collect()]
    assert fwd == [None, 5.0, 5.0, 7.0, 7.0]
    assert bwd == [5.0, 5.0, 7.0, 7.0, None]
    last = dedupe_last(df, ["k"], [F.col("date")]).collect()
    assert [(r["date"].day, r["v"]) for r in last] == [(5, None)]
    top = latest_rows(df, ["k"], 2).orderBy("rank").collect()
    assert [(r["date"].day, r["rank"]) for r in top] == [(5, 1), (4, 2)]
    assert slice_dates(df, "2024-01-02", "2024-01-04").count() == 3
