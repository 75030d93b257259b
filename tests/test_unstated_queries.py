"""Queries whose result SQL cannot state exactly, checked by brute force or round trip."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import balances, exports, prices


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_net_worth_quantiles_rank_tolerance(spark, root):
    got = {r["month_end"]: r for r in balances.net_worth_quantiles(spark, root).collect()}
    totals = balances.month_end_balances(spark, root, "1900-01-01", "2999-12-31").where(F.col("account_id").isNull())
    by_month = {}
    for r in totals.collect():
        by_month.setdefault(r["month_end"], []).append(r["balance"])
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month]["portfolios"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[month][col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_balances_wide_export_round_trip(spark, root):
    lines = exports.balances_wide_export(spark, root).collect()
    by_portfolio = {}
    for r in lines:
        by_portfolio.setdefault(r["portfolio_id"], []).append((r["line_no"], r["line"]))
    parsed = {}
    for pid, rows in by_portfolio.items():
        rows.sort()
        header = rows[0][1].split(",")
        assert header[0] == "date" and header[-1] == "total"
        for _, line in rows[1:]:
            cells = line.split(",")
            for acct, cell in zip(header[1:-1], cells[1:-1]):
                parsed[(pid, acct, cells[0])] = float(cell)
            parsed[(pid, None, cells[0])] = float(cells[-1])
    daily = balances.daily_account_balances(spark, root).collect()
    totals = balances.daily_net_worth(spark, root).collect()
    want = {(r["portfolio_id"], r["account_id"], str(r["date"])): r["balance"] for r in daily}
    want.update({(r["portfolio_id"], None, str(r["date"])): r["total"] for r in totals})
    assert parsed.keys() == want.keys()
    assert all(parsed[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_batch_report_parts(spark, root):
    report = exports.batch_report(spark, root)
    smooth = {(r["portfolio_id"], r["date"]): (r["value"], r["smoothed"]) for r in report.where("report = 'smoothed_total'").collect()}
    want = {(r["portfolio_id"], r["date"]): (r["total"], r["mean14"]) for r in balances.report_rolling_total(spark, root).collect()}
    assert smooth.keys() == want.keys()
    assert all(smooth[k] == pytest.approx(want[k]) for k in want)
    bars = report.where("report = 'month_end_bars'").count()
    assert bars == balances.month_end_balances(spark, root).count()


def test_refresh_summary_adds_up(spark, root):
    summary = prices.price_cache_refresh(spark, root).collect()
    x = prices.RefreshInputs(spark, root)
    assert sum(r["missing_days"] for r in summary) == x.missing().count()
    assert sum(r["blocks"] for r in summary) == x.blocks().count()
    assert sum(r["tombstones"] for r in summary) == x.tombstones().count()
    fetched = x.fetched()
    assert sum(r["primary_days"] + r["secondary_days"] for r in summary) == fetched.join(x.missing(), ["isin"], "left_semi").count()


def test_account_chart_series_is_the_active_slice(spark, root):
    from ledgerlens.plans import holdings

    got = {(r["portfolio_id"], r["account_id"], r["date"]): r for r in balances.account_chart_series(spark, root).collect()}
    ranges = {(r["portfolio_id"], r["account_id"]): (r["start_date"], r["end_date"]) for r in balances.active_chart_range(spark, root).collect()}
    roll = balances.rolling_balances(spark, root).where(F.col("account_id").isNotNull()).collect()
    want = {(r["portfolio_id"], r["account_id"], r["date"]): r for r in roll if ranges[(r["portfolio_id"], r["account_id"])][0] <= r["date"] <= ranges[(r["portfolio_id"], r["account_id"])][1]}
    assert got.keys() == want.keys()
    assert all(got[k]["mean"] == pytest.approx(want[k]["mean"]) for k in want)
    assert all(" " not in r["file_name"] and "/" not in r["file_name"] for r in got.values())


def test_security_month_end_positions(spark, root):
    from ledgerlens.plans import holdings

    got = holdings.security_month_end_positions(spark, root)
    hist = holdings.holdings_valuation_history(spark, root)
    month_last = hist.groupBy("portfolio_id", "isin", F.last_day("date").alias("month_end")).agg(F.max("date").alias("date"))
    want = hist.join(month_last, ["portfolio_id", "isin", "date"])
    assert got.count() == want.count()
    g = {(r["portfolio_id"], r["isin"], r["month_end"]): r["valuation"] for r in got.collect()}
    w = {(r["portfolio_id"], r["isin"], r["month_end"]): r["valuation"] for r in want.collect()}
    assert g == w


def test_dashboard_smoke(spark, data_dir):
    """The dashboard's own smoke expectations: holdings carry isin and shares, the
    holdings account has dated balance and valuation rows, and the merged daily
    table has a Holdings column and a total over more than ten days."""
    from ledgerlens.plans import holdings

    root = os.path.join(data_dir, "sf0.01")
    hist = holdings.holdings_valuation_history(spark, root)
    assert {"isin", "shares"} <= set(hist.columns) and hist.limit(1).count() == 1
    totals = holdings.holdings_daily_totals(spark, root)
    assert totals.where(F.col("balance").isNotNull()).limit(1).count() == 1
    assert totals.where(F.col("valuation").isNotNull()).limit(1).count() == 1
    merged = holdings.net_worth_with_holdings(spark, root)
    assert {"date", "holdings", "total"} <= set(merged.columns)
    assert merged.count() > 10


def test_provider_coverage_adds_up(spark, root):
    cov = prices.provider_coverage(spark, root).collect()
    parts = ("cached_days", "cached_tombstones", "primary_days", "secondary_days", "new_tombstones")
    assert all(sum(r[p] for p in parts) == r["required_days"] for r in cov)
    assert sum(r["required_days"] for r in cov) == prices.required_price_dates(spark, root).count()
    assert sum(r["new_tombstones"] for r in cov) == prices.price_tombstones(spark, root).count()
