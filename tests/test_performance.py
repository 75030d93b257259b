"""Yearly returns of investments, worked out by hand."""

import pytest

from ledgerlens.plans import holdings
from tables import d, ts, write_tables


def trade(seq, date, shares, price, isin="X", portfolio=1):
    return (portfolio, seq, d(date), isin, "T", "Name", shares, price)


def yearly(spark, tmp_path, trades, prices=()):
    cache = [(isin, d(date), close, ts("2026-01-02 00:00+00:00")) for isin, date, close in prices]
    root = write_tables(spark, str(tmp_path), {"trades": trades, "price_cache": cache})
    return {(r["portfolio_id"], r["year"]): tuple(r)[2:] for r in holdings.annual_investment_performance(spark, root).collect()}


def test_first_year_starts_with_the_first_trade(spark, tmp_path):
    """From 1 July 2024, 183 days are left; the second buy is invested for 61 of them."""
    found = yearly(
        spark, tmp_path,
        [trade(1, "2024-07-01", 10.0, 100.0), trade(2, "2024-10-31", 5.0, 120.0), trade(3, "2025-12-31", -15.0, 140.0), trade(4, "2026-01-01", 99.0, 1.0)],
        [("X", "2024-12-31", 130.0), ("X", "2025-12-31", 140.0)],
    )
    assert found.keys() == {(1, 2024), (1, 2025)}
    assert found[1, 2024] == pytest.approx((0.0, 1600.0, 1950.0, 350.0, 350.0 / (1000.0 + 600.0 * 61 / 183)))
    assert found[1, 2025] == pytest.approx((1950.0, -2100.0, 0.0, 150.0, 150.0 / 1950.0))


def test_sales_without_a_price(spark, tmp_path):
    """They count at the stored price of the day; with no price at all, at 0."""
    found = yearly(
        spark, tmp_path,
        [trade(1, "2025-01-01", 10.0, 50.0), trade(2, "2025-07-02", -4.0, None), trade(3, "2025-01-01", -1.0, None, "Y", 2)],
        [("X", "2025-07-01", 60.0), ("X", "2025-12-31", 70.0)],
    )
    assert found[1, 2025] == pytest.approx((0.0, 500.0 - 240.0, 420.0, 160.0, 160.0 / (500.0 - 240.0 * 182 / 364)))
    assert found[2, 2025] == (0.0, 0.0, 0.0, 0.0, None)


def test_no_rate_without_invested_time(spark, tmp_path):
    """One portfolio starts on the year's last day; another is empty for years."""
    found = yearly(
        spark, tmp_path,
        [trade(1, "2024-12-31", 1.0, 10.0), trade(2, "2022-03-01", 2.0, 5.0, "Y", 2), trade(3, "2022-04-01", -2.0, 6.0, "Y", 2)],
        [("X", "2025-06-01", 12.0)],
    )
    assert found[1, 2024] == (0.0, 10.0, 10.0, 0.0, None)
    assert found[1, 2025] == pytest.approx((10.0, 0.0, 12.0, 2.0, 0.2))
    assert found[2, 2022][:4] == (0.0, -2.0, 0.0, 2.0)
    assert found[2, 2024] == (0.0, 0.0, 0.0, 0.0, None)


def test_falls_and_recoveries(spark, tmp_path):
    """One security follows its price; buying more at a low changes nothing.  The other only rises."""
    prices = [("X", "2025-12-01", 100.0), ("X", "2025-12-02", 120.0), ("X", "2025-12-04", 60.0), ("X", "2025-12-05", 119.0), ("X", "2025-12-08", 120.0), ("Y", "2025-12-01", 5.0), ("Y", "2025-12-20", 6.0)]
    cache = [(isin, d(date), close, ts("2026-01-02 00:00+00:00")) for isin, date, close in prices]
    trades = [trade(1, "2025-12-01", 1.0, 100.0), trade(2, "2025-12-04", 50.0, 60.0), trade(3, "2025-12-01", 1.0, 5.0, "Y", 2)]
    root = write_tables(spark, str(tmp_path), {"trades": trades, "price_cache": cache})
    found = {r["portfolio_id"]: tuple(r)[1:] for r in holdings.investment_drawdowns(spark, root).collect()}
    assert found[1] == (d("2025-12-01"), pytest.approx(0.2), pytest.approx(-0.5), d("2025-12-02"), d("2025-12-04"), d("2025-12-08"))
    assert found[2] == (d("2025-12-01"), pytest.approx(0.2), 0.0, None, None, None)
