"""Each query against its reference SQL on the sample tables and on the odd tables
(nulls, NaN, repeated rows and repeated keys)."""

import os

import pytest

from compare import compare_frames, duckdb_over
from ledgerlens.plans import (
    balances,
    balances_sql,
    holdings,
    holdings_sql,
    prices,
    prices_sql,
    risk,
    risk_sql,
    workbook,
    workbook_sql,
)

P, A = "portfolio_id", "account_id"

CASES = [
    (balances.end_of_day_balances, balances_sql.END_OF_DAY_BALANCES, [P, A, "date"]),
    (balances.portfolio_date_bounds, balances_sql.PORTFOLIO_DATE_BOUNDS, [P]),
    (balances.account_registry, balances_sql.ACCOUNT_REGISTRY, [P, A]),
    (balances.daily_account_balances, balances_sql.DAILY_ACCOUNT_BALANCES, [P, A, "date"]),
    (balances.daily_net_worth, balances_sql.DAILY_NET_WORTH, [P, "date"]),
    (balances.monthly_net_worth_change, balances_sql.MONTHLY_NET_WORTH_CHANGE, [P, "year", "month"]),
    (balances.daily_balances_from_start, balances_sql.DAILY_BALANCES_FROM_START, [P, A, "date"]),
    (balances.month_end_balances, balances_sql.MONTH_END_BALANCES, [P, A, "month_end"]),
    (balances.month_end_snapshot, balances_sql.MONTH_END_SNAPSHOT, [P, A]),
    (balances.balance_statement, balances_sql.BALANCE_STATEMENT, [P, A, "date"]),
    (balances.latest_balances, balances_sql.LATEST_BALANCES, [P, "date"]),
    (balances.reporting_periods, balances_sql.REPORTING_PERIODS, [P, "month_end"]),
    (balances.ledger_violations, balances_sql.LEDGER_VIOLATIONS, None),
    (balances.rolling_balances, balances_sql.ROLLING_BALANCES, [P, A, "date"]),
    (balances.report_rolling_total, balances_sql.REPORT_ROLLING_TOTAL, [P, "date"]),
    (balances.active_chart_range, balances_sql.ACTIVE_CHART_RANGE, [P, A]),
    (balances.stacked_month_offsets, balances_sql.STACKED_MONTH_OFFSETS, [P, "month_end", A]),
    (balances.monthly_change_bars, balances_sql.MONTHLY_CHANGE_BARS, [P, "month"]),
    (balances.balances_by_currency, balances_sql.BALANCES_BY_CURRENCY, [P, "currency"]),
    (balances.bank_exposure_monthly, balances_sql.BANK_EXPOSURE_MONTHLY, ["bank_label", "month_end"]),
    (balances.net_worth_gbp, balances_sql.NET_WORTH_GBP, [P, "date"]),
    (balances.net_worth_restatements, balances_sql.NET_WORTH_RESTATEMENTS, [P, "month_end"]),
    (balances.late_observation_report, balances_sql.LATE_OBSERVATION_REPORT, [P, A]),
    (holdings.trades_rejects, holdings_sql.TRADES_REJECTS, ["row_seq", "reason"]),
    (holdings.average_cost_basis, holdings_sql.AVERAGE_COST_BASIS, ["row_seq"]),
    (holdings.daily_positions, holdings_sql.DAILY_POSITIONS, [P, "isin", "date"]),
    (holdings.security_names, holdings_sql.SECURITY_NAMES, [P, "isin"]),
    (holdings.active_tickers, holdings_sql.ACTIVE_TICKERS, [P, "ticker"]),
    (holdings.holdings_valuation_history, holdings_sql.HOLDINGS_VALUATION_HISTORY, [P, "isin", "date"]),
    (holdings.holdings_daily_totals, holdings_sql.HOLDINGS_DAILY_TOTALS, [P, "date"]),
    (holdings.holdings_snapshot, holdings_sql.HOLDINGS_SNAPSHOT, [P, "isin"]),
    (holdings.pnl_series, holdings_sql.PNL_SERIES, [P, "isin", "date"]),
    (holdings.net_worth_with_holdings, holdings_sql.NET_WORTH_WITH_HOLDINGS, [P, "date"]),
    (holdings.portfolio_summary, holdings_sql.PORTFOLIO_SUMMARY, [P]),
    (holdings.summary_display, holdings_sql.SUMMARY_DISPLAY, [P]),
    (holdings.annual_investment_performance, holdings_sql.ANNUAL_INVESTMENT_PERFORMANCE, [P, "year"]),
    (holdings.investment_drawdowns, holdings_sql.INVESTMENT_DRAWDOWNS, [P]),
    (holdings.allocation_tree, holdings_sql.ALLOCATION_TREE, [P, "id"]),
    (holdings.security_exposure, holdings_sql.SECURITY_EXPOSURE, ["isin"]),
    (holdings.held_securities_count_approx, holdings_sql.HELD_SECURITIES_COUNT_APPROX, ["month_end"]),
    (prices.price_cache_current, prices_sql.PRICE_CACHE_CURRENT, ["isin", "date"]),
    (prices.quotes_major_units, prices_sql.QUOTES_MAJOR_UNITS, ["provider", "symbol", "date"]),
    (prices.convert_quotes_to_gbp, prices_sql.CONVERT_QUOTES_TO_GBP, ["provider", "symbol", "date"]),
    (prices.resolve_symbols, prices_sql.RESOLVE_SYMBOLS, ["isin"]),
    (prices.required_price_dates, prices_sql.REQUIRED_PRICE_DATES, ["isin", "date"]),
    (prices.missing_price_dates, prices_sql.MISSING_PRICE_DATES, ["isin", "date"]),
    (prices.price_fetch_blocks, prices_sql.PRICE_FETCH_BLOCKS, ["isin", "block_start"]),
    (prices.backfill_quotes, prices_sql.BACKFILL_QUOTES, ["isin", "date"]),
    (prices.price_tombstones, prices_sql.PRICE_TOMBSTONES, ["isin", "date"]),
    (prices.secondary_price_requests, prices_sql.SECONDARY_PRICE_REQUESTS, ["isin", "request_start"]),
    (prices.provider_price_gaps, prices_sql.PROVIDER_PRICE_GAPS, ["isin"]),
    (prices.price_cache_upsert, prices_sql.PRICE_CACHE_UPSERT, ["isin", "date"]),
    (risk.daily_log_returns, risk_sql.DAILY_LOG_RETURNS, [P, "ticker", "date"]),
    (risk.complete_return_days, risk_sql.COMPLETE_RETURN_DAYS, [P, "ticker", "date"]),
    (risk.return_correlation, risk_sql.RETURN_CORRELATION, [P, "ticker_a", "ticker_b"]),
    (risk.annualized_volatility, risk_sql.ANNUALIZED_VOLATILITY, [P, "ticker"]),
    (risk.risk_matrix, risk_sql.RISK_MATRIX, [P, "ticker_a", "ticker_b"]),
    (risk.risk_contributions, risk_sql.RISK_CONTRIBUTIONS, [P, "ticker"]),
    (risk.rebased_price_history, risk_sql.REBASED_PRICE_HISTORY, [P, "ticker", "date"]),
    (workbook.header_names, workbook_sql.HEADER_NAMES, ["book_id", "sheet", "col_num"]),
    (workbook.workbook_accounts_load, workbook_sql.WORKBOOK_ACCOUNTS_LOAD, ["book_id", A]),
    (workbook.workbook_ledger_load, workbook_sql.WORKBOOK_LEDGER_LOAD, ["book_id", A, "row_num"]),
    (workbook.workbook_trades_load, workbook_sql.WORKBOOK_TRADES_LOAD, ["book_id", "row_num"]),
    (workbook.workbook_validation_report, workbook_sql.WORKBOOK_VALIDATION_REPORT, None),
]

SCALES = [s for s in os.environ.get("LEDGERLENS_TEST_SCALES", "odd").split(",") if s]


@pytest.fixture(scope="module", params=SCALES)
def scale_root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale_root, query, sql, keys):
    got = query(spark, scale_root).toPandas()
    want = duckdb_over(scale_root).execute(sql).df()
    problems = compare_frames(got, want, keys)
    assert not problems, problems[:10]

