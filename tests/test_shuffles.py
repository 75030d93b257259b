"""Rows per holding or account and day are made where they are used: no shuffle moves them."""

import pytest

from ledgerlens.plans import balances, exports, holdings
from tables import write_tables


def steps_after_days(df) -> str:
    """The part of the plan that works on the rows of single days."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan
    lines = plan.splitlines()
    return "\n".join(lines[: next(i for i, line in enumerate(lines) if "explode" in line)])


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), {})


@pytest.mark.parametrize(
    "query",
    [
        holdings.holdings_valuation_history,
        holdings.holdings_daily_totals,
        holdings.pnl_series,
        holdings.investment_drawdowns,
        holdings.daily_positions,
        balances.daily_account_balances,
        balances.rolling_balances,
    ],
)
def test_days_are_not_shuffled(spark, empty, query):
    assert "Exchange" not in steps_after_days(query(spark, empty))


@pytest.mark.parametrize("query", [exports.balances_wide_export, exports.holdings_wide_export])
def test_lines_are_not_shuffled(spark, empty, query):
    """Cells become text where the sheet's lines are built."""
    plan = query(spark, empty)._jdf.queryExecution().executedPlan().toString()
    top = plan[: plan.rindex("explode(_days")]
    body = top[top.rindex("line_no") :]
    assert "Exchange" not in body


def test_totals_become_lines_without_rows_of_their_own(spark, empty):
    """Below the sheet's lines, balances and totals are spans: no step makes a row per day."""
    plan = exports.balances_wide_export(spark, empty)._jdf.queryExecution().executedPlan().toString()
    assert "_day#" not in plan[plan.rindex("explode(_days") :]
