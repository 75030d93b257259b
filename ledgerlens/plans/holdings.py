"""Named holdings queries: trades, cost basis, positions, valuation and dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import whole_money
from ledgerlens.operators import balances as bal
from ledgerlens.operators import holdings as hold
from ledgerlens.operators import performance
from ledgerlens.operators.series import (
    MONEY,
    P,
    calendar_days,
    carry_at,
    money,
    money_sum,
    month_ends,
    running_total_at,
    running_totals_at,
)
from ledgerlens.plans.balances import snapshot_label
from ledgerlens.session import reuse
from ledgerlens.sources.tables import read_accounts, read_ledger, read_price_cache, read_trades

A = "account_id"
AS_OF = "2025-12-31"  # valuation date of the holdings history
SNAPSHOT_ON = "2024-06-15"
PNL_START = "2025-01-01"
PNL_END = "2025-06-30"
HOLDINGS_ACCOUNT = "Holdings"
COUNT_FROM = "2019-01-31"  # month-ends of the held-securities count
COUNT_TO = "2025-12-31"


def trades_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Trades that cannot enter the cost calculation, one row per reason."""
    return hold.reject_reasons(read_trades(spark, root))


def average_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    """Holding, average cost and invested amount after every usable trade."""
    return hold.average_cost_basis(hold.usable_trades(read_trades(spark, root)))


def daily_positions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Running net shares per portfolio, security and day (may go negative)."""
    return hold.daily_positions(hold.usable_trades(read_trades(spark, root)), as_of)


def security_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name and ticker of every security a portfolio traded."""
    return hold.security_names(read_trades(spark, root))


def active_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers a portfolio still holds by exact net shares."""
    return hold.active_tickers(read_trades(spark, root))


class HoldingsInputs:
    """Trades and stored prices, valued up to ``as_of``."""

    def __init__(self, trades: DataFrame, price_cache: DataFrame, as_of: str = AS_OF):
        self.trades = trades
        self.usable = hold.usable_trades(trades)
        self.cache = hold.current_cache(price_cache)
        self.as_of = as_of

    @classmethod
    def read(cls, spark: SparkSession, root: str, as_of: str = AS_OF) -> HoldingsInputs:
        return cls(read_trades(spark, root), read_price_cache(spark, root), as_of)

    def history(self) -> DataFrame:
        return hold.valuation_history(self.usable, self.cache, self.as_of)

    def spans(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """The history as spans between trades, from ``start`` to ``end``."""
        return hold.priced_spans(self.usable, self.cache, self.as_of, start, end)

    def trade_days(self) -> DataFrame:
        basis = hold.average_cost_basis(self.usable, extra=("shares", "price"))
        return hold.trade_days(basis).where(F.col("date") <= F.to_date(F.lit(self.as_of)))

    def on(self, wanted: DataFrame) -> DataFrame:
        """The history's rows for (portfolio, date) pairs."""
        return hold.holdings_on(self.trade_days(), self.cache, wanted, self.as_of)

    def portfolios(self) -> DataFrame:
        """Portfolios with usable trades, and the first and last day of their history."""
        end = F.to_date(F.lit(self.as_of))
        first = self.usable.groupBy(P).agg(F.min("date").alias("first_date"))
        return first.where(F.col("first_date") <= end).withColumn("last_date", end)

    def names(self) -> DataFrame:
        return hold.security_names(self.trades)


def holdings_valuation_history(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Daily shares, invested, price, valuation and unrealized gain per portfolio and security."""
    return HoldingsInputs.read(spark, root, as_of).history()


def holdings_daily_totals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per portfolio and day: total invested at cost, total market valuation and a day counter."""
    return hold.holdings_totals(hold.daily_holdings(HoldingsInputs.read(spark, root, as_of).spans().repartition(P)))


def holdings_snapshot(spark: SparkSession, root: str, on: str = SNAPSHOT_ON, as_of: str = AS_OF) -> DataFrame:
    """Securities held at cost on the latest history day on or before ``on``, with the sign of their gain."""
    x = HoldingsInputs.read(spark, root, as_of)
    days = x.portfolios().select(P, F.least(F.to_date(F.lit(on)), "last_date").alias("date"))
    names = x.names().select(P, "isin", F.col("isin_name").alias("name"))
    return x.on(days).where(F.col("invested") > 0).join(names, [P, "isin"], "left").select(
        P,
        "date",
        "isin",
        "name",
        "invested",
        "unrealized",
        (F.col("unrealized") >= 0).alias("is_gain"),
    )


def pnl_series(spark: SparkSession, root: str, start: str = PNL_START, end: str = PNL_END, as_of: str = AS_OF) -> DataFrame:
    """Daily unrealized gain per security over a range, labelled by security name."""
    x = HoldingsInputs.read(spark, root, as_of)
    names = x.names().select(P, "isin", F.col("isin_name").alias("name"))
    named = x.spans(start, end).join(names, [P, "isin"], "left")
    return hold.daily_holdings(named, ["name"]).select(P, "date", "isin", "name", "unrealized")


class NetWorthWithHoldings:
    """Ledger accounts plus, for portfolios with usable trades, an account
    ``Holdings`` whose balance is the holdings' total cost.

    The cost changes on trade days only, so ``winners`` has no other days of it.
    """

    def __init__(self, accounts: DataFrame, ledger: DataFrame, holdings: HoldingsInputs):
        self.accounts = accounts
        self.ledger = ledger
        self.holdings = holdings
        self.listed = bal.listed_accounts(accounts)
        self.costs = hold.cost_by_trade_day(holdings.trade_days())
        cost_rows = self.costs.select(P, F.lit(HOLDINGS_ACCOUNT).alias(A), "date", "balance")
        self.winners = bal.listed_winners(ledger, accounts).select(P, A, "date", "balance").unionByName(cost_rows)
        self.holding_days = holdings.portfolios()
        self.all_listed = self.listed.unionByName(
            self.holding_days.select(P, F.lit(HOLDINGS_ACCOUNT).alias(A))
        ).distinct()
        self.bounds = (
            bal.ledger_bounds(ledger, accounts)
            .unionByName(self.holding_days)
            .groupBy(P)
            .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
        )

    @classmethod
    def read(cls, spark: SparkSession, root: str, as_of: str = AS_OF) -> NetWorthWithHoldings:
        return cls(read_accounts(spark, root), read_ledger(spark, root), HoldingsInputs.read(spark, root, as_of))

    def daily_costs(self) -> DataFrame:
        """The ``Holdings`` account's rows as a ledger would hold them: one per day, numbered from 1."""
        days = calendar_days(self.holding_days, "first_date", "last_date", [P, "first_date"])
        number = (F.datediff("date", "first_date") + 1).cast("double")
        return carry_at(self.costs, days, [P], ["balance"]).select(
            P, F.lit(HOLDINGS_ACCOUNT).alias(A), "date", number.alias("transaction_number"), "balance"
        )

    def daily(self) -> DataFrame:
        """Total and Holdings balance per calendar day from one running window per
        portfolio over the changes of each day and the calendar days."""
        probes = calendar_days(self.bounds, "first_date", "last_date", [P])
        deltas = bal.balance_deltas(self.winners)
        held = F.when(F.col(A) == HOLDINGS_ACCOUNT, F.col("delta"))
        deltas = deltas.groupBy(P, "date").agg(F.sum("delta").alias("delta"), F.sum(held).alias("held"))
        totals = running_totals_at(deltas, probes, [P], {"holdings": "held", "total": "delta"})
        return totals.select(P, "date", "holdings", "total")


def net_worth_with_holdings(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Daily net worth with investments added as an extra account valued at cost."""
    return NetWorthWithHoldings.read(spark, root, as_of).daily()


def portfolio_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard headline figures per portfolio."""
    return summary_figures(NetWorthWithHoldings.read(spark, root, as_of))


def summary_figures(x: NetWorthWithHoldings) -> DataFrame:
    last = x.bounds.select(P, "first_date", "last_date")
    # One as-of pass answers every account on the last day and one year earlier.
    days = last.select(
        P,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_last"), F.col("last_date").alias("date")),
                F.struct(F.lit(False).alias("is_last"), F.greatest("first_date", F.add_months("last_date", -12)).alias("date")),
            )
        ).alias("_d"),
    ).select(P, "_d.is_last", "_d.date")
    probes = x.all_listed.join(days, P)
    at = bal.account_balances_at(x.winners, probes)
    zero = F.lit(0).cast(MONEY)
    on_last = at.groupBy(P).agg(
        F.sum(F.when(F.col("is_last"), money("balance"))).cast("double").alias("total"),
        (-F.coalesce(F.sum(F.when(F.col("is_last") & (F.col("balance") < 0), money("balance"))), zero)).cast("double").alias("credit"),
        F.count(F.when(F.col("is_last") & (F.col("balance") > 0), 1)).alias("positive_accounts"),
        F.count(F.when(F.col("is_last") & (F.col("balance") < 0), 1)).alias("negative_accounts"),
        (
            F.coalesce(F.sum(F.when(F.col("is_last"), money("balance"))), zero)
            - F.coalesce(F.sum(F.when(~F.col("is_last"), money("balance"))), zero)
        ).cast("double").alias("year_change"),
    )
    reg = bal.account_registry(x.accounts)
    counts = reg.groupBy(P).agg(
        F.count(F.when(F.col("is_active"), 1)).alias("_active"),
        F.count(F.when(~F.col("is_active"), 1)).alias("closed_accounts"),
    )
    has_hold = x.holding_days.select(
        P, F.lit(1).alias("_h"), (F.datediff("last_date", "first_date") + 1).alias("_hdays")
    )
    used_rows = (
        x.ledger.where(F.col("date").isNotNull())
        .join(x.listed, [P, A], "left_semi")
        .select(P, "row_seq")
        .distinct()
        .groupBy(P)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    cost = F.coalesce(F.sum(money("invested")), zero).cast("double")
    gains = x.holdings.on(x.holding_days.select(P, F.col("last_date").alias("date"))).groupBy(P).agg(
        (F.coalesce(F.sum(money("valuation")), zero).cast("double") - cost).alias("unrealized_gain")
    )
    out = (
        last.join(on_last, P, "left")
        .join(counts, P, "left")
        .join(has_hold, P, "left")
        .join(used_rows, P, "left")
        .join(gains, P, "left")
    )
    return out.select(
        P,
        "total",
        "credit",
        "positive_accounts",
        "negative_accounts",
        (F.coalesce("_active", F.lit(0)) + F.coalesce("_h", F.lit(0))).cast("bigint").alias("active_accounts"),
        F.coalesce("closed_accounts", F.lit(0)).cast("bigint").alias("closed_accounts"),
        (F.coalesce("_rows", F.lit(0)) + F.coalesce("_hdays", F.lit(0))).cast("bigint").alias("ledger_rows"),
        "year_change",
        "unrealized_gain",
    )


def summary_display(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Headline figures as printed on the dashboard."""
    s = portfolio_summary(spark, root, as_of)
    return s.select(
        P,
        whole_money("total", True).alias("total_text"),
        whole_money("year_change", False).alias("delta_text"),
        whole_money("credit", True).alias("credit_text"),
        whole_money("unrealized_gain", True).alias("gain_text"),
    )


def allocation_tree(spark: SparkSession, root: str, on: str = SNAPSHOT_ON, as_of: str = AS_OF) -> DataFrame:
    """Banks with their accounts, and holdings at cost with their securities, at a month-end."""
    x = NetWorthWithHoldings.read(spark, root, as_of)
    return allocation_nodes(x, snapshot_label(x.bounds, on))


def monthly_allocation_history(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The allocation tree at every month-end, where losses below a millionth of a pound count as gains."""
    x = NetWorthWithHoldings.read(spark, root, as_of)
    return allocation_nodes(x, month_ends(x.bounds, "first_date", "last_date", [P]), rounding=1e-6)


def allocation_nodes(x: NetWorthWithHoldings, months: DataFrame, rounding: float = 0.0) -> DataFrame:
    """Allocation trees for month-ends (``month_end`` and the day ``cutoff`` that it is read on)."""
    probes = x.all_listed.join(months, P)
    at = bal.account_balances_at(x.winners, probes, date="cutoff")
    positive = at.where(F.col("balance") > 0)
    reg = bal.account_registry(x.accounts).select(P, A, "bank_label")
    acct_leaves = positive.where(F.col(A) != HOLDINGS_ACCOUNT).join(reg, [P, A]).select(
        P,
        "month_end",
        F.concat("bank_label", F.lit("_"), A).alias("id"),
        F.col(A).alias("label"),
        F.col("bank_label").alias("parent"),
        F.col("balance").alias("value"),
        F.lit(None).cast("boolean").alias("is_gain"),
    )
    banks = acct_leaves.groupBy(P, "month_end", "parent").agg(money_sum("value").alias("value")).select(
        P,
        "month_end",
        F.col("parent").alias("id"),
        F.col("parent").alias("label"),
        F.lit("").alias("parent"),
        "value",
        F.lit(None).cast("boolean").alias("is_gain"),
    )
    days = months.select(P, "month_end", F.least("cutoff", F.to_date(F.lit(x.holdings.as_of))).alias("date"))
    held = x.holdings.on(days).where(F.col("invested") > 0).join(days, [P, "date"])
    hold_on = positive.where(F.col(A) == HOLDINGS_ACCOUNT).select(P, "month_end")
    held = held.join(hold_on, [P, "month_end"], "left_semi")
    names = x.holdings.names().select(P, "isin", "isin_name")
    sec_leaves = held.join(names, [P, "isin"], "left").select(
        P,
        "month_end",
        F.concat(F.lit(HOLDINGS_ACCOUNT + "_"), "isin").alias("id"),
        F.col("isin_name").alias("label"),
        F.lit(HOLDINGS_ACCOUNT).alias("parent"),
        F.col("invested").alias("value"),
        ((F.col("unrealized") >= 0) | (F.col("unrealized") > -rounding)).alias("is_gain"),
    )
    hold_node = (
        sec_leaves.groupBy(P, "month_end")
        .agg(money_sum("value").alias("value"))
        .where(F.col("value") > 0)
        .select(
            P,
            "month_end",
            F.lit(HOLDINGS_ACCOUNT).alias("id"),
            F.lit(HOLDINGS_ACCOUNT).alias("label"),
            F.lit("").alias("parent"),
            "value",
            F.lit(None).cast("boolean").alias("is_gain"),
        )
    )
    return acct_leaves.unionByName(banks).unionByName(sec_leaves).unionByName(hold_node)


def security_exposure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Across portfolios, who holds each security on the valuation date and what it is worth."""
    x = HoldingsInputs.read(spark, root, as_of)
    held = x.on(x.portfolios().select(P, F.col("last_date").alias("date")))
    zero = F.lit(0).cast(MONEY)
    return held.groupBy("isin").agg(
        F.count(F.when(F.col("shares") > hold.EPS, 1)).alias("holders"),
        F.count(F.when(F.col("shares") < -hold.EPS, 1)).alias("short_holders"),
        F.sum(F.col("shares").cast(hold.SHARES)).cast("double").alias("shares"),
        money_sum("invested").alias("invested"),
        F.coalesce(F.sum(money("valuation")), zero).cast("double").alias("valuation"),
    )


def held_securities_count_approx(
    spark: SparkSession, root: str, start: str = COUNT_FROM, end: str = COUNT_TO
) -> DataFrame:
    """Number of distinct securities held (> 1e-6 shares) in any portfolio at each month-end.

    Positions are evaluated only at month-ends (no daily grid), and counted exactly.
    """
    usable = hold.usable_trades(read_trades(spark, root))
    per_day = usable.groupBy(P, "isin", "date").agg(F.sum(hold.shares_dec()).alias("traded"))
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    pairs = usable.select(P, "isin").distinct().select(P, "isin", s.alias("_s"), e.alias("_e"))
    probes = month_ends(pairs, "_s", "_e", [P, "isin"]).select(P, "isin", F.col("month_end").alias("date"))
    pos = running_total_at(per_day, probes, [P, "isin"], "traded", "shares").withColumnRenamed("date", "month_end")
    months = month_ends(
        spark.range(1).select(s.alias("_s"), e.alias("_e")), "_s", "_e", []
    ).select("month_end")
    held = pos.where(F.col("shares") > hold.EPS).select("month_end", "isin")
    counts = held.distinct().groupBy("month_end").agg(F.count(F.lit(1)).alias("n"))
    return months.join(counts, "month_end", "left").select("month_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("held"))


def security_month_end_positions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per portfolio, security and month-end (the valuation date for the last,
    partial month): shares, cost invested, price, market value and unrealized
    gain, for month-end holdings reports."""
    x = HoldingsInputs.read(spark, root, as_of)
    months = month_ends(x.portfolios(), "first_date", "last_date", [P])
    return x.on(months.select(P, F.col("cutoff").alias("date"))).select(
        P,
        "isin",
        F.last_day("date").alias("month_end"),
        "shares",
        "invested",
        "price",
        "valuation",
        "unrealized",
    )


def realized_gains_by_tax_year(spark: SparkSession, root: str) -> DataFrame:
    """Gains realized by selling securities, per UK tax year and at average cost."""
    return hold.realized_gains(hold.usable_trades(read_trades(spark, root)))


def annual_investment_performance(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """What each portfolio's investments earned in every calendar year, in pounds and as a return."""
    x = HoldingsInputs.read(spark, root, as_of)
    years = performance.year_ends(x.portfolios())
    traded = x.usable.where(F.col("date") <= F.to_date(F.lit(as_of)))
    # Values are needed on the last day of each year and where a sale has no price.
    wanted = years.select(P, "date").unionByName(traded.where(F.col("price").isNull()).select(P, "date"))
    valued = reuse(x.on(wanted))
    return performance.annual_performance(years, valued, performance.trade_amounts(traded, valued))


def investment_drawdowns(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """How far each portfolio's investments ever fell from a peak, and when they recovered."""
    return performance.drawdowns(performance.growth_index(HoldingsInputs.read(spark, root, as_of).spans()))
