"""Named balance queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the tables as ``<name>.parquet``.  Fixed report
parameters (dates, window lengths) are module constants and every query also
has a parameterised operator in ``ledgerlens.operators``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import safe_name
from ledgerlens.operators import balances as bal
from ledgerlens.operators import restatements, transfers
from ledgerlens.operators.series import (
    P,
    calendar_days,
    carry_at,
    money,
    money_sum,
    month_ends,
    running_total_at,
    running_totals_at,
    split_sign,
    trailing_means,
    utc_day,
)
from ledgerlens.session import reuse
from ledgerlens.sources.tables import read_accounts, read_fx_rates, read_ledger

A = "account_id"

# Fixed parameters of the reports.
REPORT_START = "2020-11-01"  # the batch report's fixed range
REPORT_END = "2025-10-31"
STATEMENT_START = "2025-01-01"  # statement table range
STATEMENT_END = "2025-03-31"
FROM_START_START = "2024-01-01"  # explicit-range daily series
FROM_START_END = "2025-06-30"
SNAPSHOT_ON = "2024-06-15"  # allocation view date
BARS_YEAR = 2024  # monthly change chart year
LATEST_DAYS = 3
DEBT_TYPES = ("Credit Card", "Loan")  # accounts that get monthly statements


class BalanceInputs:
    """The reduced inputs shared by the balance queries of one data folder.

    ``keep_winners`` caches the day winners for queries that read them in
    more than one branch (an account series and a total series)."""

    def __init__(self, spark: SparkSession, root: str, keep_winners: bool = False):
        self.accounts = read_accounts(spark, root)
        self.ledger = read_ledger(spark, root)
        self.listed = bal.listed_accounts(self.accounts)
        self.keep_winners = keep_winners

    @cached_property
    def winners(self) -> DataFrame:
        """Day winners of listed accounts."""
        won = bal.listed_winners(self.ledger, self.accounts)
        return reuse(won) if self.keep_winners else won

    @cached_property
    def bounds(self) -> DataFrame:
        return bal.ledger_bounds(self.ledger, self.accounts)

    def registry(self) -> DataFrame:
        return bal.account_registry(self.accounts)


def end_of_day_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing observation of every account and day, listed or not, with the day's row count."""
    return bal.end_of_day_balances(read_ledger(spark, root))


def portfolio_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Default report calendar of each portfolio with listed accounts."""
    return bal.portfolio_date_bounds(read_ledger(spark, root), read_accounts(spark, root))


def account_registry(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per listed account."""
    return bal.account_registry(read_accounts(spark, root))


def daily_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily balance per listed account and calendar day."""
    x = BalanceInputs(spark, root)
    return bal.daily_account_balances(x.winners, x.listed, x.bounds)


def daily_net_worth(spark: SparkSession, root: str) -> DataFrame:
    """Daily net worth per portfolio (closed accounts included, no FX)."""
    x = BalanceInputs(spark, root)
    return bal.daily_net_worth(x.winners, x.bounds)


def monthly_net_worth_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-end net worth and its change from the previous month-end."""
    x = BalanceInputs(spark, root)
    totals = bal.month_end_totals(x.winners, x.bounds)
    return bal.monthly_change(totals).select(P, "year", "month", "monthly_total", "monthly_diff")


def daily_balances_from_start(spark: SparkSession, root: str, start: str = FROM_START_START, end: str = FROM_START_END) -> DataFrame:
    """Daily series over an explicit range, with and without the opening balance carried in.

    ``balance`` ignores rows dated before ``start`` (the opening balance is
    lost and the value is null until the first in-range observation);
    ``balance_carried`` carries it in.
    """
    x = BalanceInputs(spark, root)
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    events = bal.balance_events(x.winners).where(F.col("date") <= e).select(
        P, A, "date", F.when(F.col("date") >= s, F.col("balance")).alias("balance"), F.col("balance").alias("balance_carried")
    )
    probes = x.listed.select(P, A, F.explode(F.sequence(s, e)).alias("date"))
    return carry_at(events, probes, [P, A], ["balance", "balance_carried"]).select(
        P, A, "date", "balance", "balance_carried"
    )


def month_end_balances(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Month-end balance of each account and of the total (account_id null) over the report range."""
    x = BalanceInputs(spark, root)
    accts = bal.month_end_account_balances(x.winners, x.listed, x.bounds, start, end)
    totals = accts.groupBy(P, "month_end").agg(money_sum("balance").alias("balance"))
    return accts.select(P, A, "month_end", "balance").unionByName(
        totals.select(P, F.lit(None).cast("string").alias(A), "month_end", "balance")
    )


def snapshot_label(bounds: DataFrame, on: str) -> DataFrame:
    """Per portfolio, the latest calendar month-end on or before ``on`` and the day it is read on."""
    on_d = F.to_date(F.lit(on))
    last_full = F.when(F.last_day(on_d) == on_d, on_d).otherwise(F.last_day(F.add_months(on_d, -1)))
    label = F.least(F.last_day("last_date"), last_full)
    return bounds.select(P, label.alias("month_end"), "first_date", "last_date").where(
        F.col("month_end") >= F.last_day("first_date")
    ).select(P, "month_end", F.least("month_end", "last_date").alias("cutoff"))


def month_end_snapshot(spark: SparkSession, root: str, on: str = SNAPSHOT_ON) -> DataFrame:
    """Accounts with a positive balance at the latest month-end on or before ``on``."""
    x = BalanceInputs(spark, root)
    probes = x.listed.join(snapshot_label(x.bounds, on), P)
    out = bal.account_balances_at(x.winners, probes, date="cutoff")
    return out.where(F.col("balance") > 0).select(P, "month_end", A, "balance")


def balance_statement(spark: SparkSession, root: str, start: str = STATEMENT_START, end: str = STATEMENT_END) -> DataFrame:
    """Daily balances of active accounts over a range, newest day first."""
    x = BalanceInputs(spark, root)
    active = x.registry().where(F.col("is_active")).select(P, A)
    b = x.bounds.select(
        P,
        F.greatest("first_date", F.to_date(F.lit(start))).alias("_lo"),
        F.least("last_date", F.to_date(F.lit(end))).alias("_hi"),
    )
    probes = calendar_days(active.join(b, P), "_lo", "_hi", [P, A])
    out = bal.account_balances_at(x.winners, probes)
    return out.select(P, "date", A, "balance").orderBy(F.col("date").desc(), P, A)


def latest_balances(spark: SparkSession, root: str, n: int = LATEST_DAYS) -> DataFrame:
    """The ``n`` latest calendar days of each portfolio's daily totals (rank 1 = latest)."""
    x = BalanceInputs(spark, root)
    b = x.bounds.select(P, F.greatest("first_date", F.date_sub("last_date", n - 1)).alias("_lo"), "last_date")
    probes = calendar_days(b, "_lo", "last_date", [P, "last_date"])
    out = bal.total_at(x.winners, probes)
    return out.select(P, "date", "total", (F.datediff("last_date", "date") + 1).cast("int").alias("rank"))


def reporting_periods(spark: SparkSession, root: str) -> DataFrame:
    """Month-ends a portfolio's reports can be asked for, and whether they have a monthly change."""
    x = BalanceInputs(spark, root)
    months = month_ends(x.bounds, "first_date", "last_date", [P, "first_date"])
    return months.select(
        P,
        "month_end",
        F.year("month_end").alias("year"),
        (F.col("month_end") != F.last_day("first_date")).alias("has_change"),
    ).orderBy(P, F.col("month_end").desc())


def ledger_violations(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows and listed accounts that break the balance-sheet rules."""
    ledger = read_ledger(spark, root)
    accounts = read_accounts(spark, root)
    return ledger_problems(ledger, bal.listed_accounts(accounts))


def ledger_problems(ledger: DataFrame, listed: DataFrame) -> DataFrame:
    rows = ledger.select(P, A, "row_seq", "date").distinct()
    null_date = rows.where(F.col("date").isNull()).select(P, A, "row_seq", F.lit("null_date").alias("reason"))
    unlisted = rows.join(listed, [P, A], "left_anti").select(P, A, "row_seq", F.lit("unlisted_account").alias("reason"))
    with_rows = ledger.where(F.col("date").isNotNull()).select(P, A).distinct()
    no_rows = listed.join(with_rows, [P, A], "left_anti").select(
        P, A, F.lit(None).cast("bigint").alias("row_seq"), F.lit("no_rows").alias("reason")
    )
    return null_date.unionByName(unlisted).unionByName(no_rows)


def series_with_total(x: BalanceInputs) -> DataFrame:
    """The spans of every account's balance and of the total (account_id null), for the chart's means."""
    totals = bal.net_worth_spans(x.winners, x.bounds)
    return bal.balance_spans(x.winners, x.listed, x.bounds).unionByName(
        totals.select(P, F.lit(None).cast("string").alias(A), "date", "until", F.col("total").alias("balance"))
    )


def trailing_mean(df: DataFrame, keys, value: str, days: int, out: str) -> DataFrame:
    """Mean over the day and the ``days - 1`` calendar days before it (partial windows allowed)."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


def rolling_balances(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Seven-day trailing mean of every account and of the total, split by sign."""
    x = BalanceInputs(spark, root, keep_winners=True)
    series = trailing_means(series_with_total(x), [P, A], "balance", days, "mean")
    pos, neg = split_sign("mean")
    return series.select(P, A, "date", "mean", pos.alias("positive"), neg.alias("negative"))


def report_rolling_total(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END, days: int = 14) -> DataFrame:
    """The batch report's smoothed net worth over a fixed range.

    Rows outside the range are dropped before densifying, so balances from
    before ``start`` are lost (accounts are 0 until their first in-range value).
    """
    x = BalanceInputs(spark, root)
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    in_range = x.winners.where(F.col("date").between(s, e))
    probes = x.listed.select(P).distinct().select(P, F.explode(F.sequence(s, e)).alias("date"))
    totals = running_total_at(bal.portfolio_deltas(in_range), probes, [P], "delta", "total")
    return trailing_mean(totals, [P], "total", days, "mean14").select(P, "date", "total", "mean14")


def active_chart_range(spark: SparkSession, root: str, years: int = 5) -> DataFrame:
    """The date range an account chart shows: at most ``years`` years, from where its smoothed balance is first non-zero."""
    return chart_ranges(BalanceInputs(spark, root), years)


def chart_ranges(x: BalanceInputs, years: int) -> DataFrame:
    """A trailing mean leaves 0 on the day of the first balance other than 0, so change events tell its start."""
    first = bal.balance_events(x.winners).where(F.col("balance") != 0).groupBy(P, A).agg(F.min("date").alias("first_nonzero"))
    start = F.greatest(F.add_months("last_date", -12 * years), F.coalesce("first_nonzero", "first_date"))
    return x.listed.join(x.bounds, P).join(first, [P, A], "left").select(P, A, start.alias("start_date"), F.col("last_date").alias("end_date"))


def stacked_month_offsets(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Month-end stacked bars by account: positive and negative parts and where each bar starts."""
    x = BalanceInputs(spark, root)
    accts = bal.month_end_account_balances(x.winners, x.listed, x.bounds, start, end)
    reg = x.registry().select(P, A, "account_seq", "bank_label")
    pos, neg = split_sign("balance")
    parts = accts.join(reg, [P, A]).select(P, "month_end", A, "bank_label", "account_seq", pos.alias("positive"), neg.alias("negative"))
    w = Window.partitionBy(P, "month_end").orderBy("account_seq", A).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,10)")
    return parts.select(
        P,
        "month_end",
        A,
        "bank_label",
        "positive",
        "negative",
        F.coalesce(F.sum(money("positive")).over(w), zero).cast("double").alias("positive_offset"),
        F.coalesce(F.sum(money("negative")).over(w), zero).cast("double").alias("negative_offset"),
    )


def monthly_change_bars(spark: SparkSession, root: str, year: int = BARS_YEAR) -> DataFrame:
    """The monthly change chart of one year (the year filter comes after the month-to-month difference)."""
    x = BalanceInputs(spark, root)
    changes = bal.monthly_change(bal.month_end_totals(x.winners, x.bounds)).where(F.col("year") == year)
    return changes.select(
        P,
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.date_format("month_end", "MMM yyyy").alias("label"),
        F.make_date("year", "month", F.lit(15)).alias("mid_month"),
        "monthly_diff",
        (F.col("monthly_diff") >= 0).alias("is_gain"),
    )


def balances_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Latest net worth of each portfolio split by account currency (null currency is its own group)."""
    x = BalanceInputs(spark, root)
    probes = x.registry().select(P, A, "currency").join(x.bounds.select(P, F.col("last_date").alias("date")), P)
    at_last = bal.account_balances_at(x.winners, probes)
    return at_last.groupBy(P, "currency").agg(
        money_sum("balance").alias("balance"), F.count(F.lit(1)).alias("accounts")
    )


def bank_exposure_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Across portfolios, money with each bank at every month-end (positive and negative sides)."""
    x = BalanceInputs(spark, root)
    accts = bal.month_end_account_balances(x.winners, x.listed, x.bounds)
    labelled = accts.join(x.registry().select(P, A, "bank_label"), [P, A])
    zero = F.lit(0).cast("decimal(38,10)")
    # Combine per portfolio first so the cross-portfolio group needs no distinct count.
    per_portfolio = labelled.groupBy("bank_label", "month_end", P).agg(
        F.sum(F.when(F.col("balance") > 0, money("balance"))).alias("pos"),
        F.sum(F.when(F.col("balance") < 0, money("balance"))).alias("neg"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_portfolio.groupBy("bank_label", "month_end").agg(
        F.coalesce(F.sum("pos"), zero).cast("double").alias("positive"),
        F.coalesce(F.sum("neg"), zero).cast("double").alias("negative"),
        F.sum("n").alias("accounts"),
        F.count(F.lit(1)).alias("portfolios"),
    )


def net_worth_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of month-end net worth across portfolios."""
    x = BalanceInputs(spark, root)
    totals = bal.month_end_totals(x.winners, x.bounds)
    q = F.percentile_approx("total", [0.1, 0.5, 0.9], accuracy)
    out = totals.groupBy("month_end").agg(F.count(F.lit(1)).alias("portfolios"), q.alias("_q"))
    return out.select(
        "month_end",
        "portfolios",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def day_rates(fx: DataFrame, currency: str, days: DataFrame) -> DataFrame:
    """Rate of ``currency`` for each day of ``days``: the latest rate date on or
    before it, else the earliest later one.  ``days`` is a calendar (one row per
    day), so the result is bounded by the number of days in the range."""
    rates = (
        fx.where((F.col("currency") == currency) & F.col("rate").isNotNull())
        .groupBy("currency", "date")
        .agg(F.max("rate").alias("rate"))
    )
    probes = days.select(F.lit(currency).alias("currency"), "date")
    fwd = carry_at(rates, probes, ["currency"], ["rate"])
    later = rates.select("currency", F.col("date").alias("_d"), F.col("rate").alias("rate_after"))
    bwd_probes = fwd.select("currency", "date", "rate", F.col("date").alias("_d"))
    # Backward fill = forward fill over descending dates (a running frame).
    ev = later.select("currency", (-F.unix_date("_d")).alias("_k"), "rate_after")
    pr = bwd_probes.select("currency", "date", "rate", (-F.unix_date("_d")).alias("_k"))
    bwd = carry_at(ev, pr, ["currency"], ["rate_after"], event_date="_k", probe_date="_k")
    return bwd.select("date", F.coalesce("rate", "rate_after").alias("rate"))


def net_worth_gbp(spark: SparkSession, root: str, currency: str = "MXN") -> DataFrame:
    """Daily net worth with peso accounts converted to pounds at the latest available rate."""
    x = BalanceInputs(spark, root)
    fx = read_fx_rates(spark, root)
    reg = x.registry().select(P, A, F.coalesce(F.col("currency") == currency, F.lit(False)).alias("_foreign"))
    tagged = bal.balance_deltas(x.winners).join(reg, [P, A])
    split = tagged.groupBy(P, "date").agg(
        F.sum(F.when(F.col("_foreign"), F.col("delta"))).alias("_fd"),
        F.sum(F.when(~F.col("_foreign"), F.col("delta"))).alias("_hd"),
    )
    probes = calendar_days(x.bounds, "first_date", "last_date", [P])
    both = running_totals_at(split, probes, [P], {"foreign_total": "_fd", "home_total": "_hd"})
    span = x.bounds.agg(F.min("first_date").alias("lo"), F.max("last_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    j = both.join(day_rates(fx, currency, days), "date", "left")
    # Without a balance in the currency no rate is needed.
    nothing = F.coalesce(F.col("foreign_total"), F.lit(0)) == 0
    foreign_gbp = F.when(nothing, F.lit(0)).otherwise(money("foreign_total") * money("rate"))
    total = (foreign_gbp + F.coalesce(money("home_total"), F.lit(0))).cast("double")
    return j.select(
        P,
        "date",
        total.alias("total_gbp"),
        F.when(total == 0, None).otherwise(foreign_gbp.cast("double") / total).alias("mxn_share"),
    )


def late_observation_report(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """How late balance observations are recorded, per account."""
    ledger = read_ledger(spark, root).where(F.col("date").isNotNull()).select(P, A, "row_seq", "date", "entered_at").distinct()
    lagged = ledger.select(P, A, F.datediff(utc_day("entered_at"), F.col("date")).alias("lag"))
    out = lagged.groupBy(P, A).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > late_days, 1)).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag"),
    )
    return out.select(P, A, "rows", "late_rows", "max_lag", (F.col("late_rows") / F.col("rows")).alias("late_share"))


def net_worth_restatements(spark: SparkSession, root: str, grace_days: int = restatements.GRACE_DAYS) -> DataFrame:
    """How much each month-end net worth changed after it was first reported.

    The first report knows what was recorded up to ``grace_days`` after the month's end."""
    versions = restatements.closing_versions(read_ledger(spark, root), read_accounts(spark, root), grace_days)
    return restatements.month_end_restatements(reuse(versions))


def monthly_income_and_spending(spark: SparkSession, root: str, within_days: int = transfers.TRANSFER_DAYS) -> DataFrame:
    """What each household earned and spent every month, without transfers between its own accounts."""
    x = BalanceInputs(spark, root)
    return transfers.monthly_income_and_spending(x.winners, x.registry(), x.bounds, within_days)


def account_chart_series(spark: SparkSession, root: str, years: int = 5, days: int = 7) -> DataFrame:
    """The data behind each account's line chart: its 7-day mean with positive
    and negative parts over the account's active chart range (at most five
    years, from where the mean first becomes non-zero), and a file-safe name
    for the account's chart file."""
    x = BalanceInputs(spark, root)
    means = trailing_means(bal.balance_spans(x.winners, x.listed, x.bounds), [P, A], "balance", days, "mean")
    pos, neg = split_sign("mean")
    return means.join(chart_ranges(x, years), [P, A]).where(F.col("date").between(F.col("start_date"), F.col("end_date"))).select(
        P, A, safe_name(A).alias("file_name"), "date", "mean", pos.alias("positive"), neg.alias("negative")
    )


def monthly_account_statements(spark: SparkSession, root: str, types: Sequence[str] = DEBT_TYPES) -> DataFrame:
    """Monthly statements of the active accounts of some types: opening, closing,
    extremes, average and days in debt."""
    x = BalanceInputs(spark, root)
    chosen = x.registry().where(F.col("is_active") & F.col("type").isin(*types)).select(P, A)
    daily = bal.daily_account_balances(x.winners.join(chosen, [P, A], "left_semi"), chosen, x.bounds)
    months = daily.groupBy(P, A, F.last_day("date").alias("month_end")).agg(
        F.max_by("balance", "date").alias("closing"),
        F.min("balance").alias("lowest"),
        F.max("balance").alias("highest"),
        (F.sum(money("balance")).cast("double") / F.count("balance")).alias("average"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("days_in_debt"),
    )
    opening = F.lag("closing", 1, 0.0).over(Window.partitionBy(P, A).orderBy("month_end"))
    return months.select(P, A, "month_end", opening.alias("opening"), "closing", "lowest", "highest", "average", "days_in_debt")
