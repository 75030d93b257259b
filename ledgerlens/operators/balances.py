"""Account balances: end-of-day winners, daily series, net worth and month-ends.

Ledger rows are *balance observations*, not amounts, so they are never summed
over time.  Every plan here first reduces the ledger to one winner per
account and day with a partially aggregated ``groupBy`` (a hot account with
many rows per day is combined map-side before the shuffle), and only then
works per account or per portfolio, where a series is bounded by the number
of calendar days.

Semantics kept on purpose:

* the day winner is the row with the highest ``transaction_number``; null
  numbers rank lowest and ties go to the smaller ``row_seq``.  If the winner's
  balance is null the previous day's balance carries, never another row of
  the same day;
* an account is 0 before its first observation;
* net worth adds every listed account, closed ones included, with no currency
  conversion (pesos and pounds are added as they are).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.series import (
    LEVEL,
    P,
    carry_at,
    money,
    month_ends,
    running_total_at,
    span_days,
    spans_between,
)

A = "account_id"


def listed_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct (portfolio_id, account_id) pairs of the account list, any status."""
    return accounts.select(P, A).distinct()


def account_registry(accounts: DataFrame) -> DataFrame:
    """One clean row per listed account.

    A repeated id keeps its first sheet position and the attributes of its last
    row.  ``bank_label`` is ``Other`` for a null or blank bank; ``is_active`` is
    an exact match on ``Active``.
    """
    attrs = F.struct("bank", "account_number", "type", "currency", "status")
    reg = accounts.groupBy(P, A).agg(
        F.min("account_seq").alias("account_seq"),
        F.max_by(attrs, F.col("account_seq")).alias("_last"),
    )
    bank_label = F.when(
        F.col("_last.bank").isNull() | F.col("_last.bank").rlike(r"^\s*$"), F.lit("Other")
    ).otherwise(F.col("_last.bank"))
    return reg.select(
        P,
        A,
        "account_seq",
        F.col("_last.bank").alias("bank"),
        F.col("_last.account_number").alias("account_number"),
        F.col("_last.type").alias("type"),
        F.col("_last.currency").alias("currency"),
        F.col("_last.status").alias("status"),
        bank_label.alias("bank_label"),
        F.coalesce(F.col("_last.status") == F.lit("Active"), F.lit(False)).alias("is_active"),
        F.concat(F.col(A), F.lit(" ("), bank_label, F.lit(")")).alias("label"),
    )


def winner_key():
    """What orders the observations of one day; the largest closes it."""
    return F.struct(
        F.col("transaction_number").isNotNull(),
        F.coalesce(F.col("transaction_number"), F.lit(0.0)),
        -F.col("row_seq"),
    )


def day_winners(ledger: DataFrame) -> DataFrame:
    """One row per (portfolio, account, date): the closing observation of the day.

    Copies of a row (same ``row_seq``) cannot change the winner, so no
    de-duplication is needed; the aggregate is combined map-side.
    """
    won = (
        ledger.where(F.col("date").isNotNull())
        .groupBy(P, A, "date")
        .agg(F.max_by(F.struct("transaction_number", "balance", "row_seq"), winner_key()).alias("_w"))
    )
    return won.select(P, A, "date", "_w.transaction_number", "_w.balance", "_w.row_seq")


def end_of_day_balances(ledger: DataFrame) -> DataFrame:
    """Day winners of every account (listed or not) with the number of distinct rows of the day."""
    unique = (
        ledger.where(F.col("date").isNotNull())
        .select(P, A, "date", "transaction_number", "balance", "row_seq")
        .distinct()
    )
    won = unique.groupBy(P, A, "date").agg(
        F.max_by(F.struct("transaction_number", "balance", "row_seq"), winner_key()).alias("_w"),
        F.count(F.lit(1)).alias("rows"),
    )
    return won.select(
        P, A, "date", "_w.transaction_number", "_w.balance", "_w.row_seq", "rows"
    )


def listed_winners(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Day winners restricted to listed accounts (reduce first, then semi-join the small result)."""
    return day_winners(ledger).join(listed_accounts(accounts), [P, A], "left_semi")


def ledger_bounds(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Default calendar per portfolio straight from the ledger: a narrow scan of
    (portfolio, account, date) combined map-side per account, so plans that also
    compute day winners do not read the winners twice."""
    per_account = (
        ledger.where(F.col("date").isNotNull())
        .groupBy(P, A)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .join(listed_accounts(accounts), [P, A], "left_semi")
    )
    return per_account.groupBy(P).agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def date_bounds(winners: DataFrame) -> DataFrame:
    """Default calendar per portfolio: earliest and latest used date over all its accounts."""
    return winners.groupBy(P).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def portfolio_date_bounds(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    listed = listed_accounts(accounts)
    used = day_winners(ledger).join(listed, [P, A], "left_semi")
    per_account = used.groupBy(P, A).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    joined = listed.join(per_account, [P, A], "left")
    out = joined.groupBy(P).agg(
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
        F.count(F.lit(1)).alias("listed_accounts"),
        F.count("lo").alias("accounts_with_rows"),
    )
    return out.select(
        P,
        "first_date",
        "last_date",
        "listed_accounts",
        "accounts_with_rows",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("days"),
    )


def balance_events(winners: DataFrame) -> DataFrame:
    """Sparse change events: the days whose winner has a non-null balance."""
    return winners.where(F.col("balance").isNotNull()).select(P, A, "date", "balance")


def balance_deltas(winners: DataFrame) -> DataFrame:
    """Per account change event, the exact decimal change of the carried balance."""
    ev = balance_events(winners)
    w = Window.partitionBy(P, A).orderBy("date")
    level = F.col("balance").cast(LEVEL)
    return ev.select(P, A, "date", (level - F.coalesce(F.lag(level).over(w), F.lit(0).cast(LEVEL))).alias("delta"))


def portfolio_deltas(winners: DataFrame) -> DataFrame:
    """Per portfolio and day, the exact change of net worth (combined before the per-portfolio window)."""
    return balance_deltas(winners).groupBy(P, "date").agg(F.sum("delta").alias("delta"))


def balance_spans(winners: DataFrame, listed: DataFrame, bounds: DataFrame) -> DataFrame:
    """The spans ``date`` to ``until`` in which a listed account's balance stays the same, over its portfolio's calendar."""
    spans = spans_between(balance_events(winners), listed.join(bounds, P), [P, A], ["balance"])
    return spans.withColumn("balance", F.coalesce("balance", F.lit(0.0)))


def daily_account_balances(winners: DataFrame, listed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Dense daily balance of every listed account over its portfolio's calendar."""
    return span_days(balance_spans(winners, listed, bounds), [P, A, "balance"]).select(P, A, "date", "balance")


def net_worth_spans(winners: DataFrame, bounds: DataFrame) -> DataFrame:
    """The spans ``date`` to ``until`` in which a portfolio's ``total`` stays the same."""
    upto = Window.partitionBy(P).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = portfolio_deltas(winners).select(P, "date", F.sum("delta").over(upto).cast("double").alias("total"))
    return spans_between(totals, bounds, [P], ["total"]).withColumn("total", F.coalesce("total", F.lit(0.0)))


def daily_net_worth(winners: DataFrame, bounds: DataFrame) -> DataFrame:
    """Daily total of all listed accounts, from sparse deltas (no account x day grid)."""
    return span_days(net_worth_spans(winners, bounds), [P, "total"]).select(P, "date", "total")


def account_balances_at(winners: DataFrame, probes: DataFrame, keys=(P, A), date: str = "date") -> DataFrame:
    """Carried balance (0 before the first observation) of each probe row's account on its date."""
    out = carry_at(balance_events(winners), probes, list(keys), ["balance"], probe_date=date)
    return out.withColumn("balance", F.coalesce(F.col("balance"), F.lit(0.0)))


def total_at(winners: DataFrame, probes: DataFrame, date: str = "date", out: str = "total") -> DataFrame:
    """Net worth of each probe row's portfolio on its date."""
    return running_total_at(portfolio_deltas(winners), probes, [P], "delta", out, probe_date=date)


def month_end_account_balances(
    winners: DataFrame, listed: DataFrame, bounds: DataFrame, start=None, end=None
) -> DataFrame:
    """Month-end balance of each listed account.

    The daily series (carried over the whole calendar) is sliced to
    ``[start, end]`` first; each month's value is the one on its last day in
    the slice, labelled with the calendar month end.
    """
    b = bounds
    lo, hi = F.col("first_date"), F.col("last_date")
    if start is not None:
        lo = F.greatest(lo, F.to_date(F.lit(start)))
    if end is not None:
        hi = F.least(hi, F.to_date(F.lit(end)))
    b = b.select(P, lo.alias("_lo"), hi.alias("_hi"))
    months = month_ends(b, "_lo", "_hi", [P])
    probes = listed.join(months, P)
    out = account_balances_at(winners, probes, date="cutoff")
    return out.select(P, A, "month_end", "cutoff", "balance")


def month_end_totals(winners: DataFrame, bounds: DataFrame, start=None, end=None) -> DataFrame:
    """Month-end net worth per portfolio over ``[start, end]`` of its calendar."""
    lo, hi = F.col("first_date"), F.col("last_date")
    if start is not None:
        lo = F.greatest(lo, F.to_date(F.lit(start)))
    if end is not None:
        hi = F.least(hi, F.to_date(F.lit(end)))
    months = month_ends(bounds.select(P, lo.alias("_lo"), hi.alias("_hi")), "_lo", "_hi", [P])
    return total_at(winners, months, date="cutoff").select(P, "month_end", "cutoff", "total")


def monthly_change(month_totals: DataFrame) -> DataFrame:
    """Month-end total minus the previous calendar month's, across year ends; the first month has no row."""
    w = Window.partitionBy(P).orderBy("month_end")
    prev = F.lag("total").over(w)
    return (
        month_totals.select(
            P,
            F.year("month_end").alias("year"),
            F.month("month_end").alias("month"),
            "month_end",
            F.col("total").alias("monthly_total"),
            (money("total") - money(prev)).cast("double").alias("monthly_diff"),
            prev.isNotNull().alias("_has_prev"),
        )
        .where(F.col("_has_prev"))
        .drop("_has_prev")
    )


def year_over_year(winners: DataFrame, bounds: DataFrame, double_count: bool = False) -> DataFrame:
    """Latest total minus the total one calendar year earlier (29 Feb maps to 28 Feb),
    or on the first calendar day when that is later.

    ``double_count=True`` reproduces the dashboard figure that adds the
    accounts *and* their total for the earlier day, i.e. now - 2 x then.
    """
    probes = bounds.select(
        P,
        F.col("last_date").alias("_now"),
        F.greatest("first_date", F.add_months("last_date", -12)).alias("_then"),
    )
    now = total_at(winners, probes, date="_now", out="now_total")
    both = total_at(winners, now, date="_then", out="then_total")
    factor = 2 if double_count else 1
    return both.select(
        P,
        F.col("_now").alias("date"),
        F.col("_then").alias("compared_with"),
        (money("now_total") - factor * money("then_total")).cast("double").alias("change"),
    )
