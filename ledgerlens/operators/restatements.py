"""Month-end balances on two time axes: as first reported, and as known today.

A balance counts for the report of a month if it was recorded by a cut-off some days
after the month's end.  The ledger is read once for all months: the rows of an account's
day are reduced to the *versions* of its closing balance, each valid from the first
report that knew it until the next version.  A version is only of use to reports that
know no lasting balance of a later day, so every account has about one useful version a
month, whatever its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.balances import A, listed_accounts, winner_key
from ledgerlens.operators.series import MONEY, P, month_ends, utc_day

GRACE_DAYS = 7


def _month(date: Column | str) -> Column:
    """Months since year 0, so that neighbours differ by 1."""
    return 12 * F.year(date) + F.month(date)


def closing_versions(ledger: DataFrame, accounts: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Versions of each listed account's closing balance per day.

    Returns the account, ``date``, ``balance`` (null where the day's last observation has
    none), and the reports that use this version: months from ``known`` until before
    ``replaced`` (null if none replaces it).
    """
    # The first month whose cut-off is not before the day on which the row was recorded.
    reported = _month(F.date_sub(utc_day("entered_at"), grace_days))
    rows = ledger.where(F.col("date").isNotNull()).withColumn("known", F.greatest(_month("date"), reported))
    last = F.max(F.struct(winner_key().alias("key"), F.col("balance").alias("balance")))
    versions = rows.groupBy(P, A, "date", "known").agg(last.alias("last")).join(listed_accounts(accounts), [P, A], "left_semi")
    day = Window.partitionBy(P, A, "date").orderBy("known")
    before = F.max("last.key").over(day.rowsBetween(Window.unboundedPreceding, -1))
    versions = versions.withColumn("before", before).where(F.col("before").isNull() | (F.col("last.key") > F.col("before")))
    return versions.select(P, A, "date", "last.balance", "known", F.lead("known").over(day).alias("replaced"))


def month_end_restatements(versions: DataFrame) -> DataFrame:
    """Per portfolio and calendar month the first reported and the final month-end total.

    Returns ``month_end``, ``first_total``, ``final_total``, their difference ``revision``
    and ``accounts_revised``, the number of accounts whose two balances differ.
    """
    bounds = versions.groupBy(P).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    months = month_ends(bounds, "first_date", "last_date", [P]).select(P, "month_end", _month("month_end").alias("month"))
    last_month = bounds.select(P, _month("last_date").alias("last_month"))

    lasting = F.col("replaced").isNull()
    later = Window.partitionBy(P, A).orderBy(F.desc(F.unix_date("date"))).rangeBetween(Window.unboundedPreceding, -1)
    used = versions.where(F.col("balance").isNotNull()).join(last_month, P)
    end = F.col("last_month") + 1
    used = used.select(
        P, A, "date", "balance", "known",
        F.least("replaced", F.min(F.when(lasting, F.col("known"))).over(later), end).alias("known_until"),
        F.when(lasting, _month("date")).alias("final"),
        F.least(F.min(F.when(lasting, _month("date"))).over(later), end).alias("final_until"),
    )

    def months_between(start: str, stop: str) -> Column:
        return F.when(F.col(start) < F.col(stop), F.sequence(F.col(start), F.col(stop) - 1))

    def reports(is_final: bool, start: str, stop: str) -> DataFrame:
        return used.select(P, A, "date", "balance", F.lit(is_final).alias("is_final"), F.explode(months_between(start, stop)).alias("month"))

    both = reports(False, "known", "known_until").unionByName(reports(True, "final", "final_until"))

    def latest(is_final: bool) -> Column:
        dated = F.when(F.col("is_final") == is_final, F.col("date"))
        return F.coalesce(F.max_by("balance", dated), F.lit(0.0))

    balances = both.groupBy(P, A, "month").agg(latest(False).alias("first"), latest(True).alias("final"))
    totals = balances.groupBy(P, "month").agg(
        F.sum(F.col("first").cast(MONEY)).alias("first"), F.sum(F.col("final").cast(MONEY)).alias("final"),
        F.count(F.when(F.col("first") != F.col("final"), 1)).alias("revised"),
    )
    zero = F.lit(0).cast(MONEY)
    first, final = F.coalesce("first", zero), F.coalesce("final", zero)
    return months.join(totals, [P, "month"], "left").select(
        P, "month_end", first.cast("double").alias("first_total"), final.cast("double").alias("final_total"),
        F.round(final - first, 6).cast("double").alias("revision"), F.coalesce("revised", F.lit(0)).cast("bigint").alias("accounts_revised"),
    )
