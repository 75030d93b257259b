"""What investments earned: returns per calendar year, and falls from a peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cost_scan import EPS
from ledgerlens.operators.series import MONEY, P

# Less invested money than this (pounds) gives no meaningful return.
LEAST_INVESTED = 0.01


def year_ends(portfolios: DataFrame) -> DataFrame:
    """Every year of each portfolio from ``first_date`` to ``last_date``: its last day ``date``,
    and ``start``, the last day of the year before or, in the first year, ``first_date``."""
    years = portfolios.select(P, "first_date", "last_date", F.explode(F.sequence(F.year("first_date"), F.year("last_date"))).alias("year"))
    before = F.make_date(F.col("year") - 1, F.lit(12), F.lit(31))
    return years.select(P, "year", F.least(F.make_date("year", F.lit(12), F.lit(31)), "last_date").alias("date"), F.greatest("first_date", before).alias("start"))


def trade_amounts(usable: DataFrame, valued: DataFrame) -> DataFrame:
    """Money put into (positive) or taken out of a security by each trade.

    A sale without a price is taken at the price of ``valued`` for that day, else at 0.
    """
    priced = usable.where(F.col("price").isNotNull()).select(P, "date", "shares", "price")
    known = valued.select(P, "isin", "date", "price")
    unpriced = usable.where(F.col("price").isNull()).select(P, "isin", "date", "shares").join(known, [P, "isin", "date"], "left")
    both = priced.unionByName(unpriced.select(P, "date", "shares", F.coalesce("price", F.lit(0.0)).alias("price")))
    return both.select(P, "date", (F.col("shares") * F.col("price")).cast(MONEY).alias("amount"))


def annual_performance(years: DataFrame, valued: DataFrame, amounts: DataFrame) -> DataFrame:
    """Opening and closing value, money put in, gain and rate of return per portfolio and year.

    The rate relates the gain to the opening value and the year's amounts, each weighted
    by the part of the year that it was invested for.  It is null where these are less
    than ``LEAST_INVESTED``, or where the year began on its last day.
    """
    closings = years.join(valued.select(P, "date", "valuation"), [P, "date"], "left").groupBy(P, "year", "date", "start").agg(
        F.coalesce(F.sum(F.col("valuation").cast(MONEY)), F.lit(0).cast(MONEY)).alias("closing")
    )
    flows = amounts.groupBy(P, F.year("date").alias("year"), "date").agg(F.sum("amount").alias("amount"))
    invested_days = F.datediff(F.make_date("year", F.lit(12), F.lit(31)), "date").cast("decimal(3,0)")
    flows = flows.groupBy(P, "year").agg(F.sum("amount").alias("net"), F.sum((F.col("amount") * invested_days).cast(MONEY)).alias("money_days"))
    zero = F.lit(0).cast(MONEY)
    opening = F.lag("closing", 1).over(Window.partitionBy(P).orderBy("year"))
    rows = closings.join(flows, [P, "year"], "left").select(
        P, "year", "closing", F.coalesce(opening, zero).alias("opening"), F.coalesce("net", zero).alias("net_invested"),
        F.coalesce("money_days", zero).cast("double").alias("money_days"), F.datediff("date", "start").alias("days"),
    )
    rows = rows.withColumn("gain", F.col("closing") - F.col("opening") - F.col("net_invested"))
    divisor = F.col("opening").cast("double") + F.col("money_days") / F.col("days")
    rate = F.when((F.col("days") > 0) & (divisor >= LEAST_INVESTED), F.col("gain").cast("double") / divisor)
    pounds = (F.round(name, 6).cast("double").alias(name) for name in ("opening", "net_invested", "closing", "gain"))
    return rows.select(P, "year", *pounds, rate.alias("rate"))


def growth_index(spans: DataFrame) -> DataFrame:
    """Per portfolio and day, how far its investments grew since the first day, whatever was bought or sold.

    Each day's factor compares the shares of the day before at both days' prices.  A portfolio's
    ``priced_spans`` are brought together before they become days, so that no row per holding and day is shuffled.
    """
    security = Window.partitionBy(P, "isin").orderBy("date")
    spans = spans.repartition(P).select(
        P, "date", "shares", "prices", F.lag("shares").over(security).alias("_held"), F.lag(F.element_at("prices", -1)).over(security).alias("_before")
    )
    days = spans.select("*", F.posexplode("prices").alias("_day", "price"))
    first = F.col("_day") == 0
    days = days.select(
        P, F.date_add("date", F.col("_day")).alias("date"), "price",
        F.when(first, F.col("_held")).otherwise(F.col("shares")).alias("held"),
        F.when(first, F.col("_before")).otherwise(F.get("prices", F.col("_day") - 1)).alias("before"),
    )
    counted = (F.col("held") > EPS) & F.col("price").isNotNull() & F.col("before").isNotNull()
    worth = days.groupBy(P, "date").agg(
        F.sum(F.when(counted, F.col("held") * F.col("price"))).alias("now"), F.sum(F.when(counted, F.col("held") * F.col("before"))).alias("then")
    )
    factor = F.when(F.col("then") >= LEAST_INVESTED, F.col("now") / F.col("then")).otherwise(F.lit(1.0))
    upto = Window.partitionBy(P).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return worth.withColumn("factor", factor).select(P, "date", F.round(F.product("factor").over(upto), 6).alias("index"))


def drawdowns(index: DataFrame) -> DataFrame:
    """The deepest fall of each portfolio's index below its highest value so far, and when it was made good."""
    upto = Window.partitionBy(P).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The earliest day with the highest index so far.
    peak = F.max(F.struct("index", (-F.unix_date("date")).alias("earlier"))).over(upto)
    days = index.withColumn("peak", peak).withColumn("fall", F.col("index") / F.col("peak.index") - 1)
    every = Window.partitionBy(P)
    deepest = F.min(F.struct("fall", "date", "peak")).over(every)
    days = days.withColumn("deepest", deepest)
    recovered = F.when((F.col("date") > F.col("deepest.date")) & (F.col("index") >= F.col("deepest.peak.index")), F.col("date"))
    found = days.groupBy(P).agg(
        F.min("date").alias("first_date"), (F.max_by("index", "date") - 1).alias("growth"), F.any_value("deepest").alias("deepest"), F.min(recovered).alias("recovered")
    )
    fell = F.col("deepest.fall") < 0
    return found.select(
        P, "first_date", "growth", F.when(fell, F.col("deepest.fall")).otherwise(F.lit(0.0)).alias("drawdown"),
        F.when(fell, F.date_from_unix_date(-F.col("deepest.peak.earlier"))).alias("peak_date"),
        F.when(fell, F.col("deepest.date")).alias("trough_date"), F.when(fell, F.col("recovered")).alias("recovery_date"),
    )
