"""Risk figures over the last year of each held ticker's prices.

Returns live on a per-portfolio date union, so one missing price removes that
day's and the next day's returns for every ticker of the portfolio (a day is
kept only when every ticker has a return).  Correlations
compare one array of returns per ticker, bounded by the one-year window; a join
on dates would instead emit every ticker pair for every date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.series import P


def primary_closes(bars: DataFrame) -> DataFrame:
    """Primary-provider closes in quote currency, one per (symbol, date)."""
    return bars.where(F.col("provider") == "primary").select("symbol", "date", F.col("close").alias("p"))


def price_grid(tickers: DataFrame, closes: DataFrame, as_of: str, days: int) -> DataFrame:
    """Per portfolio, every held ticker on every date of D (the union of its
    tickers' bar dates in ``[as_of - days, as_of]``), with the price or null."""
    end = F.to_date(F.lit(as_of))
    window = closes.where(F.col("date").between(F.date_sub(end, days), end))
    held = tickers.select(P, "ticker").join(window.withColumnRenamed("symbol", "ticker"), "ticker")
    dates = held.select(P, "date").distinct()
    grid = tickers.select(P, "ticker").join(dates, P)
    return grid.join(held, [P, "ticker", "date"], "left").select(P, "ticker", "date", "p")


def log_returns(grid: DataFrame) -> DataFrame:
    """ln(p) - ln(previous p) on the portfolio's date union; null when either price is missing or <= 0.
    The first date of the union gives no row."""
    w = Window.partitionBy(P, "ticker").orderBy("date")
    prev = F.lag("p").over(w)
    r = F.when((F.col("p") > 0) & (prev > 0), F.log(F.col("p")) - F.log(prev))
    return (
        grid.select(P, "ticker", "date", r.alias("r"), F.row_number().over(w).alias("_k"))
        .where(F.col("_k") > 1)
        .drop("_k")
    )


def complete_days(returns: DataFrame) -> DataFrame:
    """Keep a portfolio's date only when every one of its tickers has a return on it."""
    w = Window.partitionBy(P, "date")
    flagged = returns.withColumn("_full", F.count("r").over(w) == F.count(F.lit(1)).over(w))
    return flagged.where("_full").drop("_full")


def annualized_volatility(returns: DataFrame, periods: int = 252) -> DataFrame:
    """sqrt(sample variance x periods) per ticker; null with fewer than 2 dates."""
    return returns.groupBy(P, "ticker").agg(F.sqrt(F.var_samp("r") * periods).alias("vol"))


def _ticker_pairs(returns: DataFrame, periods: int) -> DataFrame:
    """Per portfolio the pairs ``ticker_a`` <= ``ticker_b`` with ``corr`` and, of the first, ``vol``.

    A ticker's returns are one array in date order, of at most a year of days.  All
    tickers of a portfolio have the same kept dates, so arrays are compared by position.
    """
    series = returns.groupBy(P, "ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "r"))).alias("days"),
        F.avg("r").alias("mean"),
        (F.min("r") < F.max("r")).alias("varies"),
        F.sqrt(F.var_samp("r") * periods).alias("vol"),
    )
    series = series.select(P, "ticker", "varies", "vol", F.transform("days", lambda day: day["r"] - F.col("mean")).alias("centred"))
    a, b = (series.select(P, *(F.col(c).alias(f"{c}_{side}") for c in series.columns[1:])) for side in "ab")
    pairs = a.join(b, P).where("ticker_a <= ticker_b")

    def product(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    scale = F.sqrt(product("centred_a", "centred_a")) * F.sqrt(product("centred_b", "centred_b"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product("centred_a", "centred_b") / scale))
    return pairs.select(P, "ticker_a", "ticker_b", F.when(F.col("varies_a") & F.col("varies_b"), corr).alias("corr"), F.col("vol_a").alias("vol"))


def _both_orders(pairs: DataFrame, value: str) -> DataFrame:
    swapped = F.struct(F.col("ticker_b").alias("ticker_a"), F.col("ticker_a").alias("ticker_b"))
    orders = F.array_distinct(F.array(F.struct("ticker_a", "ticker_b"), swapped))
    return pairs.select(P, F.explode(orders).alias("pair"), value).select(P, "pair.ticker_a", "pair.ticker_b", value)


def return_correlation(returns: DataFrame) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of distinct tickers of a
    portfolio over its kept dates (null with fewer than 2 dates or zero variance)."""
    return _both_orders(_ticker_pairs(returns, 1).where("ticker_a < ticker_b"), "corr")


def risk_matrix(returns: DataFrame, periods: int = 252) -> DataFrame:
    """Correlation off the diagonal and annualized volatility on it, both x 100."""
    value = F.when(F.col("ticker_a") == F.col("ticker_b"), F.col("vol")).otherwise(F.col("corr")) * 100
    return _both_orders(_ticker_pairs(returns, periods).withColumn("value", value), "value")


def rebase(grid: DataFrame) -> DataFrame:
    """Price / the ticker's first non-null, non-zero price x 100; unchanged when there is none."""
    w = Window.partitionBy(P, "ticker")
    first = F.min_by(F.col("p"), F.when(F.col("p").isNotNull() & (F.col("p") != 0), F.col("date"))).over(w)
    return grid.withColumn("_first", first).select(
        P,
        "ticker",
        "date",
        F.col("p").alias("price"),
        F.when(F.col("_first").isNull(), F.col("p")).otherwise(F.col("p") / F.col("_first") * 100).alias("rebased"),
    )


def ticker_names(trades: DataFrame) -> DataFrame:
    """Per (portfolio, ticker), the full name on the portfolio's last row carrying the ticker."""
    return (
        trades.where(F.col("ticker").isNotNull())
        .groupBy(P, "ticker")
        .agg(F.max_by(F.struct("full_name"), F.col("row_seq")).alias("_n"))
        .select(P, "ticker", F.col("_n.full_name").alias("name"))
    )


def risk_contributions(returns: DataFrame, values: DataFrame, periods: int = 252) -> DataFrame:
    """Each held ticker's share of its portfolio's money and of its yearly volatility.

    ``values`` holds the money in a (portfolio, ticker).  A ticker contributes the
    covariance of its return with the portfolio's, scaled so that all contributions add
    up to the portfolio's volatility.
    """
    day = Window.partitionBy(P, "date")
    held = returns.join(values, [P, "ticker"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    total = F.sum("value").over(day)
    held = held.withColumn("weight", F.when(total >= 0.01, F.col("value") / total))
    held = held.withColumn("together", F.sum(F.col("weight") * F.col("r")).over(day))
    sums = held.groupBy(P, "ticker", "value").agg(
        F.any_value("weight").alias("weight"), F.covar_samp("r", "together").alias("covariance"), F.sqrt(periods * F.var_samp("together")).alias("volatility")
    )
    share = periods * F.col("weight") * F.col("covariance") / F.col("volatility")
    contribution = F.when(F.col("volatility") < 1e-9, F.lit(0.0)).when(F.col("volatility").isNotNull(), share)
    return sums.select(P, "ticker", "value", "weight", contribution.alias("contribution"), "volatility")
