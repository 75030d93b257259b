"""Named risk queries over the last year of held tickers' primary-provider prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import holdings as hold
from ledgerlens.operators import prices as px
from ledgerlens.operators import risk
from ledgerlens.operators.series import MONEY, P
from ledgerlens.plans.holdings import HoldingsInputs
from ledgerlens.sources.tables import read_quotes, read_trades

AS_OF = "2025-12-31"
WINDOW_DAYS = 365
PERIODS = 252  # trading days per year for annualizing


class RiskInputs:
    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF, days: int = WINDOW_DAYS):
        self.trades = read_trades(spark, root)
        tickers = hold.active_tickers(self.trades)
        closes = risk.primary_closes(px.latest_bars(read_quotes(spark, root)))
        self.grid = risk.price_grid(tickers, closes, as_of, days)

    def returns(self) -> DataFrame:
        return risk.log_returns(self.grid)

    def complete(self) -> DataFrame:
        return risk.complete_days(self.returns())


def daily_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns over the last year of each ticker a portfolio still holds."""
    return RiskInputs(spark, root).returns()


def complete_return_days(spark: SparkSession, root: str) -> DataFrame:
    """Only the days on which every held ticker of the portfolio has a return."""
    return RiskInputs(spark, root).complete()


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily log returns for every pair of distinct held tickers."""
    return risk.return_correlation(RiskInputs(spark, root).complete())


def annualized_volatility(spark: SparkSession, root: str, periods: int = PERIODS) -> DataFrame:
    """Annualized volatility of each held ticker's daily log returns."""
    return risk.annualized_volatility(RiskInputs(spark, root).complete(), periods)


def risk_matrix(spark: SparkSession, root: str, periods: int = PERIODS) -> DataFrame:
    """Correlation off the diagonal and annualized volatility on it, in percent."""
    return risk.risk_matrix(RiskInputs(spark, root).complete(), periods)


def rebased_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Last year's prices of each held ticker rebased to 100 at its first usable price."""
    x = RiskInputs(spark, root)
    names = risk.ticker_names(x.trades)
    return risk.rebase(x.grid).join(names, [P, "ticker"], "left").select(
        P, "ticker", "name", "date", "price", "rebased"
    )


def risk_contributions(spark: SparkSession, root: str, periods: int = PERIODS) -> DataFrame:
    """Which held tickers make a portfolio volatile, next to their share of its money."""
    holdings = HoldingsInputs.read(spark, root, AS_OF)
    valued = holdings.on(holdings.portfolios().select(P, F.col("last_date").alias("date")))
    tickers = holdings.names().where(F.col("ticker").isNotNull()).select(P, "isin", "ticker")
    values = valued.join(tickers, [P, "isin"]).groupBy(P, "ticker").agg(F.sum(F.col("valuation").cast(MONEY)).cast("double").alias("value"))
    return risk.risk_contributions(RiskInputs(spark, root).complete(), values, periods)
