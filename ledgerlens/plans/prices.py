"""Named price queries: quotes, FX conversion and the price-cache refresh chain."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import holdings as hold
from ledgerlens.operators import prices as px
from ledgerlens.session import reuse
from ledgerlens.sources.tables import (
    read_fx_rates,
    read_listing_searches,
    read_listings,
    read_price_cache,
    read_quotes,
    read_trades,
)

AS_OF = "2025-12-31"
MAX_GAP_DAYS = 7


def price_cache_current(spark: SparkSession, root: str) -> DataFrame:
    """Current cache row per security and day, tombstones included."""
    return hold.current_cache(read_price_cache(spark, root))


def quotes_major_units(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch per bar, close or adjusted close chosen per series, pence turned into pounds."""
    return px.major_units(px.latest_bars(read_quotes(spark, root)))


def convert_quotes_to_gbp(spark: SparkSession, root: str) -> DataFrame:
    """Quote series converted to pounds with same-day rates filled along the series' own dates."""
    bars = px.major_units(px.latest_bars(read_quotes(spark, root)))
    rates = px.day_rates(read_fx_rates(spark, root))
    return px.convert_to_home(bars, rates, ["provider", "symbol"]).select(
        "provider", "symbol", "date", "price_gbp", "converted"
    )


def resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Secondary-provider symbol and currency per searched ISIN."""
    return px.resolve_symbols(read_listings(spark, root))


class RefreshInputs:
    """The chain of a price-cache refresh over one data folder, or over another ``cache``."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF, max_gap_days: int = MAX_GAP_DAYS, cache: DataFrame | None = None):
        self.trades = read_trades(spark, root)
        self.usable = hold.usable_trades(self.trades)
        self.cache = read_price_cache(spark, root) if cache is None else cache
        self.current = hold.current_cache(self.cache)
        self.as_of = as_of
        self.max_gap_days = max_gap_days
        self.spark = spark
        self.root = root

    def required(self) -> DataFrame:
        return px.required_dates(self.usable, self.as_of)

    @cached_property
    def _missing(self) -> DataFrame:
        return reuse(px.missing_dates(self.required(), self.cache))

    def missing(self) -> DataFrame:
        return self._missing

    def blocks(self) -> DataFrame:
        return px.fetch_blocks(self.missing(), self.max_gap_days)

    @cached_property
    def _fetched(self) -> DataFrame:
        bars = px.major_units(px.latest_bars(read_quotes(self.spark, self.root)))
        rates = px.day_rates(read_fx_rates(self.spark, self.root))
        symbols = px.resolve_symbols(read_listings(self.spark, self.root))
        return reuse(px.backfill(self.blocks(), px.primary_tickers(self.trades), symbols, bars, rates))

    def fetched(self) -> DataFrame:
        return self._fetched

    def tombstones(self) -> DataFrame:
        return px.tombstones(self.missing(), self.fetched())

    def upserted(self) -> DataFrame:
        return px.upsert(self.current, self.fetched(), self.tombstones())


def required_price_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days on which some portfolio needs a price for a security, with the number of such portfolios."""
    return RefreshInputs(spark, root).required()


def missing_price_dates(spark: SparkSession, root: str) -> DataFrame:
    """Required price days the cache does not answer yet."""
    return RefreshInputs(spark, root).missing()


def price_fetch_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Missing price days grouped into request blocks (gap > 7 days starts a new block)."""
    return RefreshInputs(spark, root).blocks()


def backfill_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Prices fetched for each block, primary provider first."""
    return RefreshInputs(spark, root).fetched()


def price_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Missing price days no provider filled."""
    return RefreshInputs(spark, root).tombstones()


def price_cache_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The cache after merging fetched prices and tombstones."""
    return RefreshInputs(spark, root).upserted()


def price_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What one refresh does per security: missing days, request blocks, days
    filled by each provider and new tombstones."""
    x = RefreshInputs(spark, root)
    missing = x.missing()
    blocks = x.blocks()
    fetched = x.fetched()
    dead = x.tombstones()
    m = missing.groupBy("isin").agg(F.count(F.lit(1)).alias("missing_days"))
    b = blocks.groupBy("isin").agg(F.count(F.lit(1)).alias("blocks"))
    f = fetched.groupBy("isin").agg(
        F.count(F.when(F.col("provider") == "primary", 1)).alias("primary_days"),
        F.count(F.when(F.col("provider") == "secondary", 1)).alias("secondary_days"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices"),
    )
    d = dead.groupBy("isin").agg(F.count(F.lit(1)).alias("tombstones"))
    out = m.join(b, "isin", "left").join(f, "isin", "left").join(d, "isin", "left")
    return out.select(
        "isin",
        "missing_days",
        "blocks",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("primary_days", "secondary_days", "null_prices", "tombstones")],
    )


def provider_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per security and month, where the required price days come from: stored
    prices, stored tombstones, the primary or secondary provider in this refresh,
    or new tombstones.  The five parts add up to the required days."""
    x = RefreshInputs(spark, root)
    required = x.required().select("isin", "date")
    stored = x.current.select("isin", "date", F.col("is_tombstone").alias("_stored_dead"))
    fetched = x.fetched().select("isin", "date", F.col("provider").alias("_provider"))
    dead = x.tombstones().select("isin", "date", F.lit(True).alias("_new_dead"))
    rows = required.join(stored, ["isin", "date"], "left").join(fetched, ["isin", "date"], "left").join(dead, ["isin", "date"], "left")
    stored_now = F.col("_stored_dead").isNotNull()
    return rows.groupBy("isin", F.last_day("date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("required_days"),
        F.count(F.when(stored_now & ~F.col("_stored_dead"), 1)).alias("cached_days"),
        F.count(F.when(stored_now & F.col("_stored_dead"), 1)).alias("cached_tombstones"),
        F.count(F.when(~stored_now & (F.col("_provider") == "primary"), 1)).alias("primary_days"),
        F.count(F.when(~stored_now & (F.col("_provider") == "secondary"), 1)).alias("secondary_days"),
        F.count(F.when(F.col("_new_dead"), 1)).alias("new_tombstones"),
    )


def secondary_price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Price requests to the secondary provider, under the symbol each security had on the missing days."""
    x = RefreshInputs(spark, root)
    return px.symbol_requests(x.missing(), read_listing_searches(spark, root), x.max_gap_days)


def provider_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How far both providers' pound prices of a security lie apart, to catch wrong symbols and pence errors."""
    symbols = px.resolve_symbols(read_listings(spark, root))
    return px.provider_gaps(read_trades(spark, root), symbols, convert_quotes_to_gbp(spark, root))
