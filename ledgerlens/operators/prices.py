"""Price maintenance: clean quotes, FX conversion and the shared price-cache refresh.

The cache is shared by all portfolios, so demand is computed per security:
which days some portfolio needs a price for, which of those the cache does
not answer, how they group into request blocks, which landed provider bars
fill each block, and which days stay unanswered (tombstones).

Scale notes: the days a security is required are found with a sweep over
holding *intervals* (one +1/-1 event pair per interval), so the work grows
with trades plus securities x days, not portfolios x securities x days.
Provider bars are matched to blocks by an equi-join on (symbol, date) after
expanding each block to its days, never by a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.holdings import EPS, SHARES, shares_dec
from ledgerlens.operators.series import P, calendar_days, carry_at, date_blocks, numbered_blocks, utc_day

PENCE = ("GBp", "GBX")  # currency codes quoted in pence (case matters)
HOME = "GBP"


def latest_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (provider, symbol, date): the latest fetch; on a tie the larger close, null lowest.

    Rows still tied (same fetch time and close) are settled by the larger
    adjusted close and then the larger currency code, nulls lowest, so the
    choice never depends on row order."""
    key = bar_order()
    won = quotes.groupBy("provider", "symbol", "date").agg(
        F.max_by(F.struct("close", "adjusted_close", "currency"), key).alias("_b")
    )
    return won.select("provider", "symbol", "date", "_b.close", "_b.adjusted_close", "_b.currency")


def bar_order():
    return F.struct(
        F.col("fetched_at"),
        F.col("close").isNotNull(),
        F.col("close"),
        F.col("adjusted_close").isNotNull(),
        F.col("adjusted_close"),
        F.col("currency").isNotNull(),
        F.col("currency"),
    )


def major_units(bars: DataFrame) -> DataFrame:
    """Choose close or adjusted close per series and turn pence into pounds.

    The secondary provider's series use ``adjusted_close`` when the series has
    any; the primary provider's always use ``close``.  A null currency is GBP.
    """
    series = Window.partitionBy("provider", "symbol")
    has_adj = F.count("adjusted_close").over(series) > 0
    value = F.when((F.col("provider") == "secondary") & has_adj, F.col("adjusted_close")).otherwise(F.col("close"))
    cur = F.coalesce(F.col("currency"), F.lit(HOME))
    pence = cur.isin(*PENCE)
    return bars.select(
        "provider",
        "symbol",
        "date",
        F.when(pence, value / 100).otherwise(value).alias("price"),
        F.when(pence, F.lit(HOME)).otherwise(cur).alias("currency"),
    )


def day_rates(fx: DataFrame) -> DataFrame:
    """Per currency and date the largest non-null rate (GBP per unit)."""
    return fx.where(F.col("rate").isNotNull()).groupBy("currency", "date").agg(F.max("rate").alias("rate"))


def rate_coverage(rates: DataFrame) -> DataFrame:
    """Per currency and every calendar day of its rate range, the number of
    rate dates up to that day.  Its size is currencies x days."""
    span = rates.groupBy("currency").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = calendar_days(span, "_lo", "_hi", ["currency", "_lo", "_hi"])
    marked = days.join(rates.select("currency", "date", F.lit(1).alias("_has")), ["currency", "date"], "left")
    w = Window.partitionBy("currency").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select("currency", "date", "_lo", "_hi", F.sum(F.coalesce("_has", F.lit(0))).over(w).alias("_cum"))


def convert_to_home(prices: DataFrame, rates: DataFrame, series_keys) -> DataFrame:
    """Convert each series' prices to pounds with same-day rates.

    A series in GBP passes unchanged.  A series whose currency has no rate
    between its first and last date passes unconverted.  Otherwise each date
    takes that day's rate, a missing one the series' latest earlier rate, else
    its earliest later rate; rates on days without a price are ignored, so a
    series none of whose days has a rate converts to null.

    ``rates`` is a (currency, date, rate) table; it and its per-day coverage
    counts do not grow with the number of series.  The input is read once: the
    series span comes from windows.
    """
    keys = list(series_keys)
    cov = rate_coverage(rates)
    series = Window.partitionBy(*keys, "currency")
    fwd = series.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = series.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_rate = prices.join(rates, ["currency", "date"], "left")
    filled = with_rate.select(
        *prices.columns,
        "rate",
        F.coalesce(F.last("rate", ignorenulls=True).over(fwd), F.last("rate", ignorenulls=True).over(bwd)).alias("_r"),
        F.min("date").over(series).alias("_first"),
        F.max("date").over(series).alias("_last"),
    )
    # Number of rate dates in [first, last]: coverage count at the (clamped) last
    # day minus the count at the day before the first.
    lo_c = cov.groupBy("currency").agg(F.min("date").alias("_clo"), F.max("date").alias("_chi"))
    x = filled.join(lo_c, "currency", "left")
    day_b = F.date_sub("_first", 1)
    probe_b = F.when(day_b < F.col("_clo"), None).otherwise(F.least(day_b, F.col("_chi")))
    probe_e = F.when(F.col("_last") < F.col("_clo"), None).otherwise(F.least(F.col("_last"), F.col("_chi")))
    x = x.withColumn("_pb", probe_b).withColumn("_pe", probe_e)
    cb = cov.select("currency", F.col("date").alias("_pb"), F.col("_cum").alias("_cum_b"))
    ce = cov.select("currency", F.col("date").alias("_pe"), F.col("_cum").alias("_cum_e"))
    x = x.join(cb, ["currency", "_pb"], "left").join(ce, ["currency", "_pe"], "left")
    has_rate = (F.coalesce("_cum_e", F.lit(0)) - F.coalesce("_cum_b", F.lit(0))) > 0
    convert = (F.col("currency") != HOME) & has_rate
    return x.select(
        *prices.columns,
        F.when(convert, F.col("price") * F.col("_r")).otherwise(F.col("price")).alias("price_gbp"),
        convert.alias("converted"),
    )


def resolve_symbols(listings: DataFrame, *others: str) -> DataFrame:
    """Secondary-provider symbol ``<code>.<exchange>`` and currency from each ISIN's first search hit.

    ``others`` are columns to keep."""
    first = F.col("hits")[0]
    return listings.where(F.size("hits") > 0).select(
        "isin",
        F.concat(first["code"], F.lit("."), first["exchange"]).alias("symbol"),
        F.coalesce(first["currency"], F.lit(HOME)).alias("currency"),
        *others,
    )


def required_dates(usable: DataFrame, as_of: str) -> DataFrame:
    """Distinct (isin, date) some portfolio needs a price for, with the number of such portfolios.

    A day is required while the running net shares of the (portfolio,
    security) since its first trade are > 1e-6 (up to ``as_of``), and on every
    day with non-zero net traded shares (even after ``as_of``).
    """
    end = F.to_date(F.lit(as_of))
    days = usable.groupBy(P, "isin", "date").agg(F.sum(shares_dec()).alias("traded"))
    w = Window.partitionBy(P, "isin").orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = days.select(
        "isin",
        "date",
        "traded",
        F.sum("traded").over(run).alias("pos"),
        F.lead("date").over(w).alias("_next"),
    )
    # One interval per step in a single pass: the days until the next trade
    # while holding, else the trade day itself when shares changed hands.
    holding = (F.col("pos") > F.lit(EPS).cast(SHARES)) & (F.col("date") <= end)
    upto = F.when(holding, F.least(F.coalesce(F.date_sub("_next", 1), end), end)).when(
        F.col("traded") != 0, F.col("date")
    )
    intervals = steps.select("isin", F.col("date").alias("_from"), upto.alias("_to")).where(F.col("_to").isNotNull())
    edge = F.explode(
        F.array(
            F.struct(F.col("_from").alias("date"), F.lit(1).alias("_d")),
            F.struct(F.date_add("_to", 1).alias("date"), F.lit(-1).alias("_d")),
        )
    )
    events = intervals.select("isin", edge.alias("_e")).select("isin", "_e.date", "_e._d")
    per_day = events.groupBy("isin", "date").agg(F.sum("_d").alias("_d"))
    span = per_day.groupBy("isin").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    probes = calendar_days(span, "_lo", "_hi", ["isin"])
    swept = probes.join(per_day, ["isin", "date"], "left")
    sw = Window.partitionBy("isin").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = swept.withColumn("portfolios", F.sum(F.coalesce("_d", F.lit(0))).over(sw))
    return counted.where(F.col("portfolios") > 0).select("isin", "date", F.col("portfolios").cast("bigint").alias("portfolios"))


def missing_dates(required: DataFrame, cache: DataFrame) -> DataFrame:
    """Required days with no cache row at all (a tombstone counts as present)."""
    present = cache.select("isin", "date").distinct()
    return required.select("isin", "date").join(present, ["isin", "date"], "left_anti")


def fetch_blocks(missing: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Contiguous request blocks of each security's missing days."""
    return date_blocks(missing, ["isin"], max_gap_days)


def primary_tickers(trades: DataFrame) -> DataFrame:
    """One primary-provider ticker per ISIN: the first non-null one by (portfolio_id, row_seq)."""
    t = trades.where(F.col("isin").isNotNull() & F.col("ticker").isNotNull())
    return t.groupBy("isin").agg(F.min_by("ticker", F.struct(P, "row_seq")).alias("ticker"))


def backfill(blocks: DataFrame, tickers: DataFrame, symbols: DataFrame, bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Fill each block from the primary provider, or from the secondary only
    when the primary has no bar in the whole block; convert per block."""
    block_days = blocks.select("isin", "block_start", F.explode(F.sequence("block_start", "block_end")).alias("date"))
    wanted = block_days.join(tickers, "isin", "left").join(
        symbols.select("isin", F.col("symbol").alias("_secondary")), "isin", "left"
    )
    primary = bars.where(F.col("provider") == "primary").select(
        F.col("symbol").alias("ticker"), "date", "price", "currency"
    )
    secondary = bars.where(F.col("provider") == "secondary").select(
        F.col("symbol").alias("_secondary"), "date", "price", "currency"
    )
    p_rows = wanted.join(primary, ["ticker", "date"]).select("isin", "block_start", "date", "price", "currency", F.lit("primary").alias("provider"))
    s_rows = wanted.join(secondary, ["_secondary", "date"]).select("isin", "block_start", "date", "price", "currency", F.lit("secondary").alias("provider"))
    both = p_rows.unionByName(s_rows)
    w = Window.partitionBy("isin", "block_start")
    chosen = both.withColumn("_has_primary", F.max(F.col("provider") == "primary").over(w)).where(
        (F.col("provider") == "primary") | ~F.col("_has_primary")
    )
    converted = convert_to_home(chosen.drop("_has_primary"), rates, ["isin", "block_start"])
    return converted.select("isin", "date", F.col("price_gbp").alias("price"), "provider")


def tombstones(missing: DataFrame, fetched: DataFrame) -> DataFrame:
    """Missing days no provider filled, recorded with a null close."""
    return missing.join(fetched.select("isin", "date"), ["isin", "date"], "left_anti").select(
        "isin", "date", F.lit(None).cast("double").alias("close")
    )


def upsert(current: DataFrame, fetched: DataFrame, dead: DataFrame) -> DataFrame:
    """Old and new cache rows, newest source winning per (isin, date): fetched bars, then tombstones, then the cache.
    If the cache rows have ``written_at``, they keep it; new rows have none yet."""
    values = [c for c in ("close", "written_at") if c in current.columns]
    rows = (
        fetched.select("isin", "date", F.col("price").alias("close"), F.lit(2).alias("_gen"))
        .unionByName(dead.select("isin", "date", "close", F.lit(1).alias("_gen")))
        .unionByName(current.select("isin", "date", *values, F.lit(0).alias("_gen")), allowMissingColumns=True)
    )
    won = rows.groupBy("isin", "date").agg(F.max_by(F.struct(*values), F.col("_gen")).alias("_c"))
    return won.select("isin", "date", *(f"_c.{c}" for c in values))


def symbol_requests(missing: DataFrame, searches: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Requests to the secondary provider for the missing days, each under the symbol of its time.

    A day takes the symbol and currency of its security's latest usable search up to
    that day (UTC), else of the earliest one.  Within a request block, a change of either
    starts a new request.  Securities without a usable search give none.
    """
    found = resolve_symbols(searches, "searched_at").where(F.col("symbol").isNotNull())
    found = found.select("isin", utc_day("searched_at").alias("date"), "searched_at", F.struct("symbol", "currency").alias("listing"))
    per_day = found.groupBy("isin", "date").agg(F.max_by("listing", "searched_at").alias("listing"))
    earliest = found.groupBy("isin").agg(F.min_by("listing", "searched_at").alias("earliest"))
    days = carry_at(per_day, numbered_blocks(missing, ["isin"], max_gap_days), ["isin"], ["listing"]).join(earliest, "isin")
    days = days.select("isin", "block", "date", F.coalesce("listing", "earliest").alias("listing"))
    block = Window.partitionBy("isin", "block").orderBy("date")
    changed = F.lag("listing").over(block) != F.col("listing")
    runs = days.withColumn("_new", F.when(changed, 1).otherwise(0)).withColumn("run", F.sum("_new").over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    requests = runs.groupBy("isin", "block", "run", "listing").agg(
        F.min("date").alias("request_start"), F.max("date").alias("request_end"), F.count(F.lit(1)).alias("days")
    )
    return requests.select("isin", "request_start", "request_end", "listing.symbol", "listing.currency", "days")


def provider_gaps(trades: DataFrame, symbols: DataFrame, converted: DataFrame) -> DataFrame:
    """Per traded security, how the secondary provider's pound prices relate to the primary's.

    A median ratio near 100 or 0.01 tells of pence taken for pounds; one far from 1, of a
    wrong symbol.  Only days on which both prices are above 0 are compared.
    """
    pairs = primary_tickers(trades).join(symbols.select("isin", "symbol"), "isin")
    prices = converted.where(F.col("price_gbp") > 0)

    def series(provider: str, name: str) -> DataFrame:
        return prices.where(F.col("provider") == provider).select(F.col("symbol").alias(name), "date", F.col("price_gbp").alias(provider))

    days = pairs.join(series("primary", "ticker"), "ticker").join(series("secondary", "symbol"), ["symbol", "date"])
    ratio = F.col("secondary") / F.col("primary")
    return days.groupBy("isin", "ticker", "symbol").agg(
        F.count(F.lit(1)).alias("days"), F.median(ratio).alias("median_ratio"), F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio")
    )
