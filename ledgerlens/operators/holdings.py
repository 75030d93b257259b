"""Holdings: usable trades, the average-cost fold, daily positions and valuation.

Share counts are summed as exact decimals: a sale that closes a position
brings the running total to exactly 0, so "still held" and "reset at 0"
decisions never depend on the order in which floating-point sums were taken.

The average cost is path dependent (a holding that falls to 1e-6 shares or
below resets it to 0), so trades are walked in order; only that step runs in
Python, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cost_scan import EPS, RUN, runs_with_start
from ledgerlens.operators.series import LEVEL, MONEY, P, calendar_days, spans_between, split_months
from ledgerlens.session import reuse

# A security with more trades in one portfolio is spread over tasks.
MANY_TRADES = 1_000_000
SHARES = "decimal(38,10)"


def shares_dec(col: str = "shares"):
    return F.col(col).cast(SHARES)


FOLD_COLUMNS = (P, "row_seq", "date", "isin", "shares", "price")


def unique_trades(trades: DataFrame, columns=None) -> DataFrame:
    """One row per ``row_seq``: rows sharing it are exact copies, so a distinct
    over the needed columns (a hash aggregate, combined map-side) removes them.
    Selecting the columns first keeps the scan pruned."""
    return (trades if columns is None else trades.select(*columns)).distinct()


def reject_reasons(trades: DataFrame) -> DataFrame:
    """Trades that cannot enter the cost calculation, one row per reason."""
    t = unique_trades(trades, FOLD_COLUMNS)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("isin").isNull(), F.lit("null_isin")),
            F.when(F.col("shares").isNull(), F.lit("null_shares")),
            F.when((F.col("shares") > 0) & F.col("price").isNull(), F.lit("null_buy_price")),
        )
    )
    return t.select(P, "row_seq", F.explode(reasons).alias("reason"))


def usable_condition():
    return (
        F.col("isin").isNotNull()
        & F.col("shares").isNotNull()
        & ~((F.col("shares") > 0) & F.col("price").isNull())
    )


def usable_trades(trades: DataFrame, columns=FOLD_COLUMNS) -> DataFrame:
    """Trades with an ISIN and a share count, and a price when buying; one per
    ``row_seq``.  Only the columns the cost calculation needs are kept unless
    ``columns`` is None (all columns)."""
    return unique_trades(trades.where(usable_condition()), columns)


def average_cost_basis(usable: DataFrame, extra=(), many_trades: int = MANY_TRADES) -> DataFrame:
    """The state after every usable trade: held, avg_cost and invested = held x avg_cost.

    Trades of one (portfolio, security) are walked in (date, row_seq) order.  A buy
    averages its price into the cost; a sale keeps the cost, and one that leaves at most
    ``EPS`` shares closes the position.  Each state follows from the one before, so a
    pair is read by one task, as a stream: memory does not grow with its trades.  Pairs
    with more than ``many_trades`` are read month by month instead, by many tasks (see
    ``cost_scan``).  ``extra`` input columns (such as shares and price) are carried to
    the output.
    """
    cols = [P, "isin", "row_seq", "date", "shares", "price"]
    rows = usable.select(*cols, *[c for c in extra if c not in cols])
    counts = usable.groupBy(P, "isin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > many_trades).select(P, "isin")
    if counts.isEmpty():
        return _states(rows, (P, "isin"), extra)
    large = reuse(counts)
    few = _states(rows.join(large, [P, "isin"], "left_anti"), (P, "isin"), extra)
    return few.unionByName(_states(runs_with_start(rows.join(large, [P, "isin"], "left_semi")), RUN, extra))


def _states(rows: DataFrame, keys: tuple[str, ...], extra) -> DataFrame:
    """Walk the trades of each of ``keys`` in order, on one task per key."""
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, "date", "row_seq")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    walked = ordered.mapInArrow(_walk_costs(keys), ", ".join([*fields, "held double", "avg_cost double", "invested double"]))
    return walked.select(P, "isin", "row_seq", "date", "held", "avg_cost", "invested", *extra)


def _walk_costs(keys: tuple[str, ...]):
    """A function that adds held, avg_cost and invested to sorted trades.

    It starts from nothing where a key begins, or from ``held_before`` and ``cost_before``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, cost = None, 0.0, 0.0
        for batch in batches:
            nothing = pa.repeat(pa.scalar(0.0), batch.num_rows)
            starts = [batch.column(name) if name in batch.schema.names else nothing for name in ("held_before", "cost_before")]
            columns = [*starts, batch.column("shares"), batch.column("price"), *(batch.column(name) for name in keys)]
            states = []
            for held_before, cost_before, shares, price, *key in zip(*(column.to_pylist() for column in columns)):
                if current != key:
                    current, held, cost = key, held_before, cost_before
                if shares > 0:
                    cost = (held * cost + shares * price) / (held + shares)
                    held += shares
                else:
                    held += shares
                    if held <= EPS:
                        held, cost = 0.0, 0.0
                states.append((held, cost, held * cost))
            added = [pa.array(c, pa.float64()) for c in zip(*states)] if states else [pa.array([], pa.float64())] * 3
            yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "held", "avg_cost", "invested"])

    return walk


def trade_days(basis: DataFrame) -> DataFrame:
    """Per (portfolio, security, trade day), from the fold's output (carrying
    shares and price): net traded shares, invested after the day's last trade
    and the price on the day's last row (which may be null)."""
    return basis.groupBy(P, "isin", "date").agg(
        F.sum(shares_dec()).alias("traded"),
        F.max_by(F.struct(F.col("price").alias("price")), F.col("row_seq")).alias("last_price"),
        F.max_by("invested", "row_seq").alias("invested"),
    )


def daily_positions(usable: DataFrame, as_of: str) -> DataFrame:
    """Running net shares per (portfolio, security) on every day from the
    portfolio's first usable trade to ``as_of`` (0 before the security's own
    first trade; may be negative) and the day's net traded shares."""
    per_day = usable.groupBy(P, "isin", "date").agg(F.sum(shares_dec()).cast(SHARES).alias("traded"))
    first = usable.groupBy(P).agg(F.min("date").alias("first_date"))
    calendar = usable.select(P, "isin").distinct().join(first, P).withColumn("last_date", F.to_date(F.lit(as_of)))
    upto = Window.partitionBy(P, "isin").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = per_day.select(P, "isin", "date", "traded", F.sum("traded").over(upto).cast("double").alias("shares"))
    spans = spans_between(levels, calendar, [P, "isin"], ["shares", "traded"]).withColumnRenamed("date", "changed")
    days = spans.select("*", F.explode(F.sequence("changed", "until")).alias("date"))
    traded = F.when(F.col("date") == F.col("changed"), F.col("traded").cast("double"))
    return days.select(P, "isin", "date", F.coalesce("shares", F.lit(0.0)).alias("shares"), F.coalesce(traded, F.lit(0.0)).alias("traded"))


def current_cache(cache: DataFrame, stamped: bool = False) -> DataFrame:
    """Current row per (isin, date): latest ``written_at``; on a tie a price
    beats a tombstone and the larger price wins.  Tombstones are kept.
    ``stamped`` adds the row's ``written_at``."""
    key = F.struct(F.col("written_at"), F.col("close").isNotNull(), F.col("close"))
    cur = cache.groupBy("isin", "date").agg(F.max_by(F.struct("close", "written_at"), key).alias("_c"))
    stamp = ["_c.written_at"] if stamped else []
    return cur.select("isin", "date", F.col("_c.close").alias("close"), F.col("_c.close").isNull().alias("is_tombstone"), *stamp)


def security_day_prices(current: DataFrame, isin_first: DataFrame, as_of: str) -> DataFrame:
    """Per security and day (from ``first_date`` to ``as_of``), the latest non-tombstone
    cached close on or before the day and its date, and the same for the next one from the day on.

    Bounded by securities x days, independent of how many portfolios hold them."""
    probes = calendar_days(isin_first.withColumn("_end", F.to_date(F.lit(as_of))), "first_date", "_end", ["isin"])
    ev = current.where(F.col("close").isNotNull() & (F.col("date") <= F.to_date(F.lit(as_of)))).select(
        "isin", "date", F.struct(F.col("date").alias("at"), F.col("close").alias("close")).alias("_cached")
    )
    union = probes.withColumn("_probe", F.lit(True)).unionByName(
        ev.withColumn("_probe", F.lit(False)), allowMissingColumns=True
    )
    frame = (Window.unboundedPreceding, Window.currentRow)
    upto = Window.partitionBy("isin").orderBy("date", "_probe").rowsBetween(*frame)
    after = Window.partitionBy("isin").orderBy(F.desc("date"), "_probe").rowsBetween(*frame)
    out = union.select(
        "isin", "date", "_probe", F.last("_cached", ignorenulls=True).over(upto).alias("_last"), F.last("_cached", ignorenulls=True).over(after).alias("_next")
    ).where("_probe")
    return out.select(
        "isin",
        "date",
        F.col("_last.at").alias("cached_at"),
        F.col("_last.close").alias("cached_close"),
        F.col("_next.at").alias("next_at"),
        F.col("_next.close").alias("next_close"),
    )


def holding_spans(days: DataFrame, as_of: str) -> DataFrame:
    """Per (portfolio, security), the spans ``date`` to ``until`` from one of ``trade_days`` to
    the day before the next (the last one to ``as_of``), with what stays the same meanwhile."""
    end = F.to_date(F.lit(as_of))
    order = Window.partitionBy(P, "isin").orderBy("date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(P, "isin").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price = F.col("last_price.price")
    return days.where(F.col("date") <= end).select(
        P,
        "isin",
        "date",
        F.coalesce(F.date_sub(F.lead("date").over(order), 1), end).alias("until"),
        F.min("date").over(upto).alias("first_date"),
        F.sum("traded").over(upto).cast("double").alias("shares"),
        F.coalesce("invested", F.lit(0.0)).alias("invested"),
        price.alias("trade_price"),
        F.last(F.when(price.isNotNull(), F.struct(F.col("date").alias("at"), price.alias("close"))), ignorenulls=True).over(after).alias("next_trade"),
    )


def priced_spans(usable: DataFrame, current: DataFrame, as_of: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The valuation history as spans within a month: ``shares`` and ``invested`` stay the
    same from ``date`` to ``until``, and ``prices`` has one price for each of these days.

    Only trade days and the parts of their spans are shuffled, never a row per holding
    and day; ``daily_holdings`` makes these rows where they are used.  ``start`` and
    ``end`` limit the days.

    Price cascade per day: the latest non-tombstone cached close dated from the
    pair's first trade to the day; else the price on the last row of the
    latest trade day (null if that price is null); else the next day's price.
    """
    spans = holding_spans(trade_days(average_cost_basis(usable, extra=("shares", "price"))), as_of)
    first = usable.groupBy("isin").agg(F.min("date").alias("first_date"))
    if start is not None:
        spans = spans.withColumn("date", F.greatest("date", F.to_date(F.lit(start))))
        first = first.withColumn("first_date", F.greatest("first_date", F.to_date(F.lit(start))))
    if end is not None:
        spans = spans.withColumn("until", F.least("until", F.to_date(F.lit(end))))
    daily = security_day_prices(current, first, as_of).withColumn("month", F.trunc("date", "month"))
    months = daily.groupBy("isin", "month").agg(
        F.sort_array(F.collect_list(F.struct("date", "cached_at", "cached_close", "next_at", "next_close"))).alias("_days")
    )

    def price(day):
        cached = F.when(day["cached_at"] >= F.col("first_date"), day["cached_close"])
        stored_next = (day["next_at"] <= F.col("next_trade.at")) | F.col("next_trade").isNull()
        return F.coalesce(cached, F.col("trade_price"), F.when(stored_next, day["next_close"]), F.col("next_trade.close"))

    begin = F.datediff("date", F.col("_days")[0]["date"]) + 1
    asked = F.slice("_days", begin, F.datediff("until", "date") + 1)
    return split_months(spans).join(months, ["isin", "month"]).select(
        P, "isin", "month", "date", "until", "shares", "invested", F.transform(asked, price).alias("prices")
    )


def daily_holdings(spans: DataFrame, extra=()) -> DataFrame:
    """One row per day of ``priced_spans``, with valuation and unrealized gain; ``extra`` columns are kept."""
    days = spans.select(P, "isin", "date", "shares", "invested", *extra, F.posexplode("prices").alias("_day", "price"))
    valuation = F.col("shares") * F.col("price")
    return days.select(
        P,
        "isin",
        F.date_add("date", F.col("_day")).alias("date"),
        "shares",
        "invested",
        "price",
        valuation.alias("valuation"),
        (valuation - F.col("invested")).alias("unrealized"),
        *extra,
    )


def valuation_history(usable: DataFrame, current: DataFrame, as_of: str) -> DataFrame:
    """Daily shares, invested, price, valuation and unrealized gain per (portfolio, security)."""
    return daily_holdings(priced_spans(usable, current, as_of))


def holdings_on(days: DataFrame, current: DataFrame, wanted: DataFrame, as_of: str) -> DataFrame:
    """The rows of ``valuation_history`` for the (portfolio, date) pairs in ``wanted`` alone.

    ``days`` are ``trade_days``.  Only trade days, stored prices and the wanted
    days are sorted; no day between them is built.
    """
    end = F.to_date(F.lit(as_of))
    days = days.where(F.col("date") <= end)
    first = days.groupBy(P, "isin").agg(F.min("date").alias("first_date"))
    probes = first.join(wanted.select(P, "date").distinct(), P).where(F.col("date").between(F.col("first_date"), end))

    def price_at(rank: int, price: str):
        return F.when(F.col(price).isNotNull(), F.struct(F.col("date").alias("at"), F.lit(rank).alias("rank"), F.col(price).alias("price")))

    def around(events: DataFrame, asked: DataFrame, keys: list[str]):
        """Events and asked days in one table, with the windows up to a row and from the day after it."""
        union = asked.withColumn("_probe", F.lit(True)).unionByName(events.withColumn("_probe", F.lit(False)), allowMissingColumns=True)
        frame = (Window.unboundedPreceding, Window.currentRow)
        upto = Window.partitionBy(*keys).orderBy("date", "_probe").rowsBetween(*frame)
        after = Window.partitionBy(*keys).orderBy(F.desc("date"), F.desc("_probe")).rowsBetween(*frame)
        return union, upto, after

    union, upto, after = around(days.withColumn("_traded", price_at(1, "last_price.price")), probes, [P, "isin"])
    held = union.select(
        P,
        "isin",
        "date",
        "first_date",
        "_probe",
        F.coalesce(F.sum("traded").over(upto), F.lit(0).cast(SHARES)).cast("double").alias("shares"),
        F.coalesce(F.last("invested", ignorenulls=True).over(upto), F.lit(0.0)).alias("invested"),
        F.last("last_price", ignorenulls=True).over(upto).alias("_trade_price"),
        F.last("_traded", ignorenulls=True).over(after).alias("_next_traded"),
    ).where("_probe")
    stored = current.where(F.col("close").isNotNull() & (F.col("date") <= end)).select("isin", "date", price_at(0, "close").alias("_stored"))
    union, upto, after = around(stored, probes.select("isin", "date").distinct(), ["isin"])
    prices = union.select(
        "isin",
        "date",
        "_probe",
        F.last("_stored", ignorenulls=True).over(upto).alias("_cached"),
        F.last("_stored", ignorenulls=True).over(after).alias("_next_cached"),
    ).where("_probe")
    cached = F.when(F.col("_cached.at") >= F.col("first_date"), F.col("_cached.price"))
    price = F.coalesce(cached, F.col("_trade_price.price"), F.least("_next_cached", "_next_traded")["price"])
    valued = held.drop("_probe").join(prices.drop("_probe"), ["isin", "date"], "left").withColumn("price", price)
    valuation = F.col("shares") * F.col("price")
    return valued.select(
        P, "isin", "date", "shares", "invested", "price", valuation.alias("valuation"), (valuation - F.col("invested")).alias("unrealized")
    )


def cost_by_trade_day(days: DataFrame) -> DataFrame:
    """Total invested per portfolio after each day with trades, from the changes of each security's cost."""
    zero = F.lit(0).cast(LEVEL)
    invested = F.coalesce(F.col("invested").cast(LEVEL), zero)
    before = F.lag(invested).over(Window.partitionBy(P, "isin").orderBy("date"))
    changes = days.select(P, "date", (invested - F.coalesce(before, zero)).alias("change"))
    daily = changes.groupBy(P, "date").agg(F.sum("change").alias("change"))
    upto = Window.partitionBy(P).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(P, "date", F.sum("change").over(upto).cast("double").alias("balance"))


def realized_gains(usable: DataFrame) -> DataFrame:
    """Gains from sales at average cost, per portfolio, security and UK tax year (from 6 April).

    Shares sold beyond the holding are ignored.  Sales without a price are counted
    as ``unpriced`` and left out of the sums.
    """
    basis = average_cost_basis(usable, extra=("shares", "price"))
    order = Window.partitionBy(P, "isin").orderBy("date", "row_seq")
    sales = basis.select("*", F.lag("held").over(order).alias("_held"), F.lag("avg_cost").over(order).alias("_cost"))
    sales = sales.where((F.col("shares") < 0) & (F.col("_held") > 0))
    sold = F.least(-F.col("shares"), F.col("_held"))
    priced = F.col("price").isNotNull()
    zero = F.lit(0).cast(MONEY)
    tax_year = F.year("date") - F.when(F.date_format("date", "MMdd") < "0406", 1).otherwise(0)
    sums = sales.groupBy(P, "isin", tax_year.alias("tax_year")).agg(
        F.count("price").alias("disposals"),
        F.count(F.when(~priced, 1)).alias("unpriced"),
        F.coalesce(F.sum((sold * F.col("price")).cast(MONEY)), zero).alias("_proceeds"),
        F.coalesce(F.sum(F.when(priced, sold * F.col("_cost")).cast(MONEY)), zero).alias("_spent"),
    )
    return sums.select(
        P,
        "isin",
        "tax_year",
        "disposals",
        "unpriced",
        F.round("_proceeds", 6).cast("double").alias("proceeds"),
        F.round("_spent", 6).cast("double").alias("cost"),
        F.round(F.col("_proceeds") - F.col("_spent"), 6).cast("double").alias("gain"),
    )


def holdings_totals(history: DataFrame) -> DataFrame:
    """Per portfolio and day: total invested, total valuation (nulls as 0) and a day counter from 1."""
    daily = history.groupBy(P, "date").agg(
        F.sum(F.col("invested").cast(MONEY)).cast("double").alias("balance"),
        F.coalesce(F.sum(F.col("valuation").cast(MONEY)), F.lit(0).cast(MONEY)).cast("double").alias("valuation"),
    )
    w = Window.partitionBy(P).orderBy("date")
    return daily.select(P, "date", "balance", "valuation", F.row_number().over(w).cast("bigint").alias("transaction_number"))


def security_names(trades: DataFrame) -> DataFrame:
    """Per (portfolio, security): first non-null name and ticker in sheet order,
    and for that ticker the name on the portfolio's last row carrying it."""
    t = trades.where(F.col("isin").isNotNull())
    names = t.groupBy(P, "isin").agg(
        F.min_by("full_name", F.when(F.col("full_name").isNotNull(), F.col("row_seq"))).alias("isin_name"),
        F.min_by("ticker", F.when(F.col("ticker").isNotNull(), F.col("row_seq"))).alias("ticker"),
    )
    ticker_names = (
        trades.where(F.col("ticker").isNotNull())
        .groupBy(P, "ticker")
        .agg(F.max_by(F.struct("full_name"), F.col("row_seq")).alias("_tn"))
    )
    return names.join(ticker_names, [P, "ticker"], "left").select(
        P, "isin", "isin_name", "ticker", F.col("_tn.full_name").alias("ticker_name")
    )


def active_tickers(trades: DataFrame) -> DataFrame:
    """Tickers whose exact net shares over all the portfolio's trades are > 0.

    Each share count is taken as its shortest decimal form, with up to 20 places."""
    t = unique_trades(trades, (P, "row_seq", "ticker", "shares")).where(
        F.col("ticker").isNotNull() & F.col("shares").isNotNull()
    )
    net = t.groupBy(P, "ticker").agg(F.sum(F.col("shares").cast("decimal(38,20)")).alias("_net"))
    return net.where(F.col("_net") > 0).select(P, "ticker", F.col("_net").cast("double").alias("net_shares"))
