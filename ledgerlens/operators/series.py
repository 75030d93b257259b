"""Generic time-series building blocks: calendars, as-of carry, running totals, de-duplication.

All windows here are partitioned by the caller's keys.  The as-of operators
take *sparse* events (one row per key and change) and *probe* rows (the days
or month-ends a report needs) and answer the probes with a single partitioned
window over their union, so no dense key x day grid is built unless the probes
themselves are that grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

P = "portfolio_id"
MONEY = "decimal(38,10)"
LEVEL = "decimal(37,10)"  # one digit less than MONEY: the difference of two levels keeps all ten places
_FLAG = "_is_probe"


def money(col: str | Column) -> Column:
    """Exact decimal view of a money amount, so sums do not depend on row order."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: str | Column) -> Column:
    """Order-independent sum of a double money column, returned as double."""
    return F.sum(money(col)).cast("double")


def utc_day(timestamp: str) -> Column:
    """The UTC day of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def slice_dates(df: DataFrame, start=None, end=None, date: str = "date") -> DataFrame:
    """Rows dated in ``[start, end]``, both ends inclusive; a missing end is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date) >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col(date) <= F.to_date(F.lit(end)))
    return df.where(cond)


def calendar_days(bounds: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    """Every day from ``start`` to ``end`` (inclusive) for each bounds row.

    Rows with a null bound or ``start > end`` give no days (``sequence`` would
    otherwise count down).
    """
    return bounds.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    ).select(*keep, F.explode(F.sequence(F.col(start), F.col(end))).alias("date"))


def spans_between(events: DataFrame, calendar: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The spans ``date`` to ``until`` in which the latest event of a key stays the same.

    They cover each ``calendar`` row's days from ``first_date`` to ``last_date``; before the
    first event, ``values`` are null.  ``events`` has one row per key and date.
    """
    opening = calendar.select(*keys, "first_date", "last_date", F.lit(None).cast("date").alias("date"))
    union = opening.unionByName(events.select(*keys, "date", *values), allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy(F.col("date").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = (F.last(name, ignorenulls=True).over(upto) for name in ("first_date", "last_date"))
    return union.select(
        *keys, F.greatest("date", first).alias("date"), F.least(F.date_sub(F.lead("date").over(order), 1), last).alias("until"), last.alias("_last"), *values
    ).where(F.col("_last").isNotNull() & (F.col("date") <= F.col("until"))).drop("_last")


def split_months(spans: DataFrame) -> DataFrame:
    """Cut spans from ``date`` to ``until`` at the ends of months; ``month`` is each part's first of the month."""
    months = F.explode(F.sequence(F.trunc("date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")))
    parts = spans.where(F.col("date") <= F.col("until")).withColumn("month", months)
    return parts.withColumns({"date": F.greatest("date", "month"), "until": F.least("until", F.last_day("month"))})


def span_days(spans: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per day of each span, with the columns ``keep``."""
    return spans.select(*keep, F.explode(F.sequence("date", "until")).alias("_day")).withColumnRenamed("_day", "date")


def trailing_means(spans: DataFrame, keys: Sequence[str], value: str, days: int, out: str) -> DataFrame:
    """Per day of gapless ``spans``, the mean of ``value`` over the day and the ``days - 1``
    before it (fewer at the start).

    Each span takes along the last values before it, so its days need no window of their own."""
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - days, -1)
    length = F.least(F.datediff("until", "date") + 1, F.lit(days - 1))
    recent = F.flatten(F.collect_list(F.array_repeat(F.col(value), length)).over(before))
    # In a step of its own, so that the window sees spans and not their days.
    rows = spans.withColumn("_recent", recent).select(*keys, "date", value, "_recent", F.explode(F.sequence("date", "until")).alias("_day"))
    own = F.datediff("_day", "date") + 1
    kept = F.least(F.size("_recent"), days - own)
    window = F.concat(F.slice("_recent", F.size("_recent") - kept + 1, kept), F.array_repeat(F.col(value), own))
    mixed = F.aggregate(window, F.lit(0.0), lambda total, x: total + x) / (kept + own)
    same = sum([F.col(value)] * days, F.lit(0.0)) / days
    return rows.select(*keys, F.col("_day").alias("date"), F.when(own >= days, same).otherwise(mixed).alias(out))


def month_ends(bounds: DataFrame, start: str, end: str, keep: Sequence[str]) -> DataFrame:
    """One row per calendar month touched by ``[start, end]``.

    ``month_end`` is the month's calendar last day; ``cutoff`` is the last day
    of the month inside the range (the range end for a partial final month).
    """
    months = bounds.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    ).select(
        *keep,
        F.col(end).alias("_range_end"),
        F.explode(
            F.sequence(
                F.trunc(F.col(start), "month"),
                F.trunc(F.col(end), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_month_start"),
    )
    return months.select(
        *keep,
        F.last_day("_month_start").alias("month_end"),
        F.least(F.last_day("_month_start"), F.col("_range_end")).alias("cutoff"),
    )


def carry_at(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    event_date: str = "date",
    probe_date: str = "date",
) -> DataFrame:
    """As-of lookup: for each probe row, the latest non-null value of each of
    ``values`` among events of the same keys dated on or before the probe.

    Implemented as one window over the union of events and probes, partitioned
    by ``keys`` (one shuffle, no join).  An event and a probe on the same day:
    the event counts.  Values stay null when no event qualifies.
    """
    ev = events.select(
        *keys,
        F.col(event_date).alias("_at"),
        *[F.col(v) for v in values],
        F.lit(False).alias(_FLAG),
    )
    pr = probes.withColumn("_at", F.col(probe_date)).withColumn(_FLAG, F.lit(True))
    pr = pr.select(*[c for c in pr.columns if c not in values])
    union = pr.unionByName(ev, allowMissingColumns=True)
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_at"), F.col(_FLAG))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for v in values:
        union = union.withColumn(v, F.last(F.col(v), ignorenulls=True).over(w))
    return union.where(F.col(_FLAG)).drop(_FLAG, "_at")


def running_total_at(
    deltas: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    delta: str,
    out: str,
    event_date: str = "date",
    probe_date: str = "date",
) -> DataFrame:
    """For each probe, the sum of ``delta`` over rows of the same keys dated on
    or before it (0 when none).  Deltas should be exact decimals."""
    ev = deltas.select(*keys, F.col(event_date).alias("_at"), F.col(delta).alias("_d"), F.lit(False).alias(_FLAG))
    pr = probes.withColumn("_at", F.col(probe_date)).withColumn(_FLAG, F.lit(True))
    union = pr.unionByName(ev, allowMissingColumns=True)
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_at"), F.col(_FLAG))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union.withColumn(out, F.coalesce(F.sum("_d").over(w), F.lit(0).cast(MONEY)).cast("double"))
        .where(F.col(_FLAG))
        .drop(_FLAG, "_at", "_d")
    )


def running_totals_at(
    deltas: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    columns: dict[str, str],
    event_date: str = "date",
    probe_date: str = "date",
) -> DataFrame:
    """Like ``running_total_at`` for several delta columns at once (``{out: delta}``),
    so one window pass answers all of them."""
    ev = deltas.select(
        *keys,
        F.col(event_date).alias("_at"),
        *[F.col(d).alias(f"_d_{o}") for o, d in columns.items()],
        F.lit(False).alias(_FLAG),
    )
    pr = probes.withColumn("_at", F.col(probe_date)).withColumn(_FLAG, F.lit(True))
    union = pr.unionByName(ev, allowMissingColumns=True)
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_at"), F.col(_FLAG))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = union.select(
        *[c for c in union.columns if not c.startswith("_d_")],
        *[F.coalesce(F.sum(f"_d_{o}").over(w), F.lit(0).cast(MONEY)).cast("double").alias(o) for o in columns],
    )
    return out.where(F.col(_FLAG)).drop(_FLAG, "_at")


def fill_gaps(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], direction: str = "forward") -> DataFrame:
    """Carry the last non-null value forward (or the next one backward), with no age limit.

    Back-fill runs as a forward fill over the descending order, which Spark
    evaluates as a running frame instead of an unbounded-following one.
    """
    ordering = F.col(order).asc() if direction == "forward" else F.col(order).desc()
    w = Window.partitionBy(*keys).orderBy(ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        df = df.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
    return df


def dedupe_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the last by ``order`` wins, even if its values are null."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_rows(df: DataFrame, keys: Sequence[str], n: int, date: str = "date", rank: str = "rank") -> DataFrame:
    """The ``n`` latest dates of each series, ranked 1 = latest (a top-k per key)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def split_sign(value: str | Column) -> tuple[Column, Column]:
    """Positive part and negative part of a value (null stays null)."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), None).when(v > 0, v).otherwise(F.lit(0.0)),
        F.when(v.isNull(), None).when(v < 0, v).otherwise(F.lit(0.0)),
    )


def numbered_blocks(dates: DataFrame, keys: Sequence[str], max_gap_days: int = 7, date: str = "date") -> DataFrame:
    """Gaps and islands: consecutive dates of a key get the same number ``block``
    until the gap to the previous date is more than ``max_gap_days``."""
    w = Window.partitionBy(*keys).orderBy(date)
    gap = F.datediff(F.col(date), F.lag(date).over(w))
    flagged = dates.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("block", F.sum("_new").over(upto)).drop("_new")


def date_blocks(dates: DataFrame, keys: Sequence[str], max_gap_days: int = 7, date: str = "date") -> DataFrame:
    """First and last date and number of dates of each of ``numbered_blocks``."""
    return numbered_blocks(dates, keys, max_gap_days, date).groupBy(*keys, "block").agg(
        F.min(date).alias("block_start"),
        F.max(date).alias("block_end"),
        F.count(F.lit(1)).alias("days"),
    ).drop("block")
