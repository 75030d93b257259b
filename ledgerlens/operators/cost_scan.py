"""Average cost of securities with very many trades, spread over tasks.

The average cost after a trade depends on all trades before it.  A run of trades, here
those of one month, still has a short summary, because what it does to a holding ``h`` is
always one of two things: add ``moved``, or, if ``h`` was too small to last until the
run's end, leave ``rest``.  Where the holding at the start of a run is known, the run
changes the average cost ``c`` to ``kept * c + added``.

So every run is read three times, on its own: for the first summary, for the second, and
for the states.  Between them only the summaries are followed in order.  Sums are taken
in another order than by one walk, which changes results by rounding only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.series import P
from ledgerlens.session import reuse

EPS = 1e-6
RUN = (P, "isin", "month")


class HoldingRun:
    """What a run of trades does to the holding before it: above ``least`` it changes by
    ``moved``; a smaller one is closed on the way, which leaves the same ``rest`` as none."""

    def __init__(self):
        self.least, self.moved, self.rest = -math.inf, 0.0, 0.0

    def trade(self, shares: float, price: float | None) -> None:
        self.moved += shares
        self.rest += shares
        if shares <= 0:
            self.least = max(self.least, EPS - self.moved)
            if self.rest <= EPS:
                self.rest = 0.0

    def summary(self) -> tuple[float, ...]:
        return self.least, self.moved, self.rest


class CostRun:
    """What a run of trades does to the average cost, from the holding ``held`` on."""

    def __init__(self, held: float = 0.0):
        self.held, self.kept, self.added = held, 1.0, 0.0

    def trade(self, shares: float, price: float | None) -> None:
        after = self.held + shares
        if shares > 0:
            self.kept *= self.held / after
            self.added = (self.held * self.added + shares * price) / after
        elif after <= EPS:
            after = self.kept = self.added = 0.0
        self.held = after

    def summary(self) -> tuple[float, ...]:
        return self.kept, self.added


def _summarize(make: Callable, start: tuple[str, ...], names: tuple[str, ...]) -> Callable:
    """A function for sorted trades that gives one row per run, from what ``make`` keeps of it."""

    def row(key: tuple, run) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.date32(), *[pa.float64()] * len(names)]
        values = [pa.array([value], kind) for value, kind in zip((*key, *run.summary()), types)]
        return pa.record_batch(values, names=[*RUN, *names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, run = None, None
        for batch in batches:
            for *key, shares, price in zip(*(batch.column(name).to_pylist() for name in (*RUN, *start, "shares", "price"))):
                key, begin = tuple(key[:3]), key[3:]
                if key != current:
                    if run:
                        yield row(current, run)
                    current, run = key, make(*begin)
                run.trade(shares, price)
        if run:
            yield row(current, run)

    return read


def _follow(runs: DataFrame, names: tuple[str, ...], step: Callable, start: str) -> DataFrame:
    """Add to every run the value ``start`` that the runs before it lead to, from 0 on."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, value = None, 0.0
        for batch in batches:
            starts = []
            for portfolio, isin, *summary in zip(*(batch.column(name).to_pylist() for name in (P, "isin", *names))):
                if pair != (portfolio, isin):
                    pair, value = (portfolio, isin), 0.0
                starts.append(value)
                value = step(value, *summary)
            yield pa.record_batch([*(batch.column(name) for name in RUN), pa.array(starts, pa.float64())], names=[*RUN, start])

    ordered = runs.repartition(P, "isin").sortWithinPartitions(*RUN)
    return reuse(ordered.mapInArrow(read, f"{P} bigint, isin string, month date, {start} double"))


def runs_with_start(trades: DataFrame) -> DataFrame:
    """Add ``month``, and the holding and average cost before the month's first trade, to every trade."""
    trades = trades.withColumn("month", F.trunc("date", "month").cast("date"))
    columns = (*RUN, "date", "row_seq", "shares", "price")

    def summaries(rows: DataFrame, make: Callable, start: tuple[str, ...], names: tuple[str, ...]) -> DataFrame:
        ordered = rows.select(*columns, *start).repartition(*RUN).sortWithinPartitions(*RUN, "date", "row_seq")
        kept = ", ".join(f"{name} double" for name in names)
        return ordered.mapInArrow(_summarize(make, start, names), f"{P} bigint, isin string, month date, {kept}")

    def hold(held: float, least: float, moved: float, rest: float) -> float:
        return held + moved if held > least else rest

    holding = ("least", "moved", "rest")
    held = _follow(summaries(trades, HoldingRun, (), holding), holding, hold, "held_before")
    costs = summaries(trades.join(held, list(RUN)), CostRun, ("held_before",), ("kept", "added"))
    cost = _follow(costs, ("kept", "added"), lambda cost, kept, added: kept * cost + added, "cost_before")
    return trades.join(held, list(RUN)).join(cost, list(RUN))
