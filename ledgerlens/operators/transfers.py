"""Money that moves between a household's own accounts, told apart from income and spending.

A movement is a day's change of an account's balance.  An outflow and an inflow of equal
size, a few days apart in two accounts of one portfolio, are one transfer.  Each movement
belongs to at most one: outflows choose in order of date and account, and take the free
inflow nearest in time, then the earlier, then the one of the smaller account id.

Movements are dealt over tasks by portfolio and size, and each task walks its own in date
order.  It holds only the few days around the outflow at hand, however long the history.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.balances import A, balance_events
from ledgerlens.operators.series import LEVEL, P, month_ends

TRANSFER_DAYS = 3
_OUT_ROWS = 10_000
MARKED = f"{P} bigint, day int, pence bigint, is_opening boolean, is_investment boolean, paired boolean"
Movement = tuple[int, int, int, str, bool, bool]  # portfolio, day, pence, account, opening, investment


def movements(winners: DataFrame) -> DataFrame:
    """Each account's balance changes in pence; the first balance of an account is its opening."""
    by_date = Window.partitionBy(P, A).orderBy("date")
    level = F.col("balance").cast(LEVEL)
    change = level - F.coalesce(F.lag(level).over(by_date), F.lit(0).cast(LEVEL))
    rows = balance_events(winners).select(
        P, A, F.unix_date("date").alias("day"), F.round(change * 100).cast("bigint").alias("pence"), F.lag("date").over(by_date).isNull().alias("is_opening")
    )
    return rows.where(F.col("pence") != 0)


def paired_movements(ordered: Iterator[Movement], within_days: int) -> Iterator[tuple[Movement, bool]]:
    """Movements of one portfolio and size, ordered by day and account, each with whether it is part of a transfer."""
    free: dict[int, deque[Movement]] = {}
    waiting: deque[Movement] = deque()

    def partner(outflow: Movement) -> Movement | None:
        for apart in range(within_days + 1):
            for day in (outflow[1] - apart, outflow[1] + apart):
                # An account moves once a day, so one of the first two is another account's.
                for inflow in list(islice(free.get(day, ()), 2)):
                    if inflow[3] != outflow[3]:
                        free[day].remove(inflow)
                        return inflow
        return None

    def settle(reached: float) -> Iterator[tuple[Movement, bool]]:
        """Outflows whose possible partners are all known, and inflows that no later outflow can reach."""
        while waiting and waiting[0][1] + within_days < reached:
            outflow = waiting.popleft()
            inflow = partner(outflow)
            yield outflow, inflow is not None
            if inflow:
                yield inflow, True
        next_outflow = waiting[0][1] if waiting else reached
        for day in [day for day in free if day + within_days < next_outflow]:
            yield from ((inflow, False) for inflow in free.pop(day))

    for movement in ordered:
        yield from settle(movement[1])
        if movement[2] < 0:
            waiting.append(movement)
        else:
            free.setdefault(movement[1], deque()).append(movement)
    yield from settle(float("inf"))


def mark_transfers(moves: DataFrame, within_days: int = TRANSFER_DAYS) -> DataFrame:
    """``moves`` (with ``is_investment``) and whether each is part of a transfer, as ``paired``."""

    def walk(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in source)
        out: list[tuple] = []
        for _, same in groupby(rows, key=lambda row: (row[0], abs(row[2]))):
            for (portfolio, day, pence, _, opening, investment), paired in paired_movements(same, within_days):
                out.append((portfolio, day, pence, opening, investment, paired))
                if len(out) == _OUT_ROWS:
                    yield _batch(out)
                    out = []
        if out:
            yield _batch(out)

    size = F.abs("pence")
    dealt = moves.repartition(P, size).sortWithinPartitions(P, size, "day", A)
    return dealt.select(P, "day", "pence", A, "is_opening", "is_investment").mapInArrow(walk, MARKED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_())
    names = [P, "day", "pence", "is_opening", "is_investment", "paired"]
    return pa.record_batch([pa.array(map(itemgetter(k), rows), kind) for k, kind in enumerate(kinds)], names=names)


def monthly_income_and_spending(winners: DataFrame, registry: DataFrame, bounds: DataFrame, within_days: int = TRANSFER_DAYS) -> DataFrame:
    """Per portfolio and month of its calendar what came in and went out.

    ``transferred`` counts each transfer once, in the month of its inflow.  ``opened`` holds
    first balances, ``revalued`` the changes of investment accounts, ``income`` and
    ``spending`` all other movements, both positive.  ``opened + revalued + income -
    spending`` over all months is the last net worth.
    """
    kinds = registry.select(P, A, F.coalesce(F.col("type") == "Investment", F.lit(False)).alias("is_investment"))
    marked = mark_transfers(movements(winners).join(kinds, [P, A]), within_days)
    pence, alone = F.col("pence"), ~F.col("paired")
    other = alone & ~F.col("is_opening") & ~F.col("is_investment")
    columns = {
        "income": F.when(other & (pence > 0), pence),
        "spending": F.when(other & (pence < 0), -pence),
        "transferred": F.when(F.col("paired") & (pence > 0), pence),
        "opened": F.when(alone & F.col("is_opening"), pence),
        "revalued": F.when(alone & ~F.col("is_opening") & F.col("is_investment"), pence),
    }
    sums = marked.groupBy(P, F.last_day(F.date_from_unix_date("day")).alias("month_end")).agg(*(F.sum(value).alias(name) for name, value in columns.items()))
    months = month_ends(bounds, "first_date", "last_date", [P]).select(P, "month_end")
    return months.join(sums, [P, "month_end"], "left").select(
        P, "month_end", *((F.coalesce(name, F.lit(0)) / 100).cast("double").alias(name) for name in columns)
    )
