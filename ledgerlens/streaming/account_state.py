"""What newly recorded balances change in an account's daily series.

The closing observations of every account so far tell, for any new rows, on which days the
account's carried balance rises or falls by another amount than before.  These corrections
add up: the sum of all of them up to a day is the portfolio's net worth on that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.balances import winner_key
from ledgerlens.operators.series import LEVEL, MONEY, P

A = "account_id"


def _rise(balance: str) -> Column:
    """By how much an account's new balance differs from the one it had before; 0 on days without a balance."""
    before = Window.partitionBy(P, A).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col(balance).cast(LEVEL)
    zero = F.lit(0).cast(LEVEL)
    return F.coalesce(level - F.coalesce(F.last(level, ignorenulls=True).over(before), zero), zero)


def account_changes(new: DataFrame, known: DataFrame) -> DataFrame:
    """Per portfolio and day (``portfolio_id``, ``date``) the exact correction ``change`` that new closing rows bring.

    Both tables have day winners, ``known`` those of earlier runs, possibly several for a
    day.  Days that were not known are listed even if they change nothing, since the calendar reaches to them.
    """
    known = known.join(new.select(P, A).distinct(), [P, A], "left_semi")
    rows = known.withColumn("_known", F.lit(True)).unionByName(new.withColumn("_known", F.lit(False)))
    # All steps up to the corrections use this one distribution.
    days = rows.repartition(P, A).groupBy(P, A, "date").agg(
        F.max_by(F.struct("balance"), winner_key())["balance"].alias("now"),
        F.max_by(F.struct("balance"), F.when(F.col("_known"), winner_key()))["balance"].alias("before"),
        F.max("_known").alias("_known"),
    )
    changes = days.select(P, "date", "_known", (_rise("now") - _rise("before")).cast(MONEY).alias("change"))
    return changes.where(~F.col("_known") | (F.col("change") != 0)).groupBy(P, "date").agg(F.sum("change").cast(MONEY).alias("change"))


def changed_totals(changes: DataFrame) -> DataFrame:
    """The ``total`` of each portfolio from ``date`` to ``until``, after all ``changes`` so far."""
    days = changes.repartition(P).groupBy(P, "date").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(P).orderBy("date")
    total = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.coalesce(F.date_sub(F.lead("date").over(order), 1), "date")
    return days.select(P, "date", until.alias("until"), total.cast("double").alias("total"))
