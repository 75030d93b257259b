"""Wide exports and the batch report.

A wide sheet has one column per account or security, so its columns differ
between portfolios.  Instead of one huge pivot, each portfolio's sheet is
built as CSV lines: a header line and one line per day whose cells follow the
portfolio's column order (assembled from a sorted array per month, which is
bounded by the changes of the portfolio's accounts or securities in it).  ``write_lines``
stores one file per portfolio.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import balances as bal
from ledgerlens.operators import holdings as hold
from ledgerlens.operators.series import P, split_months, split_sign
from ledgerlens.plans import balances as bq
from ledgerlens.plans.holdings import HoldingsInputs
from ledgerlens.session import reuse

A = "account_id"
REPORT_START = bq.REPORT_START
REPORT_END = bq.REPORT_END


def number_text(col: str | F.Column) -> F.Column:
    """A double as plain decimal text (no exponent), at most 6 decimals, trailing zeros dropped; empty when null."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.round(c, 6).cast("decimal(38,6)").cast("string")
    return F.when(c.isNull(), F.lit("")).otherwise(F.rtrim(F.rtrim(s, F.lit("0")), F.lit(".")))


def csv_cell(col) -> F.Column:
    """Quote a text cell when it holds a comma, quote or newline."""
    c = F.col(col) if isinstance(col, str) else col
    needs = c.rlike('[",\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)


def _header(columns: DataFrame, first: str, tail: list[str]) -> DataFrame:
    """Each sheet's line of titles from ``columns``: (portfolio_id, ord, title), the value columns in order."""
    return columns.groupBy(P).agg(F.sort_array(F.collect_list(F.struct("ord", "title"))).alias("_c")).select(
        P,
        F.lit(0).cast("bigint").alias("line_no"),
        F.concat_ws(",", F.lit(first), F.concat_ws(",", F.transform("_c", lambda s: csv_cell(s["title"]))), F.lit(",".join(tail))).alias("line"),
    )


def _body(spans: DataFrame, days: DataFrame, tail: list[str], values: list[str], parts: list[Callable]) -> DataFrame:
    """One line per row of ``days`` (portfolio_id, date and the texts ``tail``).

    ``spans``: (portfolio_id, month, ord, date, until, *values) - every column of the sheet
    has one span, within a month, for each day.  Each of ``parts`` gives a column's cell from
    its span and the day's number in it.  Spans are grouped by month and become
    cells line by line, so no row per cell is shuffled.
    """
    sheets = spans.groupBy(P, "month").agg(F.sort_array(F.collect_list(F.struct("ord", "date", "until", *values))).alias("_c"))
    months = days.groupBy(P, F.trunc("date", "month").alias("month")).agg(F.collect_list(F.struct("date", *tail)).alias("_days"))
    lines = sheets.join(months, [P, "month"]).select(P, "_c", F.explode("_days").alias("_d")).select(P, "_c", "_d.*")
    current = F.filter("_c", lambda s: F.col("date").between(s["date"], s["until"]))

    def cells(part: Callable) -> F.Column:
        return F.concat_ws(",", F.transform("_s", lambda s: part(s, F.datediff("date", s["date"]))))

    return lines.withColumn("_s", current).select(
        P,
        (F.unix_date("date").cast("bigint") + 1).alias("line_no"),
        F.concat_ws(",", F.col("date").cast("string"), *map(cells, parts), *[F.col(t) for t in tail]).alias("line"),
    )


def _lasting_lines(cells: DataFrame) -> DataFrame:
    """One line per day from ``cells``: (portfolio_id, ord, date, until, text), where every
    column has one cell for each day.  A line becomes text once for the days on which no cell changes."""
    sheets = split_months(cells).groupBy(P, "month").agg(F.sort_array(F.collect_list(F.struct("ord", "date", "until", "text"))).alias("_c"))
    starts = sheets.select(
        P,
        "_c",
        F.array_max(F.transform("_c", lambda s: s["until"])).alias("_last"),
        F.array_sort(F.array_distinct(F.transform("_c", lambda s: s["date"]))).alias("_starts"),
    )
    lines = starts.select("*", F.posexplode("_starts").alias("_k", "date"))
    until = F.coalesce(F.date_sub(F.get("_starts", F.col("_k") + 1), 1), "_last")
    current = F.filter("_c", lambda s: F.col("date").between(s["date"], s["until"]))
    texts = lines.select(P, F.sequence("date", until).alias("_days"), F.concat_ws(",", F.transform(current, lambda s: s["text"])).alias("_text"))
    return texts.select(P, "_text", F.explode("_days").alias("date")).select(
        P, (F.unix_date("date").cast("bigint") + 1).alias("line_no"), F.concat_ws(",", F.col("date").cast("string"), "_text").alias("line")
    )


def balances_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """Per portfolio: header ``date,<accounts in sheet order>,total`` and one line per calendar day."""
    x = bq.BalanceInputs(spark, root)
    reg = x.registry().select(P, A, "account_seq")
    order = reg.select(P, F.struct("account_seq", A).alias("ord"), F.col(A).alias("title"))
    balances = bal.balance_spans(x.winners, x.listed, x.bounds).join(reg, [P, A]).withColumn("is_total", F.lit(False))
    totals = bal.net_worth_spans(x.winners, x.bounds).withColumnRenamed("total", "balance").withColumn("is_total", F.lit(True))
    cells = balances.unionByName(totals, allowMissingColumns=True).select(
        P, F.struct("is_total", "account_seq", A).alias("ord"), "date", "until", number_text("balance").alias("text")
    )
    return _header(order, "date", ["total"]).unionByName(_lasting_lines(cells))


def holdings_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """Per portfolio: ``date``, each security's P&L, each ``_valuation``, each ``_invested``,
    then ``balance,valuation,transaction_number``.  Securities are titled by name; a
    name shared by two securities of a portfolio gets its ISIN appended."""
    x = HoldingsInputs.read(spark, root)
    names = x.names().select(P, "isin", F.coalesce("isin_name", "isin").alias("_n"))
    clash = F.count(F.lit(1)).over(Window.partitionBy(P, "_n")) > 1
    titles = names.withColumn("title", F.when(clash, F.concat("_n", F.lit(" ("), "isin", F.lit(")"))).otherwise(F.col("_n")))
    suffixes = ["", "_valuation", "_invested"]
    order = titles.select(P, "isin", "title").select(
        P, F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("isin"), F.concat("title", F.lit(suffix)).alias("t")) for k, suffix in enumerate(suffixes)])).alias("_o")
    ).select(P, F.struct(F.col("_o.k"), F.col("_o.isin")).alias("ord"), F.col("_o.t").alias("title"))
    spans = reuse(x.spans())
    tail = ["balance", "valuation", "transaction_number"]
    totals = hold.holdings_totals(hold.daily_holdings(spans.repartition(P))).select(
        P, "date", number_text("balance").alias("balance"), number_text("valuation").alias("valuation"),
        F.col("transaction_number").cast("string").alias("transaction_number"),
    )
    # Every security gets a cell on every day of its portfolio (empty before its first trade).
    first = spans.groupBy(P, "isin").agg(F.min("date").alias("_first"))
    before = first.join(first.groupBy(P).agg(F.min("_first").alias("date")), P).withColumn("until", F.date_sub("_first", 1)).drop("_first")
    cells = spans.unionByName(split_months(before), allowMissingColumns=True).withColumnRenamed("isin", "ord")

    def valuation(s, day):
        return s["shares"] * F.get(s["prices"], day)

    parts = [lambda s, day: number_text(valuation(s, day) - s["invested"]), lambda s, day: number_text(valuation(s, day)), lambda s, day: number_text(s["invested"])]
    return _header(order, "date", tail).unionByName(_body(cells, totals, tail, ["shares", "invested", "prices"], parts))


def write_lines(lines: DataFrame, path: str) -> None:
    """One CSV file per portfolio under ``path/portfolio_id=<id>/``, lines in order."""
    (
        lines.repartition(P)
        .sortWithinPartitions(P, "line_no")
        .select(P, "line")
        .write.mode("overwrite")
        .partitionBy(P)
        .text(path)
    )


def batch_report(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The batch report over a fixed range, as one long table with a ``report`` column:

    * ``monthly_change`` - month-end total and its change from the previous month-end in the range;
    * ``month_end_bars`` - month-end balance of each account (positive/negative parts) and of the total;
    * ``stacked_bank_bars`` - each account's month-end part with its bank and where its bar starts;
    * ``smoothed_total`` - the daily total and its 14-day trailing mean (balances before ``start`` are lost).
    """
    x = bq.BalanceInputs(spark, root)
    cols = ["report", P, "date", "series", "bank", "value", "positive", "negative", "offset_positive", "offset_negative", "smoothed"]

    def shape(df: DataFrame) -> DataFrame:
        for c in cols:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string" if c in ("series", "bank") else "double"))
        return df.select(*cols)

    monthly = bal.monthly_change(bal.month_end_totals(x.winners, x.bounds, start, end)).select(
        F.lit("monthly_change").alias("report"), P, F.col("month_end").alias("date"), F.lit("total").alias("series"),
        F.col("monthly_diff").alias("value"), F.col("monthly_total").alias("smoothed"),
    )
    me = bq.month_end_balances(spark, root, start, end)
    pos, neg = split_sign("balance")
    bars = me.select(
        F.lit("month_end_bars").alias("report"), P, F.col("month_end").alias("date"),
        F.coalesce(F.col(A), F.lit("total")).alias("series"), F.col("balance").alias("value"),
        pos.alias("positive"), neg.alias("negative"),
    )
    stacked = bq.stacked_month_offsets(spark, root, start, end).select(
        F.lit("stacked_bank_bars").alias("report"), P, F.col("month_end").alias("date"), F.col(A).alias("series"),
        F.col("bank_label").alias("bank"), "positive", "negative",
        F.col("positive_offset").alias("offset_positive"), F.col("negative_offset").alias("offset_negative"),
    )
    smooth = bq.report_rolling_total(spark, root, start, end).select(
        F.lit("smoothed_total").alias("report"), P, "date", F.lit("total").alias("series"),
        F.col("total").alias("value"), F.col("mean14").alias("smoothed"),
    )
    return shape(monthly).unionByName(shape(bars)).unionByName(shape(stacked)).unionByName(shape(smooth))
