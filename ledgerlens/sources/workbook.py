"""Typed tables from raw workbook cells (one row per non-blank cell).

Uploaded workbooks arrive as a long table of cells ``(book_id, sheet, row_num,
col_num, kind, value)``.  Row 0 of a sheet holds its headers, which are
normalized to snake case; a sheet whose headers normalize to an empty or a
repeated name is rejected whole.  Cells of later rows join their header by
column number and rows are rebuilt with conditional aggregation, so a book
of any size is processed as ordinary grouped Spark work.

Sheets: ``Accounts`` lists the accounts, one sheet per account id holds its
balance rows and ``Holdings`` holds the trades.  Other sheets are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import parse_day, plain_number, snake_case

ACCOUNTS_SHEET = "Accounts"
HOLDINGS_SHEET = "Holdings"
ACCOUNT_FIELDS = ("bank", "account_number", "type", "currency", "status")
LEDGER_NUMBERS = ("transaction_number", "balance")
KEY = ["book_id", "sheet", "row_num"]


def unique_cells(cells: DataFrame) -> DataFrame:
    """One cell per position: rows repeated at a position are exact copies, so a
    distinct (a hash aggregate, combined map-side) removes them."""
    return cells.select("book_id", "sheet", "row_num", "col_num", "kind", "value").distinct()


def header_names(cells: DataFrame) -> DataFrame:
    """Every header cell with its normalized name and a problem flag (``empty`` or ``repeated``)."""
    h = unique_cells(cells).where(F.col("row_num") == 0).select(
        "book_id", "sheet", "col_num", F.col("value").alias("raw"), snake_case("value").alias("name")
    )
    w = Window.partitionBy("book_id", "sheet", "name")
    problem = F.when(F.col("name") == "", F.lit("empty")).when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated"))
    return h.select("book_id", "sheet", F.col("col_num").cast("int").alias("col_num"), "raw", "name", problem.alias("problem"))


def rejected_sheets(headers: DataFrame) -> DataFrame:
    """(book_id, sheet) whose headers have an empty or repeated name."""
    return headers.where(F.col("problem").isNotNull()).select("book_id", "sheet").distinct()


def sheet_headers(headers: DataFrame) -> DataFrame:
    """One row per sheet: a column-number -> name map and whether the sheet is rejected.
    A sheet's map is bounded by its number of columns."""
    return headers.groupBy("book_id", "sheet").agg(
        F.map_from_entries(F.collect_list(F.struct("col_num", "name"))).alias("_names"),
        F.max(F.col("problem").isNotNull()).alias("_rejected"),
    )


def named_cells(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Cells below row 0 of accepted sheets, each with its column's normalized header
    (null when none), with one join against the per-sheet header map."""
    body = unique_cells(cells).where(F.col("row_num") > 0)
    joined = body.join(sheet_headers(headers), ["book_id", "sheet"], "left").where(
        ~F.coalesce(F.col("_rejected"), F.lit(False))
    )
    return joined.withColumn("name", F.element_at("_names", F.col("col_num"))).drop("_names", "_rejected")


def rows_of(named: DataFrame, fields) -> DataFrame:
    """One row per (book, sheet, row) holding any cell, with the value and kind of each named field."""
    aggs = []
    for f in fields:
        aggs.append(F.max(F.when(F.col("name") == f, F.col("value"))).alias(f))
        aggs.append(F.max(F.when(F.col("name") == f, F.col("kind"))).alias(f"{f}_kind"))
    return named.groupBy(*KEY).agg(*aggs)


def load_accounts(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The account list of every book: one row per (book_id, account_id).

    A repeated id keeps the row number of its first row and the other values
    of its last row; text is kept as it is.
    """
    headers = header_names(cells) if headers is None else headers
    named = named_cells(cells.where(F.col("sheet") == ACCOUNTS_SHEET), headers)
    rows = rows_of(named, ("account_id",) + ACCOUNT_FIELDS).where(F.col("account_id").isNotNull())
    acc = rows.groupBy("book_id", "account_id").agg(
        F.min("row_num").alias("account_seq"),
        F.max_by(F.struct(*ACCOUNT_FIELDS), F.col("row_num")).alias("_last"),
    )
    return acc.select(
        "book_id",
        "account_id",
        F.col("account_seq").cast("bigint").alias("account_seq"),
        *[F.col(f"_last.{f}").alias(f) for f in ACCOUNT_FIELDS],
    )


def _number_ok(field: str):
    return F.col(field).isNull() | plain_number(field).isNotNull()


def load_ledger(cells: DataFrame, accounts: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Balance rows of each listed account's sheet, typed leniently, with a validity flag."""
    headers = header_names(cells) if headers is None else headers
    sheets = accounts.select("book_id", F.col("account_id").alias("sheet"))
    named = named_cells(cells.join(sheets, ["book_id", "sheet"], "left_semi"), headers)
    rows = rows_of(named, ("date",) + LEDGER_NUMBERS)
    day = parse_day("date", "date_kind")
    valid = day.isNotNull() & _number_ok("transaction_number") & _number_ok("balance")
    return rows.select(
        "book_id",
        F.col("sheet").alias("account_id"),
        F.col("row_num").cast("int").alias("row_num"),
        day.alias("date"),
        plain_number("transaction_number").alias("transaction_number"),
        plain_number("balance").alias("balance"),
        valid.alias("valid"),
    )


def load_trades(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Trade rows of each book's Holdings sheet, typed, with a validity flag."""
    headers = header_names(cells) if headers is None else headers
    named = named_cells(cells.where(F.col("sheet") == HOLDINGS_SHEET), headers)
    rows = rows_of(named, ("date", "isin", "ticker", "full_name", "shares", "price"))
    day = parse_day("date", "date_kind")
    shares = plain_number("shares")
    price = plain_number("price")
    valid = (
        day.isNotNull()
        & F.col("isin").isNotNull()
        & shares.isNotNull()
        & ~((shares > 0) & price.isNull())
    )
    return rows.select(
        "book_id",
        F.col("row_num").cast("int").alias("row_num"),
        day.alias("date"),
        "isin",
        "ticker",
        "full_name",
        shares.alias("shares"),
        price.alias("price"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def validation_report(cells: DataFrame) -> DataFrame:
    """Every loading problem: rejected headers, missing account sheets, unreadable ledger dates and numbers."""
    headers = header_names(cells)
    accounts = load_accounts(cells, headers)
    listed = accounts.select("book_id", F.col("account_id").alias("sheet"))
    rejected = rejected_sheets(headers)
    fixed = rejected.where(F.col("sheet").isin(ACCOUNTS_SHEET, HOLDINGS_SHEET))
    listed_rejected = rejected.join(listed, ["book_id", "sheet"], "left_semi")
    bad_header = fixed.unionByName(listed_rejected).distinct().select(
        "book_id", "sheet", F.lit(0).alias("row_num"), F.lit(None).cast("string").alias("header"), F.lit("bad_header").alias("reason")
    )
    present = cells.select("book_id", "sheet").distinct()
    missing = listed.join(present, ["book_id", "sheet"], "left_anti").select(
        "book_id", "sheet", F.lit(None).cast("int").alias("row_num"), F.lit(None).cast("string").alias("header"), F.lit("missing_sheet").alias("reason")
    )
    sheets = listed
    named = named_cells(cells.join(sheets, ["book_id", "sheet"], "left_semi"), headers)
    rows = rows_of(named, ("date",))
    bad_date = rows.where(parse_day("date", "date_kind").isNull()).select(
        "book_id", "sheet", "row_num", F.lit("date").alias("header"), F.lit("bad_date").alias("reason")
    )
    bad_number = named.where(F.col("name").isin(*LEDGER_NUMBERS) & plain_number("value").isNull()).select(
        "book_id", "sheet", "row_num", F.col("name").alias("header"), F.lit("bad_number").alias("reason")
    )
    out = bad_header.unionByName(missing).unionByName(bad_date).unionByName(bad_number)
    return out.select("book_id", "sheet", F.col("row_num").cast("int").alias("row_num"), "header", "reason")


def intake(cells: DataFrame) -> DataFrame:
    """Per listed account sheet: its problems, its ledger rows, and whether the
    whole workbook is free of problems and so accepted."""
    headers = header_names(cells)
    accounts = load_accounts(cells, headers)
    rows = load_ledger(cells, accounts, headers).groupBy("book_id", "account_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    problems = validation_report(cells).groupBy("book_id", F.col("sheet").alias("account_id")).agg(F.count(F.lit(1)).alias("problems"))
    refused = problems.select("book_id").distinct().withColumn("_refused", F.lit(True))
    sheets = accounts.select("book_id", "account_id")
    joined = sheets.join(problems, ["book_id", "account_id"], "left").join(rows, ["book_id", "account_id"], "left")
    return joined.join(refused, "book_id", "left").select(
        "book_id",
        "account_id",
        F.coalesce("problems", F.lit(0)).cast("bigint").alias("problems"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.col("_refused").isNull().alias("book_accepted"),
    )
