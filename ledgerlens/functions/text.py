"""Column expressions for headers, lenient cell parsing and report text.

All are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number with an optional sign: no thousands separators, no exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Day-first D/M/YYYY with one- or two-digit day and month.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# ISO date, optionally with a time and a zone offset (the offset is dropped).
ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
# Characters a per-account output name may not contain.
UNSAFE_NAME_CHARS = "-/\\ "


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def snake_case(col: str | Column) -> Column:
    """Header to column name: runs outside ASCII [0-9a-zA-Z] become ``_``,
    lower case, outer ``_`` trimmed, ``col_`` before a leading digit.
    camelCase is not split; a header of only symbols becomes the empty string."""
    s = F.lower(F.regexp_replace(_c(col), r"[^0-9a-zA-Z]+", "_"))
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("col_"), s)).otherwise(s)


def snake_case_name(name: str) -> str:
    """The same rule as ``snake_case`` for a column name known on the driver."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name).lower().strip("_")
    return f"col_{s}" if s[:1].isdigit() else s


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case name; an empty or colliding name is an error."""
    names = [snake_case_name(c) for c in df.columns]
    empty = [c for c, n in zip(df.columns, names) if not n]
    if empty:
        raise ValueError(f"headers with an empty normalized name: {empty}")
    seen = {}
    for c, n in zip(df.columns, names):
        seen.setdefault(n, []).append(c)
    clashes = {n: cs for n, cs in seen.items() if len(cs) > 1}
    if clashes:
        raise ValueError(f"headers that normalize to the same name: {clashes}")
    return df.toDF(*names)


def plain_number(col: str | Column) -> Column:
    """The cell text as a double when it is a plain decimal number, else null."""
    c = F.trim(_c(col))
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))


def parse_day(value: str | Column, kind: str | Column) -> Column:
    """Calendar day of a workbook cell.

    A date cell (text ``YYYY-MM-DD HH:MM:SS``) gives its day; a text cell is
    read day-first as D/M/YYYY, or as an ISO date or date-time whose zone
    offset is dropped keeping the wall-clock day.  Impossible dates and other
    text give null.
    """
    v = F.trim(_c(value))
    k = _c(kind)
    dmy = F.concat_ws(
        "-",
        F.regexp_extract(v, DAY_FIRST, 3),
        F.lpad(F.regexp_extract(v, DAY_FIRST, 2), 2, "0"),
        F.lpad(F.regexp_extract(v, DAY_FIRST, 1), 2, "0"),
    )
    from_text = (
        F.when(v.rlike(DAY_FIRST), F.try_to_date(dmy, "yyyy-MM-dd"))
        .when(v.rlike(ISO_DATE), F.try_to_date(F.regexp_extract(v, ISO_DATE, 1), "yyyy-MM-dd"))
    )
    from_date = F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd")
    return F.when(k == "date", from_date).when(k == "text", from_text)


def whole_money(col: str | Column, pound: bool = True) -> Column:
    """Amount rounded half to even to whole units, with thousands separators and a leading minus."""
    c = _c(col)
    r = F.bround(c, 0)
    text = F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), F.format_number(F.abs(r), 0))
    if pound:
        text = F.concat(F.lit("£"), text)
    return F.when(c.isNull(), None).otherwise(text)


def short_money(col: str | Column) -> Column:
    """Compact pound label in thousands with one decimal, such as ``£0.5k`` for 500."""
    return F.concat(F.lit("£"), F.format_number(_c(col) / 1000, 1), F.lit("k"))


def safe_name(col: str | Column) -> Column:
    """Hyphen, slash, backslash and space become ``_`` (for per-account file names)."""
    return F.translate(_c(col), UNSAFE_NAME_CHARS, "____")


def calendar_parts(col: str | Column) -> list[Column]:
    """Year, month, month end, mid-month (the 15th) and a ``Jan 2024`` label of a date."""
    d = _c(col)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.last_day(d).alias("month_end"),
        F.make_date(F.year(d), F.month(d), F.lit(15)).alias("mid_month"),
        F.date_format(d, "MMM yyyy").alias("label"),
    ]
