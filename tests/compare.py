"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("accounts", "ledger", "trades", "quotes", "fx_rates", "price_cache", "listings", "listing_searches", "workbook_cells")


def data_root(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, keys=None, rel=1e-6, abs_=1e-6) -> list[str]:
    """Differences between two results (empty when they match).

    Rows are matched by ``keys`` when given, else by sorting every column.
    """
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}"]
    a, b = _rows(spark_pdf), _rows(ref_pdf)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    cols = list(spark_pdf.columns)
    if keys:
        idx = [cols.index(k) for k in keys]
        da = {tuple(r[i] for i in idx): r for r in a}
        db = {tuple(r[i] for i in idx): r for r in b}
        if len(da) != len(a):
            problems.append("duplicate keys in result")
        for k in sorted(set(da) | set(db), key=lambda t: _sort_key(t)):
            ra, rb = da.get(k), db.get(k)
            if ra is None or rb is None:
                problems.append(f"key {k}: only in {'reference' if ra is None else 'result'}")
            elif not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
                problems.append(f"key {k}: {ra} vs {rb}")
            if len(problems) > 20:
                break
        return problems
    a.sort(key=_sort_key)
    b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"{ra} vs {rb}")
            if len(problems) > 20:
                break
    return problems
