"""Read uploaded ``.xlsx`` workbooks into the cell table.

A folder of workbooks is listed with Spark's ``binaryFile`` source and each
file is decoded on an executor (``mapInPandas``), one workbook per task, into
rows ``(book_id, sheet, row_num, col_num, kind, value)`` - the same table
``sources.workbook`` loads accounts, ledgers and trades from.  An ``.xlsx``
file is a zip of XML parts, read here with the standard library: shared and
inline strings, numbers, booleans, and numbers styled as dates (written as
``YYYY-MM-DD HH:MM:SS``).  ``book_id`` is a 64-bit hash of the file path.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = "book_id bigint, sheet string, row_num int, col_num int, kind string, value string"
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EXCEL_EPOCH = datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", stripped))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{MAIN}numFmt"):
        custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
    out = set()
    xfs = root.find(f"{MAIN}cellXfs")
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in root.iter(f"{MAIN}si")]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{MAIN}sheet"):
        target = targets[sheet.get(f"{REL}id")].lstrip("/")
        out.append((sheet.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def decode_workbook(content: bytes) -> list[tuple[str, int, int, str, str]]:
    """Non-blank cells of one workbook as (sheet, row_num, col_num, kind, value), 0-based."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    dates = _date_styles(z)
    cells = []
    for name, part in _sheets(z):
        root = ElementTree.fromstring(z.read(part))
        for c in root.iter(f"{MAIN}c"):
            ref = c.get("r")
            row = int(re.search(r"[0-9]+", ref).group(0)) - 1
            col = _column_index(ref)
            t = c.get("t", "n")
            v = c.find(f"{MAIN}v")
            if t == "inlineStr":
                text = "".join(x.text or "" for x in c.iter(f"{MAIN}t"))
                cells.append((name, row, col, "text", text))
            elif v is None or v.text is None:
                continue
            elif t == "s":
                cells.append((name, row, col, "text", strings[int(v.text)]))
            elif t in ("str", "e"):
                cells.append((name, row, col, "text", v.text))
            elif t == "b":
                cells.append((name, row, col, "text", "TRUE" if v.text == "1" else "FALSE"))
            elif int(c.get("s", "0")) in dates:
                moment = EXCEL_EPOCH + timedelta(days=float(v.text))
                cells.append((name, row, col, "date", moment.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")))
            else:
                cells.append((name, row, col, "number", format(Decimal(v.text), "f")))
    return cells


def _decode_batches(batches):
    for pdf in batches:
        rows = []
        for book_id, content in zip(pdf["book_id"], pdf["content"]):
            for sheet, r, c, kind, value in decode_workbook(bytes(content)):
                rows.append((int(book_id), sheet, r, c, kind, value))
        yield pd.DataFrame(rows, columns=["book_id", "sheet", "row_num", "col_num", "kind", "value"]).astype(
            {"book_id": "int64", "row_num": "int32", "col_num": "int32"}
        )


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every non-blank cell of every workbook under ``path`` (one workbook per task)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(F.xxhash64("path").alias("book_id"), "content").mapInPandas(_decode_batches, CELLS_SCHEMA)
