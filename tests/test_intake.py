"""Accepted workbooks are stored whole, refused ones not at all."""

import pytest

from ledgerlens.plans import workbook
from ledgerlens.sources.intake import WorkbookStore
from tables import SCHEMAS, write_tables


def book(book_id, sheets):
    """Cells of a made-up workbook that lists its account sheets; each has (date, balance) rows."""
    cells = [(book_id, "Accounts", 0, 0, "text", "Account ID")]
    cells += [(book_id, "Accounts", k, 0, "text", name) for k, name in enumerate(sheets, 1)]
    for name, rows in sheets.items():
        cells += [(book_id, name, 0, 0, "text", "Date"), (book_id, name, 0, 1, "text", "Balance")]
        for k, (date, balance) in enumerate(rows, 1):
            cells += [(book_id, name, k, 0, "date", f"{date} 00:00:00"), (book_id, name, k, 1, "text", balance)]
    return cells


GOOD = {"a": [("2024-01-01", "10"), ("2024-01-02", "12.5")], "b": [("2024-01-01", "-3")]}
BAD = {"a": [("2024-01-01", "10")], "b": [("2024-01-01", "junk")]}


def stored(store):
    return sorted((r["book_id"], r["account_id"], r["balance"]) for r in store.ledger().collect()), {tuple(r)[:2] for r in store.accounts().collect()}


def test_one_bad_cell_refuses_the_book(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "data"), {"workbook_cells": book(1, GOOD) + book(2, BAD)})
    accepted = {(r["book_id"], r["account_id"]): r["book_accepted"] for r in workbook.workbook_intake(spark, root, str(tmp_path / "store")).collect()}
    assert accepted == {(1, "a"): True, (1, "b"): True, (2, "a"): False, (2, "b"): False}
    store = WorkbookStore(spark, str(tmp_path / "store"))
    assert stored(store) == ([(1, "a", 10.0), (1, "a", 12.5), (1, "b", -3.0)], {(1, "a"), (1, "b")})
    assert [(r["book_id"], r["sheet"], r["reason"], r["load"]) for r in store.refusals().collect()] == [(2, "b", "bad_number", 0)]


def test_stopped_and_repeated_loads(spark, tmp_path, monkeypatch):
    store = WorkbookStore(spark, str(tmp_path))

    def cells(*books):
        return spark.createDataFrame(sum(books, []), SCHEMAS["workbook_cells"])

    store.load(cells(book(1, GOOD), book(3, {"c": [("2024-01-01", "1")]})))
    before = stored(store)
    again = cells(book(1, {"a": [("2024-02-01", "99")]}), book(3, BAD), book(4, {"d": [("2024-01-01", "4")]}))
    write = WorkbookStore._write

    def stop_at_ledger(self, table, rows, load):
        if table == "ledger":
            raise RuntimeError("stopped")
        write(self, table, rows, load)

    with monkeypatch.context() as patch:
        patch.setattr(WorkbookStore, "_write", stop_at_ledger)
        with pytest.raises(RuntimeError):
            store.load(again)
    assert stored(store) == before and store.refusals().count() == 0
    # The rerun replaces book 1, keeps what was accepted of book 3 and adds book 4.
    assert store.load(again) == 1
    assert stored(store) == ([(1, "a", 99.0), (3, "c", 1.0), (4, "d", 4.0)], {(1, "a"), (3, "c"), (4, "d")})
