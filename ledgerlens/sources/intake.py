"""Accepted workbooks, stored with all their tables or not at all.

A load writes the accounts and ledger rows of the accepted books, and the problems of the
refused ones, into folders of its own.  The list of the accepted books is committed last,
and readers see only what it names.  A load stopped before that leaves nothing behind that
a reader would find, and its rerun writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import reuse
from ledgerlens.sources import workbook as wb
from ledgerlens.sources.versioned import VersionedTable

BOOK = "book_id"


class WorkbookStore:
    """Loads of workbooks under ``root``.

    A book that is uploaded again replaces its earlier load if it is accepted, and else
    keeps it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.books = VersionedTable(spark, f"{self.root}/books")

    def load(self, cells: DataFrame) -> int:
        """Store the accepted books among the uploaded ``cells``; returns the number of the load."""
        last = self.books.latest()
        load = 0 if last is None else last + 1
        headers = wb.header_names(cells)
        accounts = reuse(wb.load_accounts(cells, headers))
        self._write("problems", wb.validation_report(cells), load)
        refused = self._read("problems", load).select(BOOK).distinct()
        self._write("accounts", accounts.join(refused, BOOK, "left_anti"), load)
        self._write("ledger", wb.load_ledger(cells, accounts, headers).drop("valid").join(refused, BOOK, "left_anti"), load)
        return self.books.write(self._read("accounts", load).select(BOOK).distinct())

    def _write(self, table: str, rows: DataFrame, load: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/load={load}")

    def _read(self, table: str, load: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}/load={load}")

    def _every_load(self, table: str) -> DataFrame:
        """Rows of all committed loads, with ``load``."""
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(f"{self.root}/{table}/load=*")
        return rows.where(F.col("load") <= self.books.latest())

    def _current(self, table: str) -> DataFrame:
        """Rows of each book's last accepted load."""
        books = self.spark.read.option("basePath", f"{self.root}/books").parquet(f"{self.root}/books/v=*")
        books = books.where(F.col("v") <= self.books.latest()).groupBy(BOOK).agg(F.max("v").alias("load"))
        return self._every_load(table).join(books, [BOOK, "load"], "left_semi").drop("load")

    def accounts(self) -> DataFrame:
        """The account lists of all accepted books."""
        return self._current("accounts")

    def ledger(self) -> DataFrame:
        """The balance rows of all accepted books."""
        return self._current("ledger")

    def refusals(self) -> DataFrame:
        """Every problem of every refused upload, with the number of its ``load``."""
        return self._every_load("problems")
