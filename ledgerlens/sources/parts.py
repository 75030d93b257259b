"""Tables stored in parts, of which a job replaces only those that changed.

The table is partitioned by an integer ``part`` (a bucket of keys, a month), and new
contents of some parts overwrite these with Spark's dynamic partition overwrite.  Spark
replaces one part after the other, so a job stopped meanwhile could leave a part empty.
The new contents are therefore committed to a log first; whoever opens the table next
writes the last entry again if it was not applied to the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.versioned import VersionedTable

PART = "part"
# A row that only keeps its part in the table, so that a part can become empty.
_NO_ROW = "no_row"


class PartTable:
    """One table under ``root``; ``part`` derives the part of a row from its columns."""

    def __init__(self, spark: SparkSession, root: str, part: Column):
        self.spark = spark
        self.part = part.cast("int")
        self.path = f"{root.rstrip('/')}/rows"
        self.changes = VersionedTable(spark, f"{root.rstrip('/')}/changes")
        self.applied = VersionedTable(spark, f"{root.rstrip('/')}/applied")

    def read(self, parts: DataFrame | None = None) -> DataFrame | None:
        """The rows, all or those of some ``parts``; None for a table never written."""
        if self.changes.latest() is None:
            return None
        if self.changes.latest() != self.applied.latest():
            self._apply()
        rows = self.spark.read.parquet(self.path)
        if parts is not None:
            rows = rows.join(parts, PART, "left_semi")
        return rows.where(~F.col(_NO_ROW)).drop(_NO_ROW, PART)

    def metadata(self) -> dict | None:
        """What the last change was committed with."""
        return self.changes.metadata()

    def parts_of(self, rows: DataFrame) -> DataFrame:
        """The parts that hold, or would hold, some rows."""
        return rows.select(self.part.alias(PART)).distinct()

    def replace(self, rows: DataFrame, parts: DataFrame, metadata: dict | None = None) -> int:
        """Make ``rows`` the whole content of ``parts``; returns the number of this change."""
        kept = parts.select(PART, F.lit(True).alias(_NO_ROW))
        rows = rows.withColumns({PART: self.part, _NO_ROW: F.lit(False)})
        version = self.changes.write(rows.unionByName(kept, allowMissingColumns=True), metadata)
        self._apply()
        return version

    def _apply(self) -> None:
        rows = self.changes.read().repartition(PART)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.path)
        while self.applied.latest() != self.changes.latest():
            self.applied.write(self.spark.range(1))
