"""Versioned Parquet tables with an explicit commit marker.

A table lives under ``<root>/`` as numbered version folders ``v=<n>`` and
commit markers ``_commits/v=<n>``.  A writer always creates a *new* version
(never overwriting the one it reads), and commits it by writing the marker
last; readers only see committed versions.  A job stopped between the data
write and the marker leaves an uncommitted folder that the rerun overwrites
with the same content, so a rerun gives the table one complete run would.

The marker is a one-row table that can carry job metadata (for example a
high-water mark).  All file access goes through Spark and the Hadoop file
system API, so the same code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, folder: str) -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done:
                out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> int | None:
        """Highest committed version, or None for a table never written."""
        v = _versions(self.spark, f"{self.root}/{COMMITS}")
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def metadata(self, version: int | None = None) -> dict | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        row = self.spark.read.parquet(f"{self.root}/{COMMITS}/v={version}").first()
        return row.asDict() if row else None

    def write(self, df: DataFrame, metadata: dict | None = None, sort_by=None, partition_by=None) -> int:
        """Write ``df`` as the next version and commit it; returns the version number."""
        last = self.latest()
        version = 0 if last is None else last + 1
        out = df
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        meta = dict(metadata or {})
        meta["version"] = version
        cols = [F.lit(v).alias(k) for k, v in meta.items()]
        self.spark.range(1).select(*cols).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{COMMITS}/v={version}")
        return version


class ChangeLog:
    """An append-only table of whole per-key rows written by micro-batches.

    Each micro-batch writes only the keys it changed into its own folder
    ``batch=<id>`` (overwritten if the batch is replayed, so a replay is
    idempotent); the current table is the row of the latest batch per key.
    A micro-batch therefore costs its own size, not the size of the table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def exists(self) -> bool:
        fs, p = _fs(self.spark, self.root)
        return fs.exists(p) and any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(p))

    def rows(self) -> DataFrame | None:
        """All rows with their ``batch`` (None before the first batch)."""
        if not self.exists():
            return None
        return self.spark.read.option("basePath", self.root).parquet(f"{self.root}/batch=*")

    def current(self) -> DataFrame | None:
        """Latest row per key over all batches (None before the first batch)."""
        log = self.rows()
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
