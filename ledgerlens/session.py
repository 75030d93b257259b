"""Spark session helpers.

The library never hard-codes data or scratch locations: tables come from a root
folder passed by the caller and durable scratch space (checkpoints, staged
tables) comes from the cluster's ``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "ledgerlens",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs.

    Adaptive execution is on so that shuffle partitions are coalesced, skewed
    join partitions are split and small join sides are broadcast only after
    their real size has been measured at runtime.  The UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without the setting gets a fresh private folder (as in tests); a cluster
    session without it is a configuration error, because a machine-local folder
    is not visible to other executors and does not survive their loss.
    """
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_KEY} to a shared folder before running jobs that checkpoint"
        )
    local_dir = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def reuse(df: DataFrame) -> DataFrame:
    """Keep an intermediate result that several branches of one plan read.

    Branches that read the same DataFrame would otherwise each recompute it
    (their pruned sub-plans differ, so exchange reuse does not apply).  The
    result is written once to a new folder in the shared checkpoint folder:
    it outlives executors, and no later query can mistake it for its own.
    """
    path = f"{checkpoint_root(df.sparkSession)}/reused-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
