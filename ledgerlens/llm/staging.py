"""Tables that a job writes once and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_root

# Rows here carry whole texts and sets, so what a task hands to Python at once is bounded in bytes.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder, and read back.

    Cuts the lineage, so that no later step repeats the work and a lost executor
    costs only its running tasks.  The planner also knows the size of what it
    reads then, so small tables are broadcast only when they are small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)
