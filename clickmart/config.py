"""Session settings and shared folders.

Jobs read two settings from the running session:

* ``spark.checkpoint.dir`` names the shared folder that every executor can
  reach.  Jobs that write tables or cut lineage put their output under it.
* ``clickmart.skew.maxRowsPerTask`` bounds how many rows of one session or
  one join key a single task may receive before the key is split into
  slices (see :mod:`clickmart.functions.skew`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MAX_ROWS_PER_TASK_KEY = "clickmart.skew.maxRowsPerTask"
# Core rows are wide: so many of them take about 250 MB to sort.
DEFAULT_MAX_ROWS_PER_TASK = 250_000

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on.

    Timestamps are UTC wall-clock ``TIMESTAMP_NTZ`` values; the few places
    that need epoch microseconds cast them through the session time zone, so
    the zone is pinned to UTC.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_PER_TASK_KEY, str(DEFAULT_MAX_ROWS_PER_TASK)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/clickmart/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither
    repeat the work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
