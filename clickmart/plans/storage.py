"""Tables kept as immutable, committed batches.

Parquet alone cannot replace a partition that becomes empty, and
overwriting a path that the same plan reads destroys it.  Tables here are
therefore never rewritten in place: every write adds a batch folder
``batch=<id>`` and then a commit marker ``_commits/<id>.<mode>``.  Readers see
only committed batches, so a half-written batch is invisible and a failed
write leaves the table as it was.

Modes:

* ``append``: the batch's rows add to the table;
* ``hours``: the batch replaces every load hour listed in its claim file
  (``_claims/batch=<id>``), including hours for which it has no rows; a table
  whose rows carry their store replaces one store's hour at a time;
* ``full``: the batch replaces the whole table.

Batch ids sort by commit time; a table has one writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickmart.schemas import LOAD_HOUR

BATCH = "batch"
MODES = ("append", "hours", "full")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def new_batch_id(name: str | None = None) -> str:
    return f"{time.time_ns():020d}-{name or uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table of committed batches under ``root`` with a fixed ``schema``.

    ``hourly`` tables are partitioned by ``file_key_date`` inside each batch
    and sorted by event time within it when ``sort_by`` is given.  Hours are
    replaced by ``replace_by``: the load hour, alone or with further columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        hourly: bool = False,
        sort_by: list[str] | None = None,
        replace_by: tuple[str, ...] = (LOAD_HOUR,),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.hourly = hourly
        self.sort_by = sort_by or []
        self.replace_by = list(replace_by)

    # -- commits ------------------------------------------------------------
    def commits(self) -> list[tuple[str, str]]:
        """Committed ``(batch_id, mode)`` pairs in commit order."""
        out = []
        for name in _list_names(self.spark, f"{self.root}/_commits"):
            batch_id, _, mode = name.rpartition(".")
            if mode in MODES:
                out.append((batch_id, mode))
        return sorted(out)

    def _live(self) -> list[tuple[str, str]]:
        commits = self.commits()
        last_full = max((i for i, (_, m) in enumerate(commits) if m == "full"), default=0)
        return commits[last_full:]

    # -- reading -------------------------------------------------------------
    def read(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """The table's current rows (optionally load hours in ``[start, end)``)."""
        live = self._live()
        schema = StructType(self.schema.fields + [StructField(BATCH, StringType())])
        if not live:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{BATCH}={b}" for b, _ in live]
        df = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        if start is not None:
            df = df.filter(F.col(LOAD_HOUR) >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            df = df.filter(F.col(LOAD_HOUR) < F.lit(end).cast("timestamp_ntz"))
        claims = self.replaced_hours()
        if claims is not None:
            if self.replace_by == [LOAD_HOUR]:
                # One row per replaced hour: a small table.
                claims = F.broadcast(claims)
            df = df.join(claims, self.replace_by, "left").filter(
                F.col("_since").isNull() | (F.col(BATCH) >= F.col("_since"))
            ).drop("_since")
        return df.select(*self.schema.fieldNames())

    def replaced_hours(self) -> DataFrame | None:
        """Each load hour (and what else hours are replaced by) that a batch
        replaced, with the latest such batch (``_since``); None when there is none."""
        claimed = [b for b, m in self._live() if m == "hours"]
        if not claimed:
            return None
        schema = StructType([*(self.schema[c] for c in self.replace_by), StructField(BATCH, StringType())])
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/_claims")
            .parquet(*[f"{self.root}/_claims/{BATCH}={b}" for b in claimed])
            .groupBy(*self.replace_by)
            .agg(F.max(BATCH).alias("_since"))
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Rows written by one batch, committed or not."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{BATCH}={batch_id}")

    def exists(self) -> bool:
        return bool(self.commits())

    # -- writing -------------------------------------------------------------
    def _write_batch(self, df: DataFrame, batch_id: str) -> None:
        out = df.select(*self.schema.fieldNames())
        if self.hourly:
            # Rebalancing by load hour gathers each hour into few files, and
            # adaptive execution splits an hour that is too large for one task
            # (and merges small ones), without a sampling pass.
            out = out.hint("rebalance", LOAD_HOUR)
            if self.sort_by:
                out = out.sortWithinPartitions(LOAD_HOUR, *self.sort_by)
            writer = out.write.partitionBy(LOAD_HOUR)
        else:
            writer = out.write
        writer.mode("errorifexists").parquet(f"{self.root}/{BATCH}={batch_id}")

    def _commit(self, batch_id: str, mode: str) -> str:
        _touch(self.spark, f"{self.root}/_commits/{batch_id}.{mode}")
        return batch_id

    def committed(self, name: str) -> str | None:
        """The committed batch written under ``name``, if there is one."""
        return next((b for b, _ in self.commits() if b.endswith(f"-{name}")), None)

    def write(self, df: DataFrame, name: str | None = None) -> str:
        """Write a batch that no reader sees until it is committed."""
        batch_id = new_batch_id(name)
        self._write_batch(df, batch_id)
        return batch_id

    def commit(self, batch_id: str, hours: DataFrame | None = None) -> str:
        """Add a written batch to the table.  With ``hours`` (the columns of
        ``replace_by``), it replaces what those load hours held, also where it
        has no rows for them."""
        if hours is None:
            return self._commit(batch_id, "append")
        hours.select(*self.replace_by).distinct().write.mode("errorifexists").parquet(
            f"{self.root}/_claims/{BATCH}={batch_id}"
        )
        return self._commit(batch_id, "hours")

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Add ``df`` as a new batch.  A caller-chosen ``batch_id`` makes the
        append idempotent: a batch committed under it is not written again."""
        done = self.committed(batch_id) if batch_id else None
        return done or self.commit(self.write(df, batch_id))

    def replace_hours(self, df: DataFrame, hours: DataFrame) -> str:
        """Replace every load hour in ``hours`` with the rows of ``df``."""
        return self.commit(self.write(df), hours)

    def replace_all(self, df: DataFrame, name: str | None = None) -> str:
        """Replace the whole table.  ``df`` may read this table: the new batch
        goes to a new folder and becomes visible only when committed."""
        return self._commit(self.write(df, name), "full")
