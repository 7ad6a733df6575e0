"""The tables a pipeline maintains under one root folder.

Raw tables are the delivered history (read-only, one Parquet table per feed
in ``history_dir``) plus the batches the loader appends under
``<root>/raw/<table>``, where each row also carries its store's archive base.
Delivered hours that were corrected since stand under ``<root>/history/<table>``.
Core, marts and load reports live beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from clickmart.operators.core import core_events, core_events_incremental
from clickmart.plans.storage import VersionedTable
from clickmart.schemas import (
    CORE_SCHEMA,
    HOURLY_EVENTS_SCHEMA,
    LOAD_HOUR,
    PRODUCT_PURCHASE_SCHEMA,
    PURCHASE_SCHEMA,
    RAW_MONITORING_SCHEMA,
    RAW_SCHEMAS,
    RAW_TABLES,
)
from clickmart.sources.tables import scan_table, table_path

QUARANTINE_SCHEMA = StructType(
    [
        StructField("archive_path", StringType()),
        StructField("member", StringType()),
        StructField("line_no", IntegerType()),
        StructField("reason", StringType()),
    ]
)
DIFFERENCE_SCHEMA = StructType([*QUARANTINE_SCHEMA.fields[:3], StructField("only_in", StringType())])
MISSING_SCHEMA = StructType(
    [
        StructField("base", StringType()),
        StructField("hour", TimestampNTZType()),
        StructField("feed", StringType()),
    ]
)
STORE_HOUR_SCHEMA = StructType(
    [StructField("base", StringType()), StructField("hour", TimestampNTZType())]
)
WAITING_SCHEMA = StructType([*STORE_HOUR_SCHEMA.fields, StructField("reason", StringType())])
MART_SCHEMAS = {
    "purchases": PURCHASE_SCHEMA,
    "purchases_by_product": PRODUCT_PURCHASE_SCHEMA,
    "hourly_events": HOURLY_EVENTS_SCHEMA,
    "raw_monitoring": RAW_MONITORING_SCHEMA,
}


def _without_hours(rows: DataFrame, replacing: VersionedTable) -> DataFrame:
    """``rows`` of load hours that ``replacing`` has not replaced."""
    replaced = replacing.replaced_hours()
    if replaced is None:
        return rows
    # One row per replaced hour: a small table.
    return rows.join(F.broadcast(replaced.select(LOAD_HOUR).distinct()), LOAD_HOUR, "left_anti")


class Warehouse:
    """With ``as_loaded``, a core row sees only the side rows loaded by its own
    load hour; otherwise it sees those of any hour."""

    def __init__(self, spark: SparkSession, root: str, history_dir: str | None = None, as_loaded: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_dir = history_dir
        self.as_loaded = as_loaded
        self.build_core = core_events_incremental if as_loaded else core_events

    def raw_table(self, table: str) -> VersionedTable:
        """Loaded rows of one raw table; a reload replaces only its own store's hours."""
        schema = StructType([*RAW_SCHEMAS[table].fields, STORE_HOUR_SCHEMA["base"]])
        return VersionedTable(
            self.spark, f"{self.root}/raw/{table}", schema, hourly=True, replace_by=(LOAD_HOUR, "base")
        )

    def corrected_history(self, table: str) -> VersionedTable:
        """Rows that stand in for delivered load hours."""
        return VersionedTable(self.spark, f"{self.root}/history/{table}", RAW_SCHEMAS[table], hourly=True)

    def read_history(self, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
        """Delivered rows of one raw table, as corrected.  They do not say which
        store they came from, so a load hour that any store's reload replaced has
        lost all of them."""
        corrected = self.corrected_history(table)
        history = corrected.read(start, end)
        if self.history_dir:
            delivered = scan_table(self.spark, table, [table_path(self.history_dir, table)], start, end)
            history = history.unionByName(_without_hours(delivered, corrected)) if corrected.exists() else delivered
        return _without_hours(history, self.raw_table(table))

    def read_raw(self, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
        """Delivered history plus loaded batches of one raw table."""
        loaded = self.raw_table(table).read(start, end).drop("base")
        return loaded.unionByName(self.read_history(table, start, end))

    def raw_tables(self) -> dict[str, DataFrame]:
        return {t: self.read_raw(t) for t in RAW_TABLES}

    @property
    def core(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/core", CORE_SCHEMA, hourly=True, sort_by=["event_timestamp"]
        )

    def mart(self, name: str) -> VersionedTable:
        """A mart; the purchases of single sessions can be replaced."""
        return VersionedTable(
            self.spark,
            f"{self.root}/marts/{name}",
            MART_SCHEMAS[name],
            replace_by=("click_id",) if name == "purchases" else (LOAD_HOUR,),
        )

    @property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/reports/quarantine", QUARANTINE_SCHEMA)

    @property
    def missing(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/reports/missing_files", MISSING_SCHEMA)

    @property
    def archive_differences(self) -> VersionedTable:
        """Members and lines that only the archives or only their listing have."""
        return VersionedTable(self.spark, f"{self.root}/reports/archive_differences", DIFFERENCE_SCHEMA)

    @property
    def waiting(self) -> VersionedTable:
        """Stores' hours that a stream could not load yet, each with its reasons."""
        return VersionedTable(self.spark, f"{self.root}/reports/waiting", WAITING_SCHEMA)

    @property
    def streamed(self) -> VersionedTable:
        """Stores' hours that a stream has loaded."""
        return VersionedTable(self.spark, f"{self.root}/progress/streamed", STORE_HOUR_SCHEMA)

    @property
    def unfinished(self) -> VersionedTable:
        """Load hours whose rows are in raw tables while core and the marts may
        not have followed yet."""
        schema = StructType([StructField(LOAD_HOUR, TimestampNTZType())])
        return VersionedTable(self.spark, f"{self.root}/progress/unfinished", schema)
