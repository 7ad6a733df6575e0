"""Ingestion jobs over the delivered archive listing and archive lines.

``feed_archives`` lists the archive members found for the feed day and
``feed_lines`` holds the lines read out of them (see
:func:`clickmart.sources.archives.read_archives` for reading real zip files).
Jobs that load write into a fresh warehouse folder under the session's shared
folder, with the delivered raw tables as the history they append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure, ensure_checkpoint_dir, new_work_dir
from clickmart.operators.marts import raw_monitoring
from clickmart.plans.ingest import LoadPlan, load_hours, plan_load
from clickmart.plans.pipeline import bootstrap, reload_planned
from clickmart.plans.warehouse import Warehouse
from clickmart.schemas import GEO, LOAD_HOUR
from clickmart.sources import archives, feeds
from clickmart.sources.tables import read_table

# The feed day waiting to be loaded.
FEED_DAY_FIRST_HOUR = "2026-03-31 00:00:00"
FEED_DAY_LAST_HOUR = "2026-03-31 23:00:00"
FEED_DAY_END = "2026-04-01 00:00:00"


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "feed_archives")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def feed_day_plan(spark: SparkSession, data_dir: str) -> LoadPlan:
    return plan_load(
        _listing(spark, data_dir), _lines(spark, data_dir), FEED_DAY_FIRST_HOUR, FEED_DAY_LAST_HOUR
    )


def new_warehouse(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose), history_dir=data_dir)


def hourly_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four expected archives of every base and hour of the feed day."""
    return archives.hourly_manifest(
        archives.bases(_listing(spark, data_dir)), FEED_DAY_FIRST_HOUR, FEED_DAY_LAST_HOUR
    )


def parse_partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.parse_partition_path(_listing(spark, data_dir))


def route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.route_feed(_listing(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.file_row_counts(_listing(spark, data_dir), _lines(spark, data_dir))


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.missing_files(hourly_manifest(spark, data_dir), _listing(spark, data_dir))


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo feed's lines parsed into the geo raw schema."""
    configure(spark)
    return feeds.parse_feed(feeds.with_line_status(_lines(spark, data_dir)), GEO)


def archive_scan(
    spark: SparkSession, data_dir: str, first_hour: str | None = None, last_hour: str | None = None
) -> DataFrame:
    """Members and lines of the bucket's zip archives, or only of those of a range
    of hours.  Where they differ from the delivered listing and lines is written to
    the warehouse's ``archive_differences``."""
    zips, listing = read_table(spark, data_dir, "feed_zips"), _listing(spark, data_dir)
    if first_hour is not None:
        zips, listing = (archives.archives_between(t, first_hour, last_hour) for t in (zips, listing))
    ensure_checkpoint_dir(spark)
    scan = archives.archive_scan(zips).checkpoint()
    report = new_warehouse(spark, data_dir, "archive_scan").archive_differences
    report.append(archives.differences(scan, listing, _lines(spark, data_dir)))
    return scan


def stamp_load_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feeds.stamp_load_hour(_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot load, written to a quarantine table and read back."""
    configure(spark)
    table = new_warehouse(spark, data_dir, "quarantine").quarantine
    table.append(feeds.quarantine_bad_lines(_lines(spark, data_dir)))
    return table.read()


def load_raw_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed day's ready hours; rows appended per load hour and table."""
    warehouse = new_warehouse(spark, data_dir, "load_raw_hours")
    result = load_hours(warehouse, feed_day_plan(spark, data_dir))
    return result.appended.filter(F.col("cnt") > 0)


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed day and report rows per load hour over all raw rows."""
    warehouse = new_warehouse(spark, data_dir, "append_raw")
    load_hours(warehouse, feed_day_plan(spark, data_dir))
    return raw_monitoring(warehouse.raw_tables())


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected lines against loaded rows per ready hour and raw table."""
    warehouse = new_warehouse(spark, data_dir, "reconcile_load")
    return load_hours(warehouse, feed_day_plan(spark, data_dir)).reconciliation


def reload_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed day twice, the second time replacing its hours, with core
    and the marts following; the counts equal those of a single load."""
    warehouse = new_warehouse(spark, data_dir, "reload_hours")
    plan = feed_day_plan(spark, data_dir)
    bootstrap(warehouse)
    load_hours(warehouse, plan)
    reload_planned(warehouse, plan, retract=True)
    tables = {
        t: df.filter((F.col(LOAD_HOUR) >= F.lit(FEED_DAY_FIRST_HOUR).cast("timestamp_ntz"))
                     & (F.col(LOAD_HOUR) < F.lit(FEED_DAY_END).cast("timestamp_ntz")))
        for t, df in warehouse.raw_tables().items()
    }
    return raw_monitoring(tables)
