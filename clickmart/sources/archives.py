"""Hourly feed archives: expected paths, path checks, routing and reading.

Archives live at ``<base>/year=YYYY/month=MM/day=DD/hour=HH/<feed>_events.jsonl.zip``
with zero-padded parts.  One zip normally holds one JSON-lines member.  The
loader works on two DataFrames: a *listing* with one row per archive member
(``archive_path, member, size_bytes, modified_at``) and the *lines* of each
member (``archive_path, member, line_no, line``).  :func:`read_archives` builds
both from zip files on any Hadoop filesystem; the unzip is the only Python in
the load and runs one archive at a time inside the tasks.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import ensure_checkpoint_dir
from clickmart.functions.times import ntz
from clickmart.schemas import FEED_TABLES, FEEDS

# Valid archive path: base, then zero-padded year, month, day and hour
# folders, then a file name of letters, digits, '_' and '.'.
PATH_PATTERN = (
    r"^(.*?)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/([A-Za-z0-9_.]+)$"
)
ARCHIVE_SUFFIX = "_events.jsonl.zip"

LISTING_SCHEMA = "archive_path STRING, member STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
LINES_SCHEMA = "archive_path STRING, member STRING, line_no INT, line STRING"


def base_of(path: Column) -> Column:
    """Text before '/year=' in an archive path."""
    return F.substring_index(path, "/year=", 1)


def path_parts(path: Column) -> dict[str, Column]:
    """Validity, base, file name and load hour of an archive path.

    ``load_hour`` is NULL when the path is invalid or names no real hour.
    """
    m = path.rlike(PATH_PATTERN)

    def group(i: int) -> Column:
        return F.regexp_extract(path, PATH_PATTERN, i)

    hour = F.try_make_timestamp_ntz(
        group(2).cast("int"), group(3).cast("int"), group(4).cast("int"), group(5).cast("int"),
        F.lit(0), F.lit(0),
    )
    return {
        "valid": m,
        "base": F.when(m, group(1)),
        "file_name": F.when(m, group(6)),
        "load_hour": F.when(m, hour),
    }


def parse_partition_path(listing: DataFrame) -> DataFrame:
    """One row per distinct archive path: valid, file name and load hour."""
    paths = listing.select("archive_path").distinct()
    parts = path_parts(F.col("archive_path"))
    return paths.select(
        "archive_path",
        parts["valid"].alias("valid"),
        parts["file_name"].alias("file_name"),
        parts["load_hour"].alias("load_hour"),
    )


def route(member: Column) -> Column:
    """Raw table a member loads into: the first feed whose ``<feed>_events``
    the member name contains, tried in feed order; NULL when none does."""
    expr = F.lit(None).cast("string")
    for feed, table in reversed(FEED_TABLES):
        expr = F.when(member.contains(f"{feed}_events"), F.lit(table)).otherwise(expr)
    return expr


def route_feed(listing: DataFrame) -> DataFrame:
    """The raw table of every archive member, by member name only."""
    return listing.select("archive_path", "member").distinct().withColumn(
        "table_name", route(F.col("member"))
    )


def archive_path(base: Column, hour: Column, feed: Column) -> Column:
    return F.concat(
        base,
        F.lit("/year="), F.date_format(hour, "yyyy"),
        F.lit("/month="), F.date_format(hour, "MM"),
        F.lit("/day="), F.date_format(hour, "dd"),
        F.lit("/hour="), F.date_format(hour, "HH"),
        F.lit("/"), feed, F.lit(ARCHIVE_SUFFIX),
    )


def bases(listing: DataFrame) -> DataFrame:
    """Distinct archive bases seen in a listing."""
    return (
        listing.filter(F.col("archive_path").contains("/year="))
        .select(base_of(F.col("archive_path")).alias("base"))
        .distinct()
    )


def hourly_manifest(base_rows: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """The four expected archives of every base and hour in
    ``[first_hour, last_hour]``: the plan of a backfill."""
    hours = F.explode(F.sequence(ntz(first_hour), ntz(last_hour), F.expr("INTERVAL 1 HOUR")))
    feeds = F.explode(F.array(*[F.lit(f) for f in FEEDS]))
    return (
        base_rows.select("base", hours.alias("hour"))
        .select("base", "hour", feeds.alias("feed"))
        .withColumn("archive_path", archive_path(F.col("base"), F.col("hour"), F.col("feed")))
    )


def missing_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Expected archives with no listing row; an empty member counts as present."""
    present = listing.select("archive_path").distinct()
    return manifest.join(present, "archive_path", "left_anti").select("base", "hour", "feed")


def file_row_counts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of every archive member (blank and malformed ones included; 0 for
    an empty member), with the load hour of its path."""
    counts = lines.groupBy("archive_path", "member").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    members = listing.select("archive_path", "member").distinct()
    return members.join(counts, ["archive_path", "member"], "left").select(
        "archive_path",
        "member",
        path_parts(F.col("archive_path"))["load_hour"].alias("load_hour"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )


# --- reading zip archives -------------------------------------------------

_LINE_BATCH = 8192
_UNZIPPED = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member", pa.string()),
        ("size_bytes", pa.int64()),
        ("line_no", pa.int32()),
        ("line", pa.string()),
    ]
)
UNZIPPED_SCHEMA = (
    "archive_path STRING, member STRING, size_bytes BIGINT, line_no INT, line STRING"
)


def line_batches(archives: Iterable[tuple[str, BinaryIO | None]]) -> Iterator[pa.RecordBatch]:
    """Yield every line of every member of each archive, in bounded batches.
    Archives are given as path and seekable file, and read as streams.

    Only a line feed ends a line; a carriage return before it is left out.  A
    member without lines yields one row without line number and text, so that
    it still appears in the listing, and a file that is no zip archive yields
    one row with nothing but its path.
    """
    buf: dict[str, list] = {name: [] for name in _UNZIPPED.names}

    def flush():
        batch = pa.RecordBatch.from_pydict(buf, schema=_UNZIPPED)
        for values in buf.values():
            values.clear()
        return batch

    def add(path, member, size, no, line):
        buf["archive_path"].append(path)
        buf["member"].append(member)
        buf["size_bytes"].append(size)
        buf["line_no"].append(no)
        buf["line"].append(line)

    for path, file in archives:
        if file is None or not zipfile.is_zipfile(file):
            add(path, None, None, None, None)
            continue
        with zipfile.ZipFile(file) as archive:
            for info in archive.infolist():
                if info.is_dir():
                    continue
                no = 0
                with archive.open(info) as member:
                    for no, line in enumerate(member, start=1):
                        ended = line.removesuffix(b"\n")
                        text = ended.removesuffix(b"\r") if ended != line else line
                        add(path, info.filename, info.file_size, no, text.decode("utf-8", "replace"))
                        if len(buf["line"]) >= _LINE_BATCH:
                            yield flush()
                if no == 0:
                    add(path, info.filename, info.file_size, None, None)
        if len(buf["line"]) >= _LINE_BATCH:
            yield flush()
    if buf["line"]:
        yield flush()


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def opened():
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_py()
                yield path, None if data is None else io.BytesIO(data)

    return line_batches(opened())


def archive_scan(archives: DataFrame) -> DataFrame:
    """Every line of every member of zip archives given as ``archive_path`` and
    ``content``, with its member's uncompressed size and its number."""
    files = archives.select(F.col("archive_path").alias("path"), "content")
    return files.mapInArrow(_unzip, UNZIPPED_SCHEMA)


def differences(scan: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Members (without ``line_no``) and lines of the listed archives that only the
    scanned ``archive`` or only the ``listing`` and its lines have, in this form."""
    listed = listing.select("archive_path").distinct()
    found = scan.join(listed, "archive_path", "left_semi")
    pairs = [
        (found, listing, ["archive_path", "member", "size_bytes"]),
        (found.filter("line_no > 0"), lines.join(listed, "archive_path", "left_semi"),
         ["archive_path", "member", "line_no", "line"]),
    ]
    reports = []
    for ours, theirs, columns in pairs:
        rows = ours.select(*columns).distinct().withColumn("_n", F.lit(1)).unionByName(
            theirs.select(*columns).distinct().withColumn("_n", F.lit(-1))
        )
        differ = rows.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
        line_no = F.col("line_no") if "line_no" in columns else F.lit(None).cast("int").alias("line_no")
        only_in = F.when(F.col("_n") > 0, "archive").otherwise("listing").alias("only_in")
        reports.append(differ.select("archive_path", "member", line_no, only_in))
    return reports[0].unionByName(reports[1])


def archives_between(archives: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Archives whose path names a load hour in ``[first_hour, last_hour]``."""
    hour = path_parts(F.col("archive_path"))["load_hour"]
    return archives.filter(hour.between(ntz(first_hour), ntz(last_hour)))


def unzipped(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(listing, lines)`` of zip archives given as ``archive_path``,
    ``modified_at`` and ``content``.

    Each archive is opened once; what is in it goes to the shared folder.  A
    file that is no zip archive is listed without member and size.
    """
    ensure_checkpoint_dir(archives.sparkSession)
    scan = archive_scan(archives).checkpoint()
    members = scan.select("archive_path", "member", "size_bytes").distinct()
    listing = members.join(archives.select("archive_path", "modified_at"), "archive_path")
    return listing, scan.filter(F.col("line_no") > 0).select("archive_path", "member", "line_no", "line")


def _hour_folders(spark: SparkSession, base: str, first_hour: str, last_hour: str) -> list[str]:
    """Existing folders of the load hours in ``[first_hour, last_hour]``."""
    hour, last = dt.datetime.fromisoformat(first_hour), dt.datetime.fromisoformat(last_hour)
    found = []
    while hour <= last:
        folder = f"{base.rstrip('/')}/{hour:year=%Y/month=%m/day=%d/hour=%H}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += [status.getPath().toString() for status in files.globStatus(path) or []]
        hour += dt.timedelta(hours=1)
    return found


def read_archives(
    spark: SparkSession, base: str, first_hour: str | None = None, last_hour: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(listing, lines)`` of the ``*.zip`` files under ``base``, a store's
    folder or a pattern such as ``bucket/clickstream/*``.

    With a range of hours, only those hours' folders are listed and read.  An
    archive is one row of the ``binaryFile`` source and the unit of parallelism.
    """
    folders = [base] if first_hour is None else _hour_folders(spark, base, first_hour, last_hour)
    if not folders:
        return spark.createDataFrame([], LISTING_SCHEMA), spark.createDataFrame([], LINES_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(folders)
    )
    modified = F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")
    return unzipped(files.select(F.col("path").alias("archive_path"), modified, "content"))
