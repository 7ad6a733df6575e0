"""Archive reading, line checks, parsing and hourly loading."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F
from clickmart.jobs import ingestion
from clickmart.sources.archives import read_archives
from clickmart.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

URL_BASE = "https://storage.example.net/"


def test_zip_archives_round_trip(spark, tmp_path):
    folder = data_dir("sf0.001")
    listing = read_table(spark, folder, "feed_archives").collect()
    lines = read_table(spark, folder, "feed_lines").collect()
    by_member = {}
    for r in lines:
        by_member.setdefault((r["archive_path"], r["member"]), []).append((r["line_no"], r["line"]))
    root = tmp_path / "bucket"
    for r in listing:
        path = root / r["archive_path"][len(URL_BASE):]
        path.parent.mkdir(parents=True, exist_ok=True)
        body = "".join(line + "\n" for _, line in sorted(by_member.get((r["archive_path"], r["member"]), [])))
        with zipfile.ZipFile(path, "a") as archive:
            archive.writestr(r["member"], body)
    got_listing, got_lines = read_archives(spark, str(root))
    hour = "2026-03-31 05:00:00"
    _, of_hour = read_archives(spark, f"{root}/clickstream/*", hour, hour)
    in_hour = F.col("archive_path").contains("/day=31/hour=05/")
    assert_same_rows([tuple(r) for r in of_hour.collect()], [tuple(r) for r in got_lines.filter(in_hour).collect()])
    assert read_archives(spark, str(root), "2020-01-01 00:00:00", "2020-01-01 01:00:00")[0].count() == 0
    prefix = "file:" + str(root) + "/"

    def url(col):
        return F.concat(F.lit(URL_BASE), F.substring(col, len(prefix) + 1, 10_000))

    got = got_lines.select(url("archive_path"), "member", "line_no", "line")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in lines])
    members = got_listing.select(url("archive_path"), "member")
    assert_same_rows(
        [tuple(r) for r in members.collect()], [(r["archive_path"], r["member"]) for r in listing]
    )


def test_unpadded_hour_is_invalid(spark):
    df = spark.createDataFrame(
        [("https://x/clickstream/store-000/year=2026/month=03/day=31/hour=7/device_events.jsonl.zip",),
         ("https://x/clickstream/store-000/year=2026/month=02/day=30/hour=07/device_events.jsonl.zip",)],
        "archive_path STRING",
    )
    from clickmart.sources.archives import parse_partition_path

    rows = {r["archive_path"].split("/")[-3]: r for r in parse_partition_path(df).collect()}
    assert rows["day=31"]["valid"] is False and rows["day=31"]["load_hour"] is None
    assert rows["day=30"]["valid"] is True and rows["day=30"]["load_hour"] is None


def test_manifest_has_four_archives_per_hour(spark):
    rows = ingestion.hourly_manifest(spark, data_dir("sf0.001")).collect()
    bases = {r["base"] for r in rows}
    assert len(rows) == 96 * len(bases)
    assert all(r["archive_path"].startswith(r["base"] + "/year=2026/month=03/day=31/hour=") for r in rows)
    assert os.path.basename(rows[0]["archive_path"]).endswith("_events.jsonl.zip")
