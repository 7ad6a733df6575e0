"""Small raw tables built row by row for tests.

All sessions, users and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION, RAW_SCHEMAS

BASE_TIME = dt.datetime(2026, 3, 5, 10, 0, 0)
SHOP = "https://shop.example.com"


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    names = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table])


def session_views(
    session: str,
    paths: list[str | None],
    step: dt.timedelta = dt.timedelta(seconds=1),
    start: dt.datetime = BASE_TIME,
) -> tuple[list[dict], list[dict]]:
    """Browser and location rows for one session's views, ``step`` apart.

    ``None`` is a view whose location row never arrived.  Event ids sort in
    view order, so views at one timestamp keep their listed order.
    """
    browser, location = [], []
    for i, path in enumerate(paths):
        ts = start + i * step
        event_id = f"{session}-e{i:03d}"
        hour = ts.replace(minute=0, second=0, microsecond=0)
        browser.append(
            dict(
                event_id=event_id, event_timestamp=ts, event_type="pageview", click_id=session,
                browser_name="Chrome", browser_user_agent="Mozilla/5.0 (test)",
                browser_language="en_US", file_key_date=hour,
            )
        )
        if path is not None:
            location.append(
                dict(
                    event_id=event_id, page_url=SHOP + path, page_url_path=path,
                    referer_url="", referer_medium="internal", utm_medium="cpc",
                    utm_source="searchly", utm_content="ad_1", utm_campaign="campaign_1",
                    file_key_date=hour,
                )
            )
    return browser, location


def session_sides(session: str, hour: dt.datetime = BASE_TIME.replace(minute=0)) -> tuple[dict, dict]:
    geo = dict(
        click_id=session, geo_country="DE", geo_timezone="Europe/Berlin", geo_region_name="Berlin",
        ip_address="10.0.0.1", geo_latitude=52.5, geo_longitude=13.4, file_key_date=hour,
    )
    device = dict(
        click_id=session, os="Linux", os_name="Linux", os_timezone="Europe/Berlin",
        device_type="Computer", device_is_mobile=0, user_custom_id=f"{session}@example.org",
        user_domain_id=f"user-{session}", file_key_date=hour,
    )
    return geo, device


def feeds(spark: SparkSession, browser, location, geo, device) -> dict[str, DataFrame]:
    return {
        BROWSER: raw(spark, BROWSER, browser),
        LOCATION: raw(spark, LOCATION, location),
        GEO: raw(spark, GEO, geo),
        DEVICE: raw(spark, DEVICE, device),
    }
