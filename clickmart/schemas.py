"""Fixed schemas of the raw feeds and of the tables derived from them.

Raw schemas are fixed (never inferred).  Missing values in the feeds are the
type's default rather than NULL: ``''`` for text, ``0`` for integers, ``0.0``
for coordinates, ``'0.0.0.0'`` for IPv4 addresses and the epoch for times.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BROWSER = "raw_browser_events"
LOCATION = "raw_location_events"
GEO = "raw_geo_events"
DEVICE = "raw_device_events"
RAW_TABLES = (BROWSER, DEVICE, GEO, LOCATION)

# Feed names as they appear in archive file names, mapped to their raw table,
# in the order a member name is tried against them.
FEED_TABLES = (
    ("browser", BROWSER),
    ("device", DEVICE),
    ("geo", GEO),
    ("location", LOCATION),
)
FEEDS = tuple(feed for feed, _ in FEED_TABLES)


def _s(name):
    return StructField(name, StringType())


def _ts(name):
    return StructField(name, TimestampNTZType())


LOAD_HOUR = "file_key_date"

BROWSER_FIELDS = [
    _s("event_id"),
    _ts("event_timestamp"),
    _s("event_type"),
    _s("click_id"),
    _s("browser_name"),
    _s("browser_user_agent"),
    _s("browser_language"),
]
LOCATION_FIELDS = [
    _s("event_id"),
    _s("page_url"),
    _s("page_url_path"),
    _s("referer_url"),
    _s("referer_medium"),
    _s("utm_medium"),
    _s("utm_source"),
    _s("utm_content"),
    _s("utm_campaign"),
]
GEO_FIELDS = [
    _s("click_id"),
    _s("geo_country"),
    _s("geo_timezone"),
    _s("geo_region_name"),
    _s("ip_address"),
    StructField("geo_latitude", DoubleType()),
    StructField("geo_longitude", DoubleType()),
]
DEVICE_FIELDS = [
    _s("click_id"),
    _s("os"),
    _s("os_name"),
    _s("os_timezone"),
    _s("device_type"),
    StructField("device_is_mobile", IntegerType()),
    _s("user_custom_id"),
    _s("user_domain_id"),
]

FEED_FIELDS = {
    BROWSER: BROWSER_FIELDS,
    LOCATION: LOCATION_FIELDS,
    GEO: GEO_FIELDS,
    DEVICE: DEVICE_FIELDS,
}

RAW_SCHEMAS = {
    table: StructType(fields + [_ts(LOAD_HOUR)]) for table, fields in FEED_FIELDS.items()
}

JOIN_KEYS = {LOCATION: "event_id", GEO: "click_id", DEVICE: "click_id"}


def feed_columns(table: str) -> list[str]:
    """The feed's own columns, without the load hour."""
    return [f.name for f in FEED_FIELDS[table]]


def side_columns(table: str) -> list[str]:
    """A side feed's columns without its join key, as they appear in core."""
    key = JOIN_KEYS[table]
    return [c for c in feed_columns(table) if c != key]


CORE_COLUMNS = (
    feed_columns(BROWSER)
    + side_columns(LOCATION)
    + side_columns(GEO)
    + side_columns(DEVICE)
    + [LOAD_HOUR]
)

PURCHASE_COLUMNS = [
    "click_id",
    "confirmation_time",
    "page_url",
    "event_timestamp",
    "device_type",
    "device_is_mobile",
    "browser_name",
    "utm_medium",
    "utm_source",
    "utm_content",
    "utm_campaign",
    "user_custom_id",
]
PURCHASE_KEY = ["click_id", "event_timestamp"]
# The attribute columns of a purchased item, i.e. everything but the time of
# the confirmation that completed it.
PURCHASE_ATTRIBUTES = [c for c in PURCHASE_COLUMNS if c != "confirmation_time"]
PRODUCT_GRAIN = [c for c in PURCHASE_ATTRIBUTES if c != "event_timestamp"]

# Default value of a column when a feed sends NULL or a join finds no match.
TEXT_DEFAULT = ""
IP_DEFAULT = "0.0.0.0"
EPOCH = "1970-01-01 00:00:00"


def _field(name: str) -> StructField:
    for fields in FEED_FIELDS.values():
        for f in fields:
            if f.name == name:
                return f
    return _ts(name)


CORE_SCHEMA = StructType([_field(c) for c in CORE_COLUMNS])
PURCHASE_SCHEMA = StructType(
    [_ts("confirmation_time") if c == "confirmation_time" else _field(c) for c in PURCHASE_COLUMNS]
)
PRODUCT_PURCHASE_SCHEMA = StructType([f for f in PURCHASE_SCHEMA.fields if f.name != "event_timestamp"])
HOURLY_EVENTS_SCHEMA = StructType([_ts("hr"), StructField("cnt", LongType())])
RAW_MONITORING_SCHEMA = StructType(
    [_ts(LOAD_HOUR), _s("table_name"), StructField("cnt", LongType())]
)
