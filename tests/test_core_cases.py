"""Join cases of the core table on rows built by the test (all made up)."""

from __future__ import annotations

import datetime as dt

from clickmart.operators.core import core_events, core_events_incremental
from clickmart.operators.marts import hourly_events
from clickmart.schemas import BROWSER, CORE_COLUMNS, DEVICE, GEO, LOCATION
from tests.builders import feeds, session_sides, session_views

H10 = dt.datetime(2026, 3, 5, 10)
H11 = dt.datetime(2026, 3, 5, 11)


def _core(spark, browser, location, geo, device, incremental=False):
    f = feeds(spark, browser, location, geo, device)
    build = core_events_incremental if incremental else core_events
    return build(f[BROWSER], f[LOCATION], f[GEO], f[DEVICE], 1_000_000)


def test_repeats_conflicts_and_defaults(spark):
    browser, location = [], []
    # s1: one view; geo repeated in two hours (one match), device sent two
    # different rows (fan-out of two), location row delivered twice.
    b, loc = session_views("s1", ["/home"])
    browser += b
    location += loc + loc
    g1, d1 = session_sides("s1", H10)
    g1_again = dict(g1, file_key_date=H11)
    d1_other = dict(d1, device_type="Tablet", device_is_mobile=1)
    # s2: a view with no side rows at all and NULLs in the browser row.
    b2, _ = session_views("s2", ["/home"])
    b2[0]["browser_language"] = None
    browser += b2
    # s3: side rows with NULL values and no browser row (orphans).
    g3, d3 = session_sides("s3", H10)
    g3.update(geo_latitude=None, ip_address=None)
    d3.update(device_is_mobile=None, user_custom_id=None)
    # s4: NULL values in side rows that do match.
    b4, loc4 = session_views("s4", ["/cart"])
    loc4[0]["utm_source"] = None
    g4, d4 = session_sides("s4", H10)
    g4.update(geo_longitude=None)
    d4.update(os_timezone=None)
    browser += b4
    location += loc4
    core = _core(spark, browser, location, [g1, g1_again, g3, g4], [d1, d1_other, d3, d4])
    assert core.columns == CORE_COLUMNS
    rows = core.collect()
    by_session = {}
    for r in rows:
        by_session.setdefault(r["click_id"], []).append(r)
    assert len(by_session["s1"]) == 4  # two location copies x two device rows
    assert {r["device_type"] for r in by_session["s1"]} == {"Computer", "Tablet"}
    (s2,) = by_session["s2"]
    assert s2["browser_language"] == "" and s2["page_url_path"] == ""
    assert s2["ip_address"] == "0.0.0.0" and s2["geo_latitude"] == 0.0 and s2["device_is_mobile"] == 0
    assert "s3" not in by_session
    (s4,) = by_session["s4"]
    assert s4["utm_source"] == "" and s4["geo_longitude"] == 0.0 and s4["os_timezone"] == ""
    assert all(v is not None for r in rows for v in r)
    assert sum(r["cnt"] for r in hourly_events(core).collect()) == len(rows)


def test_side_rows_loaded_later_are_seen_only_by_the_full_core(spark):
    browser, location = session_views("s5", ["/product_1"], start=dt.datetime(2026, 3, 5, 10, 59))
    location[0]["file_key_date"] = H11  # the page tags arrived one hour late
    geo, device = session_sides("s5", H11)
    full = _core(spark, browser, location, [geo], [device]).collect()
    at_load = _core(spark, browser, location, [geo], [device], incremental=True).collect()
    assert full[0]["page_url_path"] == "/product_1" and full[0]["geo_country"] == "DE"
    assert at_load[0]["page_url_path"] == "" and at_load[0]["geo_country"] == ""
    assert at_load[0]["file_key_date"] == H10
