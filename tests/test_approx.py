"""Approximate summaries against exact answers, within their stated error."""

from __future__ import annotations

import math

from clickmart.jobs import dashboard, monitoring
from clickmart.jobs.common import purchases_from_dir
from tests.conftest import data_dir, duck


def _rank_value(values, q):
    """Values whose rank lies within 1% of the exact rank of quantile q."""
    values = sorted(values)
    n = len(values)
    exact = q * (n - 1)
    slack = 0.01 * n
    lo, hi = max(0, math.floor(exact - slack)), min(n - 1, math.ceil(exact + slack))
    return values[lo], values[hi]


def test_buyers_estimate(spark):
    folder = data_dir("sf0.01")
    exact = {r["utm_source"]: r["buyers"] for r in dashboard.buyers_by_source(spark, folder).collect()}
    approx = {r["utm_source"]: r["buyers_estimate"] for r in monitoring.approx_buyers_by_source(spark, folder).collect()}
    assert set(approx) == set(exact)
    for source, n in exact.items():
        if n <= 100:
            assert approx[source] == n
        else:
            assert abs(approx[source] - n) <= 0.05 * n


def test_sessions_estimate(spark):
    folder = data_dir("sf0.01")
    exact = dict(
        duck(folder)
        .execute(
            "SELECT date_trunc('hour', event_timestamp), count(DISTINCT coalesce(click_id, ''))"
            " FROM raw_browser_events GROUP BY 1"
        )
        .fetchall()
    )
    approx = {r["hr"]: r["sessions_estimate"] for r in monitoring.approx_sessions_by_hour(spark, folder).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[h] - n) <= 0.05 * n for h, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_time_to_purchase_quantiles(spark):
    folder = data_dir("sf0.01")
    seconds = {}
    for r in purchases_from_dir(spark, folder).collect():
        d = (r["confirmation_time"] - r["event_timestamp"]).total_seconds()
        seconds.setdefault(r["utm_source"], []).append(d)
    rows = monitoring.approx_time_to_purchase_quantiles(spark, folder).collect()
    assert {r["utm_source"] for r in rows} == set(seconds)
    for r in rows:
        values = seconds[r["utm_source"]]
        assert r["items"] == len(values)
        for q, got in ((0.5, r["p50_seconds"]), (0.9, r["p90_seconds"])):
            lo, hi = _rank_value(values, q)
            assert lo - 1e-6 <= got <= hi + 1e-6


def test_load_delay_quantiles(spark):
    folder = data_dir("sf0.001")
    delays = {}
    for day, hours in duck(folder).execute(
        "SELECT CAST(file_key_date AS DATE),"
        " (epoch_us(file_key_date) - epoch_us(event_timestamp)) / 3600000000.0 FROM raw_browser_events"
    ).fetchall():
        delays.setdefault(day, []).append(hours)
    rows = monitoring.approx_load_delay_quantiles(spark, folder).collect()
    assert {r["load_day"] for r in rows} == set(delays)
    for r in rows:
        values = delays[r["load_day"]]
        assert r["rows"] == len(values)
        for q, got in ((0.5, r["p50_hours"]), (0.99, r["p99_hours"])):
            lo, hi = _rank_value(values, q)
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_top_pages(spark):
    folder = data_dir("sf0.01")
    counts = dict(
        duck(folder)
        .execute(
            "SELECT page_url_path, count(*) FROM raw_location_events"
            " WHERE page_url_path IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    total = duck(folder).execute("SELECT count(*) FROM raw_location_events").fetchone()[0]
    rows = monitoring.approx_top_pages(spark, folder).collect()
    assert len(rows) <= 20
    got = {r["page_url_path"]: r["views_estimate"] for r in rows}
    for path, n in counts.items():
        if n > 0.01 * total:
            assert path in got
    for path, est in got.items():
        assert abs(est - counts[path]) <= 0.001 * total
