"""Plan checks: pruned scans, no Python after ingestion, no nested loops."""

from __future__ import annotations

from clickmart.jobs import enrich, monitoring, purchase
from clickmart.jobs.common import core_from_dir
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_range_reaches_the_scan(spark):
    plan = _plan(enrich.scan_raw_hours(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(file_key_date), GreaterThanOrEqual(file_key_date" in plan


def test_purchase_plan_has_no_python_and_no_nested_loops(spark):
    plan = _plan(purchase.purchases(spark, data_dir("sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in plan


def test_core_scan_reads_only_needed_columns(spark):
    plan = _plan(monitoring.hourly_events(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_id:string,event_timestamp:timestamp_ntz,click_id:string" in plan
    assert "browser_user_agent" not in plan


def test_hourly_count_sums_to_core_rows(spark):
    folder = data_dir("sf0.001")
    total = sum(r["cnt"] for r in monitoring.hourly_events(spark, folder).collect())
    assert total == core_from_dir(spark, folder).count()


def test_every_confirmation_follows_its_view(spark):
    rows = purchase.purchases(spark, data_dir("sf0.001")).collect()
    assert rows and all(r["confirmation_time"] > r["event_timestamp"] for r in rows)
