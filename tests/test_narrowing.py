"""Rows that a join will not match are dropped before they are shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickmart.functions.narrowing import key_bits, narrowed
from clickmart.operators.core import converting_core
from clickmart.plans.maintain import new_core_rows
from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION
from tests.builders import raw, session_views


def feeds(spark, sessions):
    """Raw tables of made-up sessions, given as paths by name."""
    views = [session_views(name, paths) for name, paths in sessions.items()]
    browser, location = ([row for part in parts for row in part] for parts in zip(*views))
    return raw(spark, BROWSER, browser), raw(spark, LOCATION, location), raw(spark, GEO, []), raw(spark, DEVICE, [])


def test_every_match_stays_and_few_others(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") != 7, F.concat(F.lit("k"), "id")).alias("k"), "id")
    rows = rows.unionByName(rows.filter("id < 10"))
    wanted = rows.filter("id % 5 = 0")
    found = narrowed(rows, key_bits(wanted, "k"), "k")
    assert found.columns == rows.columns
    assert found.filter("id % 5 = 0").count() == wanted.count() == 10_002
    assert found.count() < 10_100
    assert narrowed(rows, key_bits(rows.filter("false"), "k"), "k").isEmpty()


def test_sessions_without_a_confirmation_are_left_out_before_the_joins(spark, shared):
    tables = feeds(spark, {"buys": ["/product_1", "/cart", "/payment", "/Confirmation"], "looks": ["/product_1", "/cart"]})
    core, large = converting_core(*tables, 1000)
    assert [r.click_id for r in core.select("click_id").distinct().collect()] == ["buys"]
    assert core.count() == 4 and large.isEmpty()


def test_only_sessions_asked_for_are_joined(spark, shared):
    paths = ["/product_1", "/cart", "/payment", "/confirmation"]
    tables = feeds(spark, {"old": paths, "new": paths})
    core, _ = converting_core(*tables, 1000, sessions=spark.createDataFrame([("new",)], "click_id STRING"))
    assert {r.click_id for r in core.collect()} == {"new"}


def test_new_rows_do_not_shuffle_the_history_of_the_side_feeds(spark):
    browser, location, geo, device = feeds(spark, {"a": ["/x", "/y"], "b": ["/z"]})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = browser.filter("click_id = 'a'")
        sides = new_core_rows(new, location, geo, device, 1000, lambda browser, location, *_: location)
        plan = sides._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(event_id" not in plan
        assert {r.event_id for r in sides.collect()} == {"a-e000", "a-e001"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
