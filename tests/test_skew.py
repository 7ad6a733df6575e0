"""Hot keys are split without changing any result."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from clickmart.functions.skew import hot_keys, salted_join
from clickmart.jobs import dashboard, monitoring, purchase
from clickmart.jobs.common import RawFeeds, converting_core
from clickmart.config import MAX_ROWS_PER_TASK_KEY
from clickmart.operators.core import core_events, core_events_in_slices, estimated_session_rows, sessions_with_page
from clickmart.operators.purchases import purchases
from clickmart.operators.paths import page_transitions
from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION
from tests.builders import BASE_TIME, feeds, session_views
from tests.conftest import assert_same_rows, data_dir


def _collect(df):
    return [tuple(r) for r in df.collect()]


def test_salted_join_matches_plain_join(spark):
    # One key holds most rows; a second side row per key makes the join fan out.
    left = spark.range(0, 2000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k"),
        F.col("id").cast("string").alias("event_id"),
    )
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("k3", 4), ("absent", 5)], "k STRING, v INT"
    )
    hot = hot_keys(left, "k", 100)
    assert [r["k"] for r in hot.collect()] == ["hot"]
    salted = salted_join(left, right, "k", hot, ["event_id"], how="left")
    assert_same_rows(_collect(salted.select("k", "event_id", "v")), _collect(left.join(right, "k", "left").select("k", "event_id", "v")))
    semi = salted_join(left, right, "k", hot, ["event_id"], how="left_semi")
    assert_same_rows(_collect(semi), _collect(left.join(right, "k", "left_semi")))


def test_sliced_sessions_give_the_same_results(shared):
    folder = data_dir("sf0.001")
    jobs = [purchase.purchases, purchase.purchases_strict, purchase.flag_purchases, monitoring.page_transitions, dashboard.session_funnel_paths]
    plain = {job.__name__: _collect(job(shared, folder)) for job in jobs}
    shared.conf.set(MAX_ROWS_PER_TASK_KEY, "7")
    for job in jobs:
        assert_same_rows(_collect(job(shared, folder)), plain[job.__name__])


def test_transitions_meet_across_slices(shared):
    """A made-up session cut into slices, one of them without views."""
    paths = ["/home", "/product_1", "/cart", "/home"]
    browser, location = session_views("big", paths)
    late, late_tags = session_views("big", ["/payment"], start=BASE_TIME + dt.timedelta(seconds=60))
    late[0]["event_id"] = late_tags[0]["event_id"] = "late"
    small, small_tags = session_views("small", ["/home"])
    tables = feeds(shared, browser + late + small, location + late_tags + small_tags, [], [])
    sides = [tables[t] for t in (BROWSER, LOCATION, GEO, DEVICE)]
    sizes = estimated_session_rows(tables[BROWSER], tables[GEO], tables[DEVICE])
    core = core_events_in_slices(*sides, 1, sizes)
    assert core.filter("_hot").select("_slice").distinct().count() == 2
    assert_same_rows(
        _collect(page_transitions(core)),
        [("home", "product", 1), ("product", "cart", 1), ("cart", "home", 1), ("home", "payment", 1), ("payment", "", 1), ("home", "", 1)],
    )


def test_core_of_some_sessions(shared):
    rows = [session_views(name, pages) for name, pages in {"a": ["/home", "/Confirmation"], "b": ["/home"], "c": ["/confirmation"]}.items()]
    browser, location = (sum(side, []) for side in zip(*rows))
    tables = feeds(shared, browser, location, [], [])
    sides = [tables[t] for t in (BROWSER, LOCATION, GEO, DEVICE)]
    found = sessions_with_page(tables[BROWSER], tables[LOCATION], "/confirmation")
    assert {r["click_id"] for r in found.collect()} == {"a", "c"}
    # A limit of one row puts both views of session a into salted parts.
    assert_same_rows(_collect(core_events(*sides, 1, found)), _collect(core_events(*sides, 100).filter("click_id != 'b'")))


def test_joins_and_windows_share_one_shuffle(spark):
    browser, location = session_views("a", ["/product_a", "/cart", "/payment", "/confirmation"])
    tables = feeds(spark, browser, location, [], [])
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = purchases(core_events(*[tables[t] for t in (BROWSER, LOCATION, GEO, DEVICE)], 100), 100)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"hashpartitioning\(click_id#\d+, (?:_salt#\w+, )?\d+\)", plan)) == 1
        assert found.count() == 1
    finally:
        spark.conf.set(name, before)


def test_large_sessions_without_purchases_are_left_out(shared):
    """Made-up sessions: a crawler, a busy buyer and two short ones."""
    pages = {"crawler": ["/home"] * 9, "buyer": ["/home"] * 5 + ["/Confirmation"], "short": ["/home"], "quick": ["/confirmation"]}
    browser, location = (sum(side, []) for side in zip(*[session_views(*p) for p in pages.items()]))
    tables = feeds(shared, browser, location, [], [])
    shared.conf.set(MAX_ROWS_PER_TASK_KEY, "4")
    core, large = converting_core(shared, RawFeeds(*[tables[t] for t in (BROWSER, LOCATION, GEO, DEVICE)]))
    assert [(r["click_id"], r["_rows"]) for r in large.collect()] == [("buyer", 6)]
    counts = {r["click_id"]: r["count"] for r in core.groupBy("click_id").count().collect()}
    assert counts["buyer"] == 6 and counts["quick"] == 1 and "crawler" not in counts
