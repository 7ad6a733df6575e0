"""How likely a session is to reach a confirmation after each of its views.

A view's situation is its page type, how many views the session had before and
which funnel stages it had passed.  The model is a table of how often sessions went
on to a confirmation from each situation, and from each coarser one.  A score starts
at the overall rate and moves to the finer rates as far as they have views behind
them, so rare situations fall back on common ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.pages import FUNNEL_STAGES, page_type
from clickmart.functions.skew import HOT, SLICE, add_time_slice, hot_keys
from clickmart.functions.times import epoch_micros

VIEW = ["click_id", "event_timestamp", "event_id", "page_type"]
# From coarse to fine; each level adds a column to the situation.
SITUATION = ["page_type", "depth", "stages"]
RATES_SCHEMA = "level INT, page_type STRING, depth INT, stages STRING, views BIGINT, positives BIGINT"
# A coarser rate weighs as much as this many views of the finer situation.
PRIOR_VIEWS = 100
_PASSED = ["views", *FUNNEL_STAGES]


def typed_views(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct views with their page type, for sessions with an id."""
    pages = location.select("event_id", F.coalesce(page_type("page_url_path"), F.lit("")).alias("page_type")).distinct()
    return browser.filter(F.col("click_id") != "").join(pages, "event_id").select(*VIEW).distinct()


def situations(views: DataFrame, max_rows: int) -> DataFrame:
    """Views with their ``depth`` and ``stages``, taken from strictly earlier views
    of the session only.

    A session of more than ``max_rows`` views is counted in slices of time, to
    which the totals of its earlier slices are added.
    """
    ones = [F.lit(1).alias("_views"), *[(F.col("page_type") == s).cast("int").alias(f"_{s}") for s in FUNNEL_STAGES]]
    hot = hot_keys(views, "click_id", max_rows, "event_timestamp")
    sliced = add_time_slice(views, "click_id", hot, "event_timestamp").select("*", *ones)

    slices = Window.partitionBy("click_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.filter(HOT).groupBy("click_id", SLICE).agg(*[F.sum(f"_{c}").alias(f"_{c}") for c in _PASSED])
    # One row per slice of a hot session: at most about the number of views / max_rows.
    earlier = F.broadcast(totals.select("click_id", SLICE, *[F.sum(f"_{c}").over(slices).alias(f"_old_{c}") for c in _PASSED]))

    before = (
        Window.partitionBy("click_id", SLICE)
        .orderBy(epoch_micros("event_timestamp"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running = sliced.select(*VIEW, SLICE, *[F.sum(f"_{c}").over(before).alias(f"_new_{c}") for c in _PASSED])

    def passed(name: str) -> Column:
        return F.coalesce(f"_new_{name}", F.lit(0)) + F.coalesce(f"_old_{name}", F.lit(0))

    return running.join(earlier, ["click_id", SLICE], "left").select(
        *VIEW,
        # 0, 1, 2 to 3, 4 to 7 and so on.
        F.ceil(F.log2(passed("views") + 1)).cast("int").alias("depth"),
        F.concat_ws(" ", *[F.when(passed(s) > 0, F.lit(s)) for s in FUNNEL_STAGES]).alias("stages"),
    )


def rates(situated: DataFrame) -> DataFrame:
    """The model: views and positive views per situation, at every level.  A view is
    positive if its session has a confirmation at a later time in ``situated``."""
    last = (
        situated.filter(F.col("page_type") == "confirmation")
        .groupBy("click_id")
        .agg(F.max("event_timestamp").alias("_last"))
    )
    positive = F.coalesce(F.col("_last") > F.col("event_timestamp"), F.lit(False))
    level = F.lit(len(SITUATION)) - F.bit_count(F.grouping_id())
    return (
        situated.join(last, "click_id", "left")
        .withColumn("_positive", positive)
        .rollup(*SITUATION)
        .agg(
            level.cast("int").alias("level"),
            F.count(F.lit(1)).alias("views"),
            F.count_if("_positive").alias("positives"),
        )
        .select("level", *SITUATION, "views", "positives")
    )


def scored(situated: DataFrame, model: DataFrame) -> DataFrame:
    """Each view with its ``score``, strictly between 0 and 1.  Without training
    views every score is one half."""
    overall = model.filter("level = 0").select("views", "positives").first() or (0, 0)
    score = F.lit((overall[1] + 1) / (overall[0] + 2))
    # Situations are few, however many views share them.
    found = situated.select(*SITUATION).distinct()
    for level in range(1, len(SITUATION) + 1):
        keys = SITUATION[:level]
        finer = model.filter(F.col("level") == level).select(*keys, "views", "positives")
        score = (F.coalesce("positives", F.lit(0)) + PRIOR_VIEWS * score) / (F.coalesce("views", F.lit(0)) + PRIOR_VIEWS)
        found = found.join(finer, keys, "left").withColumn("score", score).drop("views", "positives")
        score = F.col("score")
    return situated.join(found, SITUATION).select(*VIEW, "score")
