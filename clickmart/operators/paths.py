"""Path analysis over sessions: page transitions, funnel reach and carts
left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import stored
from clickmart.functions.pages import CART_PATH, CONFIRMATION_PATH, FUNNEL_STAGES, page_type
from clickmart.functions.skew import HOT, SLICE
from clickmart.functions.times import hour_of
from clickmart.operators.purchases import KEY, session_order
from clickmart.operators.sessions import in_sessions, lead_in_session, min_after_in_session, ordered_window, split_sessions


def page_transitions(core: DataFrame) -> DataFrame:
    """Counts of (page type, next page type) over every core row of every
    session; the last view of a session goes to ''.

    ``core`` has ``_slice`` and ``_hot``, see :func:`core_events_in_slices`.  Views
    are counted within their slice; the last view of a large session's slice then
    meets the first one of the next slice.
    """
    in_slice = ordered_window(KEY, session_order(), sliced=True)
    following = F.lead("page_url_path").over(in_slice)
    rows = core.select(
        KEY,
        SLICE,
        page_type("page_url_path").alias("from_type"),
        page_type(F.coalesce(following, F.lit(""))).alias("to_type"),
        (F.col(HOT) & (F.row_number().over(in_slice) == 1)).alias("_first"),
        (F.col(HOT) & following.isNull()).alias("_last"),
    )
    at_edge = F.col("_first") | F.col("_last")
    place = [F.when(at_edge, F.col(c)).alias(c) for c in (KEY, SLICE)]
    # One row per pair of types, and two per slice of a large session.
    counts = stored(
        rows.groupBy("from_type", "to_type", "_first", "_last", *place).agg(F.count(F.lit(1)).alias("transitions")),
        "page-transitions",
    )
    slices = Window.partitionBy(KEY).orderBy(SLICE)
    next_slice = counts.filter("_first").select(
        KEY, SLICE, F.coalesce(F.lead("from_type").over(slices), F.lit("")).alias("to_type")
    )
    crossing = counts.filter("_last").drop("to_type").join(next_slice, [KEY, SLICE])
    pair = ["from_type", "to_type"]
    together = counts.filter("NOT _last").select(*pair, "transitions").unionByName(crossing.select(*pair, "transitions"))
    return together.groupBy(*pair).agg(F.sum("transitions").alias("transitions"))


def page_views(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Browser views with their page path ('' when NULL)."""
    loc = location.select("event_id", F.coalesce("page_url_path", F.lit("")).alias("page_url_path"))
    return browser.select("event_id", "click_id", "event_timestamp").join(loc, "event_id")


def funnel_conversion(spark: SparkSession, views: DataFrame) -> DataFrame:
    """Sessions (non-empty ids) that reached each funnel stage; always four rows."""
    stage = page_type("page_url_path")
    reached = (
        views.filter((F.col("click_id") != "") & stage.isin(*FUNNEL_STAGES))
        .select(stage.alias("stage"), "click_id")
        .distinct()
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    stages = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(FUNNEL_STAGES)], "stage_order INT, stage STRING"
    )
    return (
        stages.join(F.broadcast(reached), "stage", "left")
        .select("stage_order", "stage", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"))
    )


def abandoned_carts(views: DataFrame) -> DataFrame:
    """Sessions with a cart view and no confirmation view: distinct cart views
    and the time of the last one."""
    lowered = F.lower("page_url_path")
    is_cart = lowered == CART_PATH
    per_session = (
        views.filter(F.col("click_id") != "")
        .groupBy("click_id")
        .agg(
            F.count_distinct(F.when(is_cart, F.col("event_id"))).alias("cart_views"),
            F.max(F.when(is_cart, F.col("event_timestamp"))).alias("last_cart_at"),
            F.max((lowered == CONFIRMATION_PATH).cast("int")).alias("_confirmed"),
        )
    )
    return per_session.filter((F.col("cart_views") > 0) & (F.col("_confirmed") == 0)).drop(
        "_confirmed"
    )


def hourly_conversion_rate(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Per event hour, the sessions with a product view, those with a
    confirmation, and their ratio (NULL without product views).

    Every hour with browser rows has a row.  A session counts in each hour in
    which it has such a view, so the ratio can exceed 1.
    """
    hour = hour_of("event_timestamp").alias("hr")
    stage = page_type("page_url_path").alias("stage")
    reached = (
        page_views(browser, location)
        .filter(F.col("click_id") != "")
        .select(hour, stage, "click_id")
        .filter(F.col("stage").isin("product", "confirmation"))
        .distinct()
        .groupBy("hr")
        .agg(
            F.count_if(F.col("stage") == "product").alias("product_sessions"),
            F.count_if(F.col("stage") == "confirmation").alias("confirmed_sessions"),
        )
    )
    return (
        browser.select(hour)
        .distinct()
        .join(reached, "hr", "left")
        .fillna(0, ["product_sessions", "confirmed_sessions"])
        .withColumn("conversion_rate", F.try_divide("confirmed_sessions", "product_sessions"))
        .orderBy("hr")
    )


def session_funnel_paths(browser: DataFrame, location: DataFrame, max_rows: int) -> DataFrame:
    """Page-type paths up to each confirmation, ranked per acquisition source.

    Views of one type in a row are one step.  A path starts with the session
    or after its previous confirmation; steps after the last confirmation form
    none and are dropped before paths are put together.  Sessions count for
    their first non-empty source.  Ranking reads one row per distinct path.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    views = (
        browser.filter(F.col(KEY) != "")
        .select(KEY, "event_id", "event_timestamp")
        .join(location.select("event_id", text("page_url_path"), text("utm_source")), "event_id")
        .filter(F.col("page_url_path") != "")
    )
    names = ["event_timestamp", "event_id", "page_url_path", "utm_source"]
    place = F.struct(*names)
    sources = views.groupBy(KEY).agg(
        F.min_by("utm_source", F.when(F.col("utm_source") != "", place)).alias("_source")
    )
    order = [F.col(name) for name in names]

    def with_path_end(rows: DataFrame, sliced: bool) -> DataFrame:
        # The last view of a run stands for the step.
        steps = lead_in_session(rows, KEY, order, "_type", 1, None, "_next", sliced).filter(
            ~F.col("_type").eqNullSafe(F.col("_next"))
        )
        confirmed = F.when(F.col("_type") == "confirmation", place)
        steps = steps.withColumn("_here", confirmed)
        steps = min_after_in_session(steps, KEY, order, "_here", "_next_end", sliced)
        return steps.withColumn("_end", F.coalesce("_here", "_next_end"))

    typed = views.withColumn("_type", page_type("page_url_path"))
    steps = in_sessions(split_sessions(typed, KEY, "event_timestamp", max_rows), with_path_end)
    in_order = F.array_sort(F.collect_list(F.struct(*names, "_type")))
    counted = (
        steps.filter(F.col("_end").isNotNull())
        .groupBy(KEY, "_end")
        .agg(F.array_join(F.transform(in_order, lambda step: step["_type"]), " > ").alias("path"))
        .groupBy(KEY, "path")
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    best_first = Window.partitionBy("utm_source").orderBy(F.desc("times"), "path")
    return (
        counted.join(sources, KEY)
        .groupBy(F.coalesce("_source", F.lit("")).alias("utm_source"), "path")
        .agg(F.sum("_times").alias("times"), F.count(F.lit(1)).alias("sessions"))
        .withColumn("rank", F.row_number().over(best_first).cast("long"))
    )
