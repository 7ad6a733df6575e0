"""Core enrichment: one wide row per browser view.

Every browser view is joined with its page and campaign tags (location feed,
by ``event_id``), its session's geo rows and its session's device rows (by
``click_id``).  Geo and device arrive once per load hour in which the session
had views, so they are first reduced to distinct rows over all their columns
but the load hour.  A session whose feed sent two different rows keeps both,
and its views fan out in the join; repeated location rows multiply as well.
A side with no match contributes one row of type defaults.

Two flavours exist.  :func:`core_events` matches side rows whatever their
load hour, as a view over all data would.  :func:`core_events_incremental`
reproduces enrichment at load time: a browser row only sees side rows that had
been loaded by its own load hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import ensure_checkpoint_dir
from clickmart.functions.defaults import default_value, fill_defaults
from clickmart.functions.narrowing import key_bits, narrowed
from clickmart.functions.pages import CONFIRMATION_PATH
from clickmart.functions.skew import (
    HOT,
    SALT,
    SLICE,
    add_salt,
    add_time_slice,
    hot_from_counts,
    hot_keys,
    join_salted,
    salted_join,
)
from clickmart.schemas import (
    BROWSER,
    CORE_COLUMNS,
    DEVICE,
    GEO,
    LOAD_HOUR,
    LOCATION,
    RAW_SCHEMAS,
    feed_columns,
    side_columns,
)

FIRST_SEEN = "_first_seen"
SIDE_HOUR = "_side_hour"


def normalize(raw: DataFrame, table: str) -> DataFrame:
    """Read every NULL in a raw table as its type default."""
    return fill_defaults(raw.select(*RAW_SCHEMAS[table].fieldNames()))


def project_feed(raw: DataFrame, table: str) -> DataFrame:
    """The columns a feed contributes to core; only the browser feed keeps its
    load hour."""
    cols = feed_columns(table)
    if table == BROWSER:
        cols = cols + [LOAD_HOUR]
    return raw.select(*cols)


def _distinct_side(raw: DataFrame, table: str, first_seen: bool) -> DataFrame:
    cols = feed_columns(table)
    rows = normalize(raw, table)
    if not first_seen:
        return rows.select(*cols).distinct()
    # Earliest load hour among identical copies: the hour from which the row
    # was visible to enrichment.
    return rows.groupBy(*cols).agg(F.min(LOAD_HOUR).alias(FIRST_SEEN))


def dedupe_geo(geo: DataFrame) -> DataFrame:
    """Distinct session geo rows across all load hours (seven columns)."""
    return _distinct_side(geo, GEO, first_seen=False)


def dedupe_device(device: DataFrame) -> DataFrame:
    """Distinct session device and user rows across all load hours (eight columns)."""
    return _distinct_side(device, DEVICE, first_seen=False)


def _with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Give the side columns of an unmatched row their defaults."""
    schema = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    return df.select(
        *[
            F.coalesce(F.col(c), default_value(c, schema[c])).alias(c)
            if c in schema and c in side_columns(table)
            else F.col(c)
            for c in df.columns
        ]
    )


def join_location(browser: DataFrame, location: DataFrame, as_of_load: bool = False) -> DataFrame:
    """Browser rows left-joined with every location row of their event.

    With ``as_of_load`` a location row only matches when it was loaded no later
    than the browser row.
    """
    loc = normalize(location, LOCATION).select(
        F.col("event_id").alias("_loc_event_id"),
        *side_columns(LOCATION),
        F.col(LOAD_HOUR).alias(SIDE_HOUR),
    )
    on = F.col("event_id") == F.col("_loc_event_id")
    if as_of_load:
        on = on & (F.col(SIDE_HOUR) <= F.col(LOAD_HOUR))
    joined = browser.join(loc, on, "left").drop("_loc_event_id", SIDE_HOUR)
    return _with_defaults(joined, LOCATION)


def _salted(events: DataFrame, hot: DataFrame | None) -> DataFrame:
    return add_salt(events, "click_id", hot, ["event_id", LOAD_HOUR])


def _join_session_side(
    salted_events: DataFrame, side: DataFrame, table: str, hot: DataFrame | None, as_of_load: bool, salt: str = SALT
) -> DataFrame:
    condition = (F.col(FIRST_SEEN) <= F.col(LOAD_HOUR)) if as_of_load else None
    joined = join_salted(salted_events, side, "click_id", hot, how="left", condition=condition, salt=salt)
    if as_of_load:
        joined = joined.drop(FIRST_SEEN)
    return _with_defaults(joined, table)


def session_hot_keys(browser: DataFrame, max_rows: int) -> DataFrame | None:
    """Sessions with more browser rows than one task should take, None if there
    are none.  They are looked for once, since each join reads them."""
    ensure_checkpoint_dir(browser.sparkSession)
    hot = hot_keys(browser.select("click_id"), "click_id", max_rows).checkpoint()
    return None if hot.isEmpty() else hot


def _core(
    browser_raw: DataFrame,
    location_raw: DataFrame,
    geo_raw: DataFrame,
    device_raw: DataFrame,
    max_rows: int,
    as_of_load: bool,
    sessions: DataFrame | None = None,
) -> DataFrame:
    browser = project_feed(normalize(browser_raw, BROWSER), BROWSER)
    hot = session_hot_keys(browser, max_rows)
    if sessions is not None:
        browser = salted_join(browser, sessions, "click_id", hot, ["event_id", LOAD_HOUR], how="left_semi")
    events = join_location(browser, location_raw, as_of_load)
    geo = _distinct_side(geo_raw, GEO, first_seen=as_of_load)
    device = _distinct_side(device_raw, DEVICE, first_seen=as_of_load)
    events = _join_session_side(_salted(events, hot), geo, GEO, hot, as_of_load)
    events = _join_session_side(events, device, DEVICE, hot, as_of_load)
    return events.select(*CORE_COLUMNS)


def core_events(
    browser: DataFrame,
    location: DataFrame,
    geo: DataFrame,
    device: DataFrame,
    max_rows: int,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """The 29-column core table, matching side rows of any load hour.

    With ``sessions`` (distinct ``click_id``), only the rows of these sessions;
    the others are dropped before the joins.
    """
    return _core(browser, location, geo, device, max_rows, as_of_load=False, sessions=sessions)


def core_events_in_slices(
    browser: DataFrame,
    location: DataFrame,
    geo: DataFrame,
    device: DataFrame,
    max_rows: int,
    session_rows: DataFrame,
) -> DataFrame:
    """:func:`core_events` with ``_slice`` and ``_hot``: sessions too large for one
    task, by ``session_rows``, are cut into slices of time.  The joins and later
    windows over ``(click_id, _slice)`` share one shuffle."""
    hot = hot_from_counts(session_rows, max_rows)
    events = join_location(project_feed(normalize(browser, BROWSER), BROWSER), location)
    events = add_time_slice(events, "click_id", hot, "event_timestamp")
    events = _join_session_side(events, dedupe_geo(geo), GEO, hot, as_of_load=False, salt=SLICE)
    events = _join_session_side(events, dedupe_device(device), DEVICE, hot, as_of_load=False, salt=SLICE)
    return events.select(*CORE_COLUMNS, SLICE, HOT)


def core_events_incremental(
    browser: DataFrame,
    location: DataFrame,
    geo: DataFrame,
    device: DataFrame,
    max_rows: int,
) -> DataFrame:
    """Core rows as enrichment at load time builds them.

    A location row matches only if it was loaded by the browser row's load
    hour; a distinct geo or device row only if its earliest copy was.  Building
    the hours one at a time in load order, appending each hour's rows once,
    gives exactly these rows, because a written row is never revised.
    """
    return _core(browser, location, geo, device, max_rows, as_of_load=True)


def sessions_with_page(browser: DataFrame, location: DataFrame, path: str) -> DataFrame:
    """Distinct ``click_id`` of the sessions that viewed ``path``, in any case."""
    pages = normalize(location, LOCATION).filter(F.lower("page_url_path") == path).select("event_id").distinct()
    views = normalize(browser, BROWSER).select("event_id", "click_id")
    return views.join(pages, "event_id", "left_semi").select("click_id").distinct()


def converting_core(
    browser: DataFrame,
    location: DataFrame,
    geo: DataFrame,
    device: DataFrame,
    max_rows: int,
    build: Callable[..., DataFrame] = core_events,
    sessions: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Core rows to look for purchases in, and the estimated sizes of the sessions
    among them that are too large for one task.

    Only sessions that reached a confirmation page have purchases.  Nearly all
    others are left out before anything is shuffled, and so are nearly all that
    are not in ``sessions``, if given.  The large ones without a confirmation, such
    as crawlers, go for certain; the detection itself drops the ordinary ones that
    are left, where their rows are together.
    """
    ensure_checkpoint_dir(browser.sparkSession)
    browser = normalize(browser, BROWSER)
    if sessions is not None:
        browser = narrowed(browser, key_bits(sessions, "click_id").checkpoint(), "click_id")
    pages = normalize(location, LOCATION).filter(F.lower("page_url_path") == CONFIRMATION_PATH)
    confirmations = narrowed(browser, key_bits(pages, "event_id"), "event_id")
    browser = narrowed(browser, key_bits(confirmations, "click_id").checkpoint(), "click_id")
    location = narrowed(normalize(location, LOCATION), key_bits(browser, "event_id").checkpoint(), "event_id")
    # At most one row per max_rows rows.
    large = estimated_session_rows(browser, geo, device).filter(F.col("_rows") > max_rows).checkpoint()
    if not large.isEmpty():
        views = browser.join(F.broadcast(large.select("click_id")), "click_id", "left_semi")
        found = sessions_with_page(views, location, CONFIRMATION_PATH).checkpoint()
        idle = large.select("click_id").join(found, "click_id", "left_anti")
        browser = browser.join(F.broadcast(idle), "click_id", "left_anti")
        large = large.join(found, "click_id", "left_semi")
    return build(browser, location, geo, device, max_rows), large


def join_geo(browser: DataFrame, geo: DataFrame, max_rows: int) -> DataFrame:
    """Browser views with their session's distinct geo rows; unmatched views kept."""
    b = project_feed(normalize(browser, BROWSER), BROWSER)
    hot = session_hot_keys(b, max_rows)
    joined = _join_session_side(_salted(b, hot), dedupe_geo(geo), GEO, hot, as_of_load=False)
    return joined.select("event_id", "click_id", *side_columns(GEO), LOAD_HOUR)


def join_device(browser: DataFrame, device: DataFrame, max_rows: int) -> DataFrame:
    """Browser views with their session's distinct device rows; unmatched views kept."""
    b = project_feed(normalize(browser, BROWSER), BROWSER)
    hot = session_hot_keys(b, max_rows)
    joined = _join_session_side(_salted(b, hot), dedupe_device(device), DEVICE, hot, as_of_load=False)
    return joined.select("event_id", "click_id", *side_columns(DEVICE), LOAD_HOUR)


def join_location_view(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Browser views with their page and campaign tags; unmatched views kept."""
    b = project_feed(normalize(browser, BROWSER), BROWSER)
    joined = join_location(b, location)
    return joined.select(
        "event_id", "event_timestamp", "click_id", *side_columns(LOCATION), LOAD_HOUR
    )


def estimated_session_rows(browser: DataFrame, geo: DataFrame, device: DataFrame) -> DataFrame:
    """Per session: its core row count estimated from per-session aggregates
    (browser rows times distinct geo rows times distinct device rows, ignoring
    repeated location rows) and its first and last view time in microseconds.

    Only aggregated tables are joined, so this costs a scan of three feeds
    rather than the core joins.  Columns: click_id, _rows, _min_us, _max_us.
    """
    from clickmart.functions.times import epoch_micros

    b = (
        normalize(browser, BROWSER)
        .groupBy("click_id")
        .agg(
            F.count(F.lit(1)).alias("_views"),
            F.min(epoch_micros("event_timestamp")).alias("_min_us"),
            F.max(epoch_micros("event_timestamp")).alias("_max_us"),
        )
    )
    g = dedupe_geo(geo).groupBy("click_id").agg(F.count(F.lit(1)).alias("_geo"))
    d = dedupe_device(device).groupBy("click_id").agg(F.count(F.lit(1)).alias("_device"))
    rows = (
        F.col("_views")
        * F.greatest(F.coalesce("_geo", F.lit(1)), F.lit(1))
        * F.greatest(F.coalesce("_device", F.lit(1)), F.lit(1))
    )
    return (
        b.join(g, "click_id", "left")
        .join(d, "click_id", "left")
        .select("click_id", rows.cast("long").alias("_rows"), "_min_us", "_max_us")
    )
