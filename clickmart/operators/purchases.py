"""Purchase detection from the order of page views in a session.

Within every session that reached ``/confirmation`` the views are read in time
order (ties broken by ``event_id`` and then the remaining columns), and:

1. each view gets the session's next path (``next_step``), before any filter;
2. only checkout transitions are kept: product to ``/cart``, cart to
   ``/payment``, payment to ``/confirmation``, and every confirmation view;
3. among kept rows, ``n1`` is the next kept row's ``next_type``;
4. cart-to-payment rows followed by another payment or cart step are dropped;
5. among the remaining rows, ``n2`` is the ``next_type`` two rows on;
6. a product row with non-empty ``n1`` and ``n2`` is bought;
7. it is matched to the session's earliest strictly later confirmation, and
   identical rows collapse to their earliest confirmation.

Each look-ahead runs over the rows that survived the previous filter.  The
match in step 7 is a running minimum rather than a join of every product with
every confirmation of its session.  Sessions too large for one task are cut
into time slices (see :mod:`clickmart.operators.sessions`).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.narrowing import key_bits, narrowed
from clickmart.functions.pages import CONFIRMATION_PATH, is_funnel_transition, page_type
from clickmart.operators.sessions import (
    in_sessions,
    lead_in_session,
    min_after_in_session,
    next_time_in_session,
    ordered_window,
    split_sessions,
)
from clickmart.schemas import (
    CORE_COLUMNS,
    PRODUCT_GRAIN,
    PURCHASE_ATTRIBUTES,
    PURCHASE_COLUMNS,
)

KEY = "click_id"
TRANSITION_COLUMNS = ["event_id", "click_id", "event_timestamp", "page_url_path", "next_step"]


def session_order(columns: list[str] = CORE_COLUMNS) -> list[Column]:
    """Total order of a session's rows: time, then event id, then every other
    core column, so that fan-out copies have a fixed order too."""
    rest = [c for c in columns if c not in (KEY, "event_timestamp", "event_id")]
    return [F.col("event_timestamp"), F.col("event_id")] + [F.col(c) for c in rest]


@dataclass
class PurchaseSteps:
    """The intermediate tables of purchase detection, all lazy."""

    converting: DataFrame
    next_page: DataFrame
    classified: DataFrame
    funnel: DataFrame
    next_funnel: DataFrame
    kept: DataFrame
    second: DataFrame
    flagged: DataFrame
    confirmations: DataFrame
    matched: DataFrame
    purchases: DataFrame


def detect_purchases(
    core: DataFrame, max_rows: int, session_rows: DataFrame | None = None
) -> PurchaseSteps:
    """Run purchase detection on core rows (the 29 core columns).

    ``session_rows`` (click_id, _rows, _min_us, _max_us) may give per-session
    row counts computed more cheaply than from ``core`` itself, for example
    by :func:`clickmart.operators.core.estimated_session_rows` when core is
    built on the fly; it only decides which sessions are sliced.
    """
    parts = split_sessions(core.select(*CORE_COLUMNS), KEY, "event_timestamp", max_rows, session_rows)
    found = [_detect(rows, sliced) for rows, sliced in parts]
    together = lambda step: in_sessions([(getattr(f, step), False) for f in found], lambda rows, _: rows)
    return PurchaseSteps(**{step.name: together(step.name) for step in fields(PurchaseSteps)})


def _detect(rows: DataFrame, sliced: bool) -> PurchaseSteps:
    order = session_order()
    is_confirmed = F.col("page_url_path") == CONFIRMATION_PATH
    if sliced:
        # A subset of the large sessions, of which there are few.
        converting = rows.join(F.broadcast(rows.filter(is_confirmed).select(KEY).distinct()), KEY, "left_semi")
    else:
        # In the order of the look-aheads, so that rows are shuffled and sorted once for all.
        session = ordered_window(KEY, order, sliced).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        converting = rows.withColumn("_converts", F.max(is_confirmed).over(session)).filter("_converts").drop("_converts")

    next_page = lead_in_session(converting, KEY, order, "page_url_path", 1, "", "next_step", sliced)
    classified = next_page.withColumn("cur_type", page_type("page_url_path")).withColumn(
        "next_type", page_type("next_step")
    )
    funnel = classified.filter(is_funnel_transition("page_url_path", "next_step"))
    next_funnel = lead_in_session(
        funnel, KEY, order, "next_type", 1, "", "next_type_in_filt", sliced
    )
    abandoned = (
        (F.col("cur_type") == "cart")
        & (F.col("next_type") == "payment")
        & F.col("next_type_in_filt").isin("payment", "cart")
    )
    kept = next_funnel.filter(~abandoned)
    second = lead_in_session(kept, KEY, order, "next_type", 2, "", "next_type_in_filt_2", sliced)
    into_cart = (F.col("cur_type") == "product") & (F.col("next_type") == "cart")
    fl_buy = (
        F.when(
            into_cart
            & (F.col("next_type_in_filt") == "payment")
            & (F.col("next_type_in_filt_2") == "confirmation"),
            F.lit(1),
        )
        .when(
            into_cart & (F.col("next_type_in_filt") != "") & (F.col("next_type_in_filt_2") != ""),
            F.lit(2),
        )
        .otherwise(F.lit(0))
    )
    is_confirmation = F.col("cur_type") == "confirmation"
    flagged = second.withColumn("fl_buy", fl_buy).filter((F.col("fl_buy") > 0) | is_confirmation)
    confirmations = flagged.filter(is_confirmation).select(
        KEY, F.col("event_timestamp").alias("confirmation_time")
    )
    matched = next_time_in_session(
        flagged, KEY, "event_timestamp", is_confirmation, "confirmation_time", sliced
    ).filter((F.col("cur_type") == "product") & F.col("confirmation_time").isNotNull())
    purchases = (
        matched.groupBy(*PURCHASE_ATTRIBUTES)
        .agg(F.min("confirmation_time").alias("confirmation_time"))
        .select(*PURCHASE_COLUMNS)
    )
    return PurchaseSteps(
        converting=converting.select(*CORE_COLUMNS),
        next_page=next_page,
        classified=classified,
        funnel=funnel,
        next_funnel=next_funnel,
        kept=kept,
        second=second,
        flagged=flagged,
        confirmations=confirmations,
        matched=matched,
        purchases=purchases,
    )


def purchases(core: DataFrame, max_rows: int, session_rows: DataFrame | None = None) -> DataFrame:
    """The purchase mart: one row per bought product view and attribute set,
    with the time of the confirmation that completed it."""
    return detect_purchases(core, max_rows, session_rows).purchases


def with_confirmation(core: DataFrame) -> DataFrame:
    """The rows of stored ``core`` whose session reached ``/confirmation``, and a
    few others, found without a shuffle."""
    return narrowed(core, key_bits(core.filter(F.col("page_url_path") == CONFIRMATION_PATH), KEY), KEY)


def purchases_by_product(purchase_rows: DataFrame) -> DataFrame:
    """Earlier grain without the view time: one row per product page and
    attribute set in a session, at its first confirmation."""
    return (
        purchase_rows.groupBy(*PRODUCT_GRAIN)
        .agg(F.min("confirmation_time").alias("confirmation_time"))
        .select("click_id", "confirmation_time", *PRODUCT_GRAIN[1:])
    )


def purchases_strict(
    core: DataFrame, max_rows: int, session_rows: DataFrame | None = None
) -> DataFrame:
    """Purchases by the documented rule.

    A checkout is three consecutive views of ``/cart``, ``/payment`` and
    ``/confirmation`` (case-insensitive), timed at its confirmation.  A product
    view followed directly by ``/cart`` is bought at the first checkout whose
    cart view comes after it, whatever lies between; several items can share a
    checkout and a session can have several.  All sessions count.
    """
    parts = split_sessions(core.select(*CORE_COLUMNS), KEY, "event_timestamp", max_rows, session_rows)
    return in_sessions(parts, _strict)


def _strict(rows: DataFrame, sliced: bool) -> DataFrame:
    order = session_order()
    rows = rows.withColumn("_path", F.lower("page_url_path"))
    rows = lead_in_session(rows, KEY, order, "page_url_path", 1, "", "_next", sliced)
    rows = lead_in_session(rows, KEY, order, "_path", 1, "", "_next_lower", sliced)
    rows = lead_in_session(rows, KEY, order, "_path", 2, "", "_next2_lower", sliced)
    rows = lead_in_session(rows, KEY, order, "event_timestamp", 2, None, "_third_time", sliced)
    checkout = (
        (F.col("_path") == "/cart")
        & (F.col("_next_lower") == "/payment")
        & (F.col("_next2_lower") == "/confirmation")
    )
    rows = rows.withColumn("_checkout_time", F.when(checkout, F.col("_third_time")))
    rows = min_after_in_session(rows, KEY, order, "_checkout_time", "confirmation_time", sliced)
    bought = (
        (page_type("page_url_path") == "product")
        & (F.col("_next") == "/cart")
        & F.col("confirmation_time").isNotNull()
    )
    return (
        rows.filter(bought)
        .groupBy(*PURCHASE_ATTRIBUTES)
        .agg(F.min("confirmation_time").alias("confirmation_time"))
        .select(*PURCHASE_COLUMNS)
    )
