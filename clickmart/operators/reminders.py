"""Products that a known shopper left in the cart.

A shopper is an e-mail: a cart filled on the phone counts as bought when the same
e-mail checks out on a computer within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.pages import page_type
from clickmart.operators.sessions import in_sessions, lead_in_session, next_time_in_session, split_sessions

WITHIN = "INTERVAL '24' HOUR"
REMINDER_KEY = ["user_custom_id", "product", "added_at"]


def cart_additions(views: DataFrame, max_rows: int, session_rows: DataFrame | None = None) -> DataFrame:
    """``click_id``, ``product`` and ``added_at`` of each product view whose session
    goes straight on to the cart, and the ``confirmation`` views with their time."""
    kind = page_type("page_url_path")
    # The time stands in the looked-up value, so one look-ahead finds both.
    views = views.select("*", F.when(kind == "cart", F.col("event_timestamp").cast("string")).otherwise("").alias("_cart"))
    order = [F.col("event_timestamp"), F.col("event_id"), F.col("page_url_path")]
    ahead = in_sessions(
        split_sessions(views, "click_id", "event_timestamp", max_rows, session_rows),
        lambda rows, sliced: lead_in_session(rows, "click_id", order, "_cart", 1, "", "_next", sliced, more=False),
    )
    added = (kind == "product") & (F.col("_next") != "")
    return ahead.filter(added | (kind == "confirmation")).select(
        "click_id",
        F.when(added, F.lower("page_url_path")).alias("product"),
        F.when(added, F.col("_next").cast("timestamp_ntz")).otherwise(F.col("event_timestamp")).alias("added_at"),
    )


def left_in_cart(
    views: DataFrame, shoppers: DataFrame, max_rows: int, session_rows: DataFrame | None = None
) -> DataFrame:
    """Products that no session of the same e-mail checked out within a day after
    they were added.

    ``views`` are distinct ``(click_id, event_timestamp, event_id, page_url_path)``,
    ``shoppers`` distinct ``(click_id, user_custom_id)``.  ``session_rows`` may give
    the sizes of sessions, as for :func:`split_sessions`, where counting ``views``
    would work them out twice.
    """
    added = cart_additions(views, max_rows, session_rows)
    # Few rows, read once to find large shoppers and once to look ahead.
    steps = added.join(shoppers, "click_id").select(*REMINDER_KEY).distinct().checkpoint()
    confirmed = F.col("product").isNull()
    followed = in_sessions(
        split_sessions(steps, "user_custom_id", "added_at", max_rows),
        lambda rows, sliced: next_time_in_session(rows, "user_custom_id", "added_at", confirmed, "_bought", sliced),
    )
    bought = F.coalesce(F.col("_bought") <= F.expr(f"added_at + {WITHIN}"), F.lit(False))
    return followed.filter(~confirmed & ~bought).select(*REMINDER_KEY)
