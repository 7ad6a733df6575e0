"""Cart reminders follow late rows, whatever the batches (all shoppers made up)."""

from __future__ import annotations

import datetime as dt

from clickmart.config import ensure_checkpoint_dir
from clickmart.operators.reminders import left_in_cart
from clickmart.operators.sessions import session_spans
from clickmart.schemas import BROWSER, DEVICE, LOCATION
from tests.builders import feeds, session_views

SECOND, HOUR = dt.timedelta(seconds=1), dt.timedelta(hours=1)


def test_large_sessions_are_found_from_the_views_alone(shared):
    """Sizes from the browser feed slice a session just as counting its tagged views does."""
    ensure_checkpoint_dir(shared)
    browser, location = session_views("tablet", ["/product_1", "/cart", "/home", "/product_2", "/cart"])
    tables = feeds(shared, browser, location, [], [])
    sizes = session_spans(tables[BROWSER])
    assert [(r["click_id"], r["_rows"], r["_max_us"] - r["_min_us"]) for r in sizes.collect()] == [("tablet", 5, 4_000_000)]
    views = tables[BROWSER].select("click_id", "event_timestamp", "event_id").join(
        tables[LOCATION].select("event_id", "page_url_path"), "event_id"
    )
    shoppers = shared.createDataFrame([("tablet", "shopper@example.org")], "click_id STRING, user_custom_id STRING")
    left = left_in_cart(views, shoppers, 2, sizes)
    assert {r["product"] for r in left.collect()} == {"/product_1", "/product_2"}
