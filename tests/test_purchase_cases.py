"""Hand-traced sessions for both purchase rules.

Each session is views one second apart with constant attributes.  ``A`` and
``B`` are product pages, ``c`` cart, ``p`` payment, ``f`` confirmation, ``h``
home and ``?`` a view whose page tags never arrived.  Expected purchases are
(product view index, confirmation view index) pairs.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clickmart.operators.core import core_events
from clickmart.operators.purchases import purchases, purchases_strict
from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION
from tests.builders import BASE_TIME, feeds, session_sides, session_views

PAGES = {
    "A": "/product_a",
    "B": "/product_b",
    "c": "/cart",
    "p": "/payment",
    "f": "/confirmation",
    "h": "/home",
    "?": None,
}

# name: (views, purchases by the mart's rule, purchases by the strict rule)
CASES = {
    "basic": ("A c p f", {(0, 3)}, {(0, 3)}),
    "two_items": ("A c B c p f", {(0, 5), (2, 5)}, {(0, 5), (2, 5)}),
    "two_checkouts": ("A c p f B c p f", {(0, 3), (4, 7)}, {(0, 3), (4, 7)}),
    "only_viewed": ("A B c p f", {(1, 4)}, {(1, 4)}),
    "no_confirmation": ("A c p h", set(), set()),
    "no_product": ("h c p f", set(), set()),
    "cart_left_after": ("A c p f B c", {(0, 3)}, {(0, 3)}),
    "abandoned_payment": ("A c p h B c p f", {(0, 7), (4, 7)}, {(0, 7), (4, 7)}),
    "retried_payment": ("A c p c p f", {(0, 5)}, {(0, 5)}),
    "first_lookahead_empty": ("A c f", set(), set()),
    "second_lookahead_empty": ("A c h p f", set(), set()),
    "trailing_view": ("A c h p f h", {(0, 4)}, set()),
    "confirmation_without_payment": ("A c f B c p f", {(0, 2), (3, 6)}, {(0, 6), (3, 6)}),
    "same_product_twice": ("A c A c p f", {(0, 5), (2, 5)}, {(0, 5), (2, 5)}),
    "same_product_two_checkouts": ("A c p f A c p f", {(0, 3), (4, 7)}, {(0, 3), (4, 7)}),
    "missing_page_breaks_transition": ("A ? c p f", set(), set()),
    "earlier_confirmation_ignored": ("f A c p f", {(1, 4)}, {(1, 4)}),
}

SPECIAL_PATHS = {
    "uppercase_product": (["/PRODUCT_a", "/cart", "/payment", "/confirmation"], {(0, 3)}, {(0, 3)}),
    "underscore_wildcard": (["/products", "/cart", "/payment", "/confirmation"], {(0, 3)}, {(0, 3)}),
    "next_path_not_lowered": (["/product_a", "/Cart", "/payment", "/confirmation"], set(), set()),
}


ALL = {name: ([PAGES[v] for v in views.split()], e, s) for name, (views, e, s) in CASES.items()}
ALL.update(SPECIAL_PATHS)
STEPS = {name: dt.timedelta(seconds=1) for name in ALL}
ALL["same_time"] = (["/product_a", "/cart", "/payment", "/confirmation"], set(), {(0, 3)})
STEPS["same_time"] = dt.timedelta(0)
ALL["micro"] = (["/product_a", "/cart", "/payment", "/confirmation"], {(0, 3)}, {(0, 3)})
STEPS["micro"] = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def results(spark):
    """Both rules over one set of tables holding every case as its own session."""
    browser, location, geo, device = [], [], [], []
    for name, (paths, _, _) in ALL.items():
        b, loc = session_views(name, paths, STEPS[name])
        g, d = session_sides(name)
        browser += b
        location += loc
        geo.append(g)
        device.append(d)
    f = feeds(spark, browser, location, geo, device)
    core = core_events(f[BROWSER], f[LOCATION], f[GEO], f[DEVICE], 1_000_000)
    out = {}
    for label, rule in (("mart", purchases), ("strict", purchases_strict)):
        found = {name: set() for name in ALL}
        rows = {name: [] for name in ALL}
        for r in rule(core, 1_000_000).collect():
            name, step = r["click_id"], STEPS[r["click_id"]]
            index = {BASE_TIME + i * step: i for i in range(len(ALL[name][0]))}
            found[name].add((index[r["event_timestamp"]], index[r["confirmation_time"]]))
            rows[name].append(r)
        out[label] = (found, rows)
    return out


@pytest.mark.parametrize("name", sorted(set(ALL) - {"same_time"}))
def test_traced_sessions(results, name):
    _, expected, expected_strict = ALL[name]
    assert results["mart"][0][name] == expected
    assert results["strict"][0][name] == expected_strict


def test_confirmation_must_be_strictly_later(results):
    # The mart's rule needs a later confirmation; the strict rule goes by
    # the order of views, so a checkout at the same instant still counts.
    assert results["mart"][0]["same_time"] == set()
    (row,) = results["strict"][1]["same_time"]
    assert row["page_url"].endswith("/product_a")
    assert row["confirmation_time"] == row["event_timestamp"]


def test_microseconds_count(results):
    row = results["mart"][1]["micro"][0]
    assert row["confirmation_time"] - row["event_timestamp"] == dt.timedelta(microseconds=3)


def test_output_columns_come_from_the_product_view(results):
    row = results["mart"][1]["basic"][0].asDict()
    assert row["page_url"] == "https://shop.example.com/product_a"
    assert row["device_type"] == "Computer" and row["device_is_mobile"] == 0
    assert row["user_custom_id"] == "basic@example.org"
