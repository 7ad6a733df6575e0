"""Totals from the stored cube against exact counts over the purchases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickmart.config import new_work_dir
from clickmart.jobs import dashboard
from clickmart.operators import cube
from clickmart.plans.storage import VersionedTable
from clickmart.schemas import PURCHASE_SCHEMA
from tests.conftest import data_dir

START = dt.datetime(2026, 2, 26)


def exact(rows):
    orders = {(r["click_id"], r["confirmation_time"]) for r in rows}
    return len(rows), len(orders), len({r["user_custom_id"] for r in rows} - {""})


def assert_close(found, rows):
    items, orders, buyers = exact(rows)
    assert found["items"] == items
    assert found["orders_estimate"] == pytest.approx(orders, rel=0.05)
    assert found["buyers_estimate"] == pytest.approx(buyers, rel=0.05)


@pytest.fixture(scope="module")
def bought():
    """Made-up purchases: orders with several items, buyers on many days."""
    pick, rows = random.Random(6), []
    for order in range(30_000):
        time = START + dt.timedelta(minutes=pick.randrange(60 * 24 * 40))
        common = dict(click_id=f"s{order // 2}", confirmation_time=time, event_timestamp=time - dt.timedelta(hours=1))
        common["user_custom_id"] = pick.choice(["", f"u{pick.randrange(9000)}@example.org"])
        common["device_type"] = pick.choice(["Mobile", "Computer", ""])
        for item in range(pick.choice([1, 1, 3])):
            choice = dict(browser_name=pick.choice(["Chrome", "Safari", ""]), utm_source=pick.choice(["a", "A", "b"]))
            rows.append(common | choice | dict(page_url=f"/product_{item}"))
    return rows


@pytest.fixture(scope="module")
def cells(spark, bought):
    rows = [tuple(r.get(c) for c in PURCHASE_SCHEMA.fieldNames()) for r in bought]
    return cube.cells(spark.createDataFrame(rows, PURCHASE_SCHEMA)).checkpoint()


def day(row):
    return row["confirmation_time"].date()


@pytest.mark.parametrize(
    "chosen",
    [
        {},
        dict(first_day="2026-03-03", last_day="2026-03-17"),
        dict(browsers=["Chrome", ""], devices=["Mobile"], sources=["a", "b"]),
        dict(first_day="2026-03-30", sources=["A"]),
        dict(last_day="2026-02-27", devices=["Mobile", "Computer"]),
    ],
)
def test_any_filter_is_answered_from_the_cells(cells, bought, chosen):
    wanted = lambda r: (
        chosen.get("first_day", "") <= str(day(r)) <= chosen.get("last_day", "9")
        and r["browser_name"] in chosen.get("browsers", [r["browser_name"]])
        and r["device_type"] in chosen.get("devices", [r["device_type"]])
        and r["utm_source"] in chosen.get("sources", [r["utm_source"]])
    )
    rows = [r for r in bought if wanted(r)]
    (total,) = cube.filtered_totals(cells, **chosen).collect()
    assert_close(total, rows)
    for part in cube.filtered_totals(cells, **chosen, by=["utm_source"]).collect():
        assert_close(part, [r for r in rows if r["utm_source"] == part["utm_source"]])


def test_nothing_chosen(cells):
    (total,) = cube.filtered_totals(cells, sources=["unknown"]).collect()
    assert tuple(total) == (0, 0.0, 0.0)


def test_periods_and_slices(cells, bought):
    first = {
        "day": day,
        "week": lambda r: day(r) - dt.timedelta(days=day(r).weekday()),
        "month": lambda r: day(r).replace(day=1),
        "all": lambda r: None,
    }
    groups = {}
    for r in bought:
        for grain, start in first.items():
            for chosen in range(8):
                values = [r[c] if chosen >> i & 1 else None for i, c in enumerate(cube.FILTERS)]
                groups.setdefault((grain, start(r), *values), []).append(r)
    found = {tuple(r)[:5]: r for r in cube.period_totals(cells).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        assert_close(found[key], rows)


def test_days_are_replaced_alone(spark, cells):
    table = VersionedTable(spark, new_work_dir(spark, "cube"), cube.CELL_SCHEMA, replace_by=("day",))
    table.replace_all(cells)
    one = cells.filter("day = DATE'2026-03-05'")
    table.replace_hours(one.filter("utm_source = 'a'"), one)
    left = cells.filter("day <> DATE'2026-03-05' OR utm_source = 'a'")
    found, expected = (tuple(cube.filtered_totals(t).first()) for t in (table.read(), left))
    # Sketches united in another order may differ a little.
    assert found[0] == expected[0] and found == pytest.approx(expected, rel=0.01)


def test_delivered_tables(spark):
    folder = data_dir("sf0.001")
    exact_items = dashboard.kpi_summary(spark, folder).first()
    totals = dashboard.dashboard_cube(spark, folder)
    assert totals.columns[:5] == ["grain", "period_start", *cube.FILTERS]
    (total,) = totals.filter("grain = 'all' AND browser_name IS NULL AND device_type IS NULL AND utm_source IS NULL").collect()
    assert total["items"] == exact_items["items"] and total["buyers_estimate"] == pytest.approx(exact_items["buyers"], rel=0.05)
