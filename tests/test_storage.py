"""Committed-batch tables: appends, hour replacement and whole replacement."""

from __future__ import annotations

import datetime as dt

from clickmart.config import new_work_dir
from clickmart.plans.storage import VersionedTable
from clickmart.schemas import RAW_SCHEMAS

H1 = dt.datetime(2026, 3, 31, 1)
H2 = dt.datetime(2026, 3, 31, 2)


def _rows(spark, items):
    schema = RAW_SCHEMAS["raw_geo_events"]
    data = [(c, "DE", "UTC", "Berlin", "10.0.0.1", 1.0, 2.0, h) for c, h in items]
    return spark.createDataFrame(data, schema)


def _table(spark):
    return VersionedTable(spark, new_work_dir(spark, "storage-test"), RAW_SCHEMAS["raw_geo_events"], hourly=True)


def test_replace_hours_also_clears_hours_without_new_rows(spark):
    table = _table(spark)
    table.append(_rows(spark, [("a", H1), ("b", H2)]))
    table.append(_rows(spark, [("c", H2)]))
    hours = spark.createDataFrame([(H1,), (H2,)], "file_key_date TIMESTAMP_NTZ")
    table.replace_hours(_rows(spark, [("d", H1)]), hours)
    assert sorted(r["click_id"] for r in table.read().collect()) == ["d"]
    table.append(_rows(spark, [("e", H2)]))
    assert sorted(r["click_id"] for r in table.read().collect()) == ["d", "e"]


def test_replace_all_may_read_the_table_it_replaces(spark):
    table = _table(spark)
    table.append(_rows(spark, [("a", H1)]))
    table.replace_all(table.read().unionByName(_rows(spark, [("b", H1)])))
    table.replace_all(table.read().unionByName(_rows(spark, [("c", H2)])))
    assert sorted(r["click_id"] for r in table.read().collect()) == ["a", "b", "c"]


def test_append_with_a_batch_id_is_idempotent(spark):
    table = _table(spark)
    first = table.append(_rows(spark, [("a", H1)]), batch_id="epoch-000000000001")
    again = table.append(_rows(spark, [("a", H1)]), batch_id="epoch-000000000001")
    assert first == again
    assert table.read().count() == 1


def test_uncommitted_batches_are_invisible(spark):
    table = _table(spark)
    table.append(_rows(spark, [("a", H1)]))
    table._write_batch(_rows(spark, [("b", H1)]), "99999999999999999999-deadbeef")
    assert [r["click_id"] for r in table.read().collect()] == ["a"]


def test_marts_publish_as_table_or_view(spark):
    from clickmart.plans.maintain import refresh_mart

    rows = _rows(spark, [("a", H1), ("b", H2)])
    table = _table(spark)
    assert refresh_mart(rows, table).count() == 2
    view = refresh_mart(rows, "geo_view_for_test", mode="view")
    assert view.count() == 2 and spark.table("geo_view_for_test").count() == 2
