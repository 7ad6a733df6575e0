"""Whitened components against a local computation."""

from __future__ import annotations

import numpy as np
import pytest

from clickmart.llm.whitening import whiten

SCHEMA = "vec_id BIGINT, embedding ARRAY<{}>, index STRING, _size STRING"


def table(spark, rows, kind="DOUBLE"):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA.format(kind)).repartition(4)


def components(found):
    return {r.vec_id: r._whitened for r in found.table.collect()}


@pytest.mark.parametrize("kind, offset", [("DOUBLE", 0), ("BIGINT", 10**9)])
def test_components_equal_a_local_computation(spark, kind, offset, monkeypatch):
    monkeypatch.setattr("clickmart.llm.whitening.BLOCK_ROWS", 64)
    values = np.random.default_rng(4).normal(size=(1500, 6)) @ np.diag([900, 500, 300, 200, 100, 50])
    values = np.vstack([values[:1000], np.repeat(values[:1], 500, 0)]).round() + offset
    number = int if kind == "BIGINT" else float
    found = whiten(table(spark, [(i, [number(x) for x in v]) for i, v in enumerate(values)], kind), components=4)
    centred = values - values.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(values))
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = components(found)
    got = np.array([got[i] for i in range(len(values))])
    assert np.abs(got * np.sign(got[1]) - expected * np.sign(expected[1])).max() < 1e-9
    assert found.rows == 1500 and found.sums == values.sum(0).tolist() and found.identity_error < 1e-9
    assert found.explained == pytest.approx((variances[::-1] / variances.sum())[:4].tolist())


def test_unusable_vectors_take_no_part(spark):
    good = [(i, [float(i), float(i * i), 1.0]) for i in range(9)]
    odd = [(20, None), (21, []), (22, [1.0, None, 2.0]), (23, [float("nan"), 1.0, 1.0]), (24, [float("inf")] * 3), (25, [1.0, 2.0])]
    found = whiten(table(spark, [*good, *odd, (None, [3.0, 9.0, 1.0]), good[2], good[2]]))
    rows = found.table.collect()
    assert sorted(str(r.vec_id) for r in rows) == sorted(["None", "2", "2", *map(str, range(9))])
    # The last dimension never changes, so there is no third component.
    assert all(r._whitened[2] is None and None not in r._whitened[:2] for r in rows)
    assert found.identity_error < 1e-9


def test_nothing_to_fit(spark):
    for rows in ([], [(1, None), (2, [])]):
        found = whiten(table(spark, rows))
        assert (found.rows, found.explained, found.table.count()) == (0, [], 0)
    assert components(whiten(table(spark, [(1, [1.0, 2.0])]))) == {1: [None, None]}
