"""Scores of later confirmations use earlier views only."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickmart.operators import propensity

START = dt.datetime(2026, 3, 5)
PAGES = ["home", "product", "cart", "payment", "confirmation"]


def _views(spark, sessions=40, seed=3):
    rng = random.Random(seed)
    rows = {
        (f"s{s}", START + dt.timedelta(seconds=rng.randrange(12)), f"e{i}", rng.choice(PAGES))
        for s in range(sessions)
        for i in range(10)
    }
    return sorted(rows), spark.createDataFrame(sorted(rows), "click_id STRING, event_timestamp TIMESTAMP_NTZ, event_id STRING, page_type STRING")


@pytest.mark.parametrize("max_rows", [4, 1_000_000])
def test_situations_and_rates_equal_a_slow_count(spark, max_rows):
    rows, views = _views(spark)
    expected, rates = {}, {}
    for row in rows:
        session = [r for r in rows if r[0] == row[0]]
        earlier = [r for r in session if r[1] < row[1]]
        stages = " ".join(s for s in PAGES[1:] if any(r[3] == s for r in earlier))
        expected[row] = (len(earlier).bit_length(), stages)
        positive = any(r[3] == "confirmation" and r[1] > row[1] for r in session)
        situation = (row[3], *expected[row])
        for level in range(4):
            key = (level, *situation[:level], *[None] * (3 - level))
            n, k = rates.get(key, (0, 0))
            rates[key] = (n + 1, k + positive)
    situated = propensity.situations(views, max_rows)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in situated.collect()} == expected
    model = propensity.rates(situated)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in model.collect()} == rates
    scores = [r["score"] for r in propensity.scored(situated, model).collect()]
    assert len(scores) == len(rows) and all(0 < s < 1 for s in scores)


def test_scores_without_training_views(spark):
    rows, views = _views(spark, sessions=2)
    situated = propensity.situations(views, 1_000_000)
    nothing = propensity.rates(situated.limit(0))
    scored = propensity.scored(situated, nothing)
    assert {r["score"] for r in scored.collect()} == {0.5} and scored.count() == len(rows)
