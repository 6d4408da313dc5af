"""Isolation-forest flags: held-out accuracy on injected extremes, contamination rate, skipped short routes.

Prices are drawn at random for the test, with made-up extremes injected.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from fareindex.operators.iforest import average_path_length, iforest_flags
from fareindex.schema import RAW_SCHEMA


def _rows(n, route, rng, extremes=()):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    prices = list(np.round(rng.normal(5000, 300, n))) + list(extremes)
    return [(i + route[2], t0 + dt.timedelta(hours=i), "tier1_google_flights", "s", route[0], route[1],
             dt.date(2025, 2, 1), 30, "a", "economy", Decimal(str(p)), "INR", False, "r")
            for i, p in enumerate(prices)]


def test_injected_extremes_are_flagged_and_rate_is_near_contamination(spark):
    rng = np.random.default_rng(7)
    rows = _rows(400, ("KVR", "TPZ", 0), rng, extremes=(20000, 25000, 400)) + _rows(9, ("NLM", "BXA", 10_000), rng)
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    out = {r["id"]: r for r in iforest_flags(df).collect()}
    assert all(out[i]["is_anomaly"] for i in (400, 401, 402))
    rate = np.mean([r["is_anomaly"] for r in out.values()])
    assert 0.03 <= rate <= 0.07
    assert not any(10_000 <= i < 20_000 for i in out)


def test_average_path_length_small_cases():
    assert list(average_path_length(np.array([1, 2]))) == [0.0, 1.0]
    assert average_path_length(np.array([256]))[0] > 9
