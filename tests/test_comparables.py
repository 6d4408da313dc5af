"""Estimates of missing fares: better than carrying forward, and blind to the day's own fare."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fareindex.operators.comparables import estimate_fares

FARES = "origin string, destination string, booking_window_days int, observed_at_utc timestamp, price double"


def made_up_fares():
    """60 series over 150 days that follow two common movements in their own way, half of the days hidden."""
    rng = np.random.default_rng(4)
    moves = np.cumsum(rng.normal(0, 0.06, (2, 150)), axis=1)
    moves -= moves.mean(axis=1, keepdims=True)
    rows = []
    for i in range(60):
        weights, level = rng.uniform(0.3, 1.5, 2), rng.uniform(7, 9)
        for day in range(150):
            price = math.exp(level + weights @ moves[:, day] + rng.normal(0, 0.03))
            if rng.random() < 0.5:
                rows.append((f"A{i // 4:02}", "BBB", i % 4 * 7 + 7, day, price))
    return rows


def estimates(spark, rows):
    frame = spark.createDataFrame(rows, FARES.replace("observed_at_utc timestamp", "day int"))
    frame = frame.withColumn("observed_at_utc", F.timestamp_seconds(F.lit(1735689600) + F.col("day") * 86400))
    return {tuple(r)[:4]: (r.observed_price, r.estimate) for r in estimate_fares(frame).collect()}


def errors(found):
    """Mean log error of the estimates and of the last known fare, on observed days after the first."""
    series = defaultdict(list)
    for (*key, day), (observed, estimate) in found.items():
        if observed is not None:
            series[tuple(key)].append((day, observed, estimate))
    pairs = []
    for days in series.values():
        days.sort()
        pairs += [(abs(math.log(b[2] / b[1])), abs(math.log(a[1] / b[1]))) for a, b in zip(days, days[1:], strict=False)]
    return np.mean(pairs, axis=0)


def test_hidden_fares_are_recovered_better_than_by_carrying_forward(spark):
    estimated, carried = errors(estimates(spark, made_up_fares()))
    assert estimated < 0.8 * carried


def test_a_fare_does_not_tell_its_own_estimate(spark):
    rows = made_up_fares()
    at = 1000
    changed = [*rows[:at], (*rows[at][:4], rows[at][4] * 1000), *rows[at + 1:]]
    before, after = estimates(spark, rows), estimates(spark, changed)
    (key,) = [k for k in before if before[k][0] != after[k][0]]
    assert math.isclose(before[key][1], after[key][1], rel_tol=1e-3)


def test_single_days_and_no_fares(spark):
    one = estimates(spark, [("AAA", "BBB", 7, 0, 100.0), ("AAA", "CCC", 7, 3, 0.0)])
    assert len(one) == 1 and all(e > 0 for _, e in one.values())
    assert estimate_fares(spark.createDataFrame([], FARES)).count() == 0
