"""The stored price model: interval scores against large forests, and the laws of scoring new fares."""

from __future__ import annotations

import numpy as np
import pytest

from fareindex.operators.fare_model import learn_prices, price_intervals, score_fares
from fareindex.operators.iforest import average_path_length, grow_forest, mean_path_length, score_histogram
from fareindex.plans.anomalies import score_new_fares

FARES = "id long, origin string, destination string, price double"


@pytest.fixture(scope="module")
def training():
    """Made-up fares: a busy route, one with a single price, and one with too few rows."""
    rng = np.random.default_rng(5)
    prices = np.concatenate([rng.normal(4000, 300, 900).round(), rng.normal(9000, 100, 60).round()])
    return [("AAA", "BBB", float(p)) for p in prices] + [("AAA", "CCC", 500.0)] * 12 + [("CCC", "AAA", 7.0)] * 9


def scored(spark, training, prices):
    model = learn_prices(spark.createDataFrame([(i, *r) for i, r in enumerate(training)], FARES))
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(prices)], FARES)
    return {(r.origin, r.destination, r.price): (r.score, r.is_anomaly) for r in score_fares(asked, model).collect()}


def test_scores_between_training_prices_match_a_large_forest(spark, training):
    prices = np.array([p for o, d, p in training if d == "BBB"])
    asked = np.linspace(prices.min(), prices.max(), 300)
    low, high = prices.min(), prices.max()
    rng = np.random.default_rng(11)
    scaled = (prices - low) / (high - low)
    samples = np.sort(np.stack([rng.choice(scaled, 256, replace=False) for _ in range(3000)]), axis=1)
    depth = mean_path_length((asked - low) / (high - low), grow_forest(samples, 8, rng), 3000)
    expected = 2.0 ** (-depth / average_path_length(np.array([256]))[0])
    found = scored(spark, training, [("AAA", "BBB", float(p)) for p in asked])
    got = np.array([found[("AAA", "BBB", float(p))][0] for p in asked])
    assert np.abs(got - expected).max() < 0.04


def test_unknown_routes_and_prices_beyond_the_known_ones(spark, training):
    prices = [p for o, d, p in training if d == "BBB"]
    asked = [("AAA", "BBB", p) for p in (min(prices), 0.0, -5.0, max(prices), 1e9)]
    asked += [("AAA", "CCC", 500.0), ("AAA", "CCC", 9.0), ("CCC", "AAA", 7.0), ("X", "Y", 1.0)]
    found = scored(spark, training, asked)
    assert found[asked[0]] == found[asked[1]] == found[asked[2]]
    assert found[asked[3]] == found[asked[4]] and found[asked[4]][1]
    assert found[asked[5]] == found[asked[6]] and not found[asked[5]][1]
    assert found[asked[7]] == found[asked[8]] == (None, None)


def test_about_five_percent_of_the_training_rows_are_unusual(spark, training):
    busy = [r for r in training if r[1] == "BBB"]
    found = scored(spark, training, busy)
    assert 0.03 < np.mean([found[r][1] for r in busy]) <= 0.05


def test_every_price_meets_one_interval():
    prices = np.unique(np.random.default_rng(2).gamma(2.0, 900.0, 500).round(2))
    scores, _ = score_histogram(prices, np.ones(len(prices), np.int64), 10, 256, 0.05, np.random.default_rng(1))
    table = price_intervals(prices, scores)
    assert len(table) <= 3 * len(prices)
    for price in [*prices, *np.random.default_rng(3).uniform(prices[0], prices[-1], 500)]:
        bucket = np.floor((price - prices[0]) / table["width"][0])
        assert ((table["bucket"] == bucket) & (table["start"] <= price) & (price < table["end"])).sum() == 1


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_new_fares_are_scored_from_the_stored_model(spark, request, folder):
    tables = request.getfixturevalue(folder)
    first = score_new_fares(spark, tables).collect()
    assert len({r.id for r in first}) == len(first) > 0
    assert any(r.is_anomaly for r in first) and any(r.score is None for r in first)
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, score_new_fares(spark, tables).collect()), key=str)
