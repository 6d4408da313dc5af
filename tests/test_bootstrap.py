"""Confidence intervals of the indices: coverage of a planted value, exact figures, and resamples drawn row by row."""

from __future__ import annotations

import numpy as np

from fareindex.operators.bootstrap import index_confidence
from fareindex.plans.common import usable_rows
from fareindex.plans.indices import index_confidence as stored_index_confidence
from fareindex.plans.indices import national_cpi_weighted, route_cpi_latest

FARES = "origin string, destination string, observed_at_utc string, price double"


def frame(spark, rows):
    return spark.createDataFrame(rows, FARES).selectExpr("origin", "destination", "cast(observed_at_utc as timestamp) as observed_at_utc", "price")


def test_intervals_cover_a_planted_index_at_the_stated_rate(spark):
    """300 made-up routes whose fares rise by exactly a tenth, each seen through 40 noisy fares a day."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(300):
        for day, level in (("2025-01-01", 5000), ("2025-02-01", 5500)):
            rows += [(f"R{i}", "X", f"{day} 08:00:00", float(p)) for p in rng.normal(level, 600, 40)]
    found = {r.origin: r for r in index_confidence(frame(spark, rows)).collect()}
    covered = np.mean([found[f"R{i}"].low <= 110 <= found[f"R{i}"].high for i in range(300)])
    assert 0.9 < covered < 0.99
    national = found["ALL"]
    assert national.low <= 110 <= national.high
    assert national.high - national.low < 0.15 * np.mean([found[f"R{i}"].high - found[f"R{i}"].low for i in range(300)])


def test_interval_equals_one_resampled_row_by_row(spark):
    rng = np.random.default_rng(9)
    first, last = rng.choice([100.0, 150.0, 300.0], 12), rng.choice([200.0, 250.0], 7)
    rows = [("A", "B", "2025-01-01 08:00:00", float(p)) for p in first] + [("A", "B", "2025-03-01 08:00:00", float(p)) for p in last]
    rows += [("A", "B", "2025-02-01 08:00:00", 1.0)] * 5 + [("C", "D", "2025-02-01 08:00:00", 7.0)] * 3
    found = {r.origin: r for r in index_confidence(frame(spark, rows)).collect()}
    a, b = rng.poisson(1, (50_000, 12)), rng.poisson(1, (50_000, 7))
    with np.errstate(invalid="ignore", divide="ignore"):
        index = 100 * (b @ last / b.sum(1)) / (a @ first / a.sum(1))
    index = index[~np.isnan(index)]
    assert np.mean(index < found["A"].low) <= 0.04 and np.mean(index <= found["A"].low) >= 0.01
    assert np.mean(index < found["A"].high) <= 0.99 and np.mean(index <= found["A"].high) >= 0.96
    assert (found["C"].cpi, found["C"].low, found["C"].high) == (100.0, 100.0, 100.0)


def test_figures_are_those_of_the_index_queries_and_reruns_agree(spark, tables_odd):
    rows = stored_index_confidence(spark, tables_odd).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, index_confidence(usable_rows(spark, tables_odd).repartition(7)).collect()))
    found = {(r.origin, r.destination): r for r in rows}
    national = found.pop(("ALL", "ALL"))
    expected = national_cpi_weighted(spark, tables_odd).first()
    assert abs(national.cpi - expected.national_cpi) < 1e-6 and national.n_obs == expected.n_obs
    routes = {(r.origin, r.destination): (r.cpi, r.n_obs) for r in route_cpi_latest(spark, tables_odd).collect()}
    assert {k: (round(r.cpi, 2), r.n_obs) for k, r in found.items()}.keys() == routes.keys()
    assert all(abs(r.cpi - routes[k][0]) < 0.006 and r.n_obs == routes[k][1] for k, r in found.items())


def test_no_fares_give_no_rows(spark):
    assert index_confidence(frame(spark, [])).count() == 0
