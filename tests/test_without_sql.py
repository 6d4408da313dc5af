"""Queries whose result cannot be stated as exact SQL: checked against brute force or a round trip."""

from __future__ import annotations

import datetime as dt
import json
import math

from fareindex.plans import reports, serving


def test_approx_quartiles_are_within_the_rank_tolerance(spark, tables_odd):
    got = {(r["origin"], r["destination"]): r for r in reports.fare_median_approx(spark, tables_odd).collect()}
    usable = reports.usable_rows(spark, tables_odd).select("origin", "destination", "price").collect()
    by_route: dict = {}
    for r in usable:
        by_route.setdefault((r["origin"], r["destination"]), []).append(float(r["price"]))
    assert got.keys() == by_route.keys()
    for key, prices in by_route.items():
        prices.sort()
        n = len(prices)
        row = got[key]
        assert row["n_obs"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == row[name]]
            assert ranks, f"{key} {name} is not a price of the route"
            assert min(abs(r - exact) for r in ranks) <= tol, f"{key} {name}"


def test_latest_index_json_round_trip(spark, tables_odd):
    rows = {(r["origin"], r["destination"]): r for r in serving.index_latest(spark, tables_odd).collect()}
    records = serving.index_latest_json(spark, tables_odd).collect()
    assert len(records) == len(rows)
    for rec in records:
        parsed = json.loads(rec["record"])
        row = rows[(rec["origin"], rec["destination"])]
        assert (parsed["origin"], parsed["destination"]) == (row["origin"], row["destination"])
        assert parsed["base_period"] == row["base_period"]
        assert parsed["index_value"] == row["index_value"]
        assert parsed["n_observations"] == row["n_observations"]
        stamp = dt.datetime.fromisoformat(parsed["computed_at_utc"])
        assert stamp == row["computed_at_utc"].replace(tzinfo=dt.timezone.utc)
