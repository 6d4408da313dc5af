"""Quantiles of longer periods from daily summaries, against the fares themselves, and the renewal of summaries."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareindex.operators.summaries import QUANTILES, daily_summaries, period_quantiles, renew_summaries
from fareindex.plans.common import usable_rows
from fareindex.plans.reports import period_fare_quantiles


def check(quantiles, rows):
    """Every value is a fare whose rank is within one percent of the exact one."""
    fares = defaultdict(list)
    for r in rows:
        y, m = r.day.year, r.day.month
        for period, start in (("month", (y, m)), ("quarter", (y, (m - 1) // 3 * 3 + 1)), ("year", (y, 1))):
            fares[r.origin, r.destination, period, start].append(float(r.price))
    found = {(r.origin, r.destination, r.period, (r.period_start.year, r.period_start.month)): r for r in quantiles}
    assert found.keys() == fares.keys() and len(found) == len(quantiles)
    for key, prices in fares.items():
        prices.sort()
        row = found[key]
        assert row.n_obs == len(prices) and row.p25 <= row.p50 <= row.p75
        for name, q in QUANTILES.items():
            low, high = bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name])
            rank, error = math.ceil(q * len(prices)), max(1, len(prices) / 100)
            assert low <= high and low - error <= rank <= high + error


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_periods_equal_the_fares_within_one_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = usable_rows(spark, tables).select("origin", "destination", F.to_date("observed_at_utc").alias("day"), "price")
    check(period_fare_quantiles(spark, tables).collect(), rows.collect())


def made_up_fares(spark, n):
    """Fares of one busy route over 400 days, and of a quiet one."""
    prices = np.random.default_rng(1).lognormal(8, 1, n)
    day = F.timestamp_seconds(F.lit(1735689600) + F.col("i") % 400 * 86400)
    rows = spark.createDataFrame([(i, float(p)) for i, p in enumerate(prices)], "i long, p double")
    return rows.select(
        F.col("i").alias("id"), F.lit("AAA").alias("origin"), F.when(F.col("i") % 50 == 0, "CCC").otherwise("BBB").alias("destination"),
        day.alias("observed_at_utc"), F.col("p").cast("decimal(10,2)").alias("price"),
    )


def test_a_busy_route_stays_within_one_percent(spark):
    rows = made_up_fares(spark, 60_000).cache()
    dated = rows.select("origin", "destination", F.to_date("observed_at_utc").alias("day"), "price")
    check(period_quantiles(daily_summaries(rows)).collect(), dated.collect())


def test_only_changed_days_are_summarised_again(spark, tmp_path):
    path = str(tmp_path / "summaries")
    rows = made_up_fares(spark, 4000).cache()
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    renew_summaries(spark, rows, path)
    before = files()
    renew_summaries(spark, rows, path)
    assert files() == before

    # One fare changes in May, and all of March 2025 is withdrawn.
    moved = F.when(F.col("id") == 130, F.lit(5).cast("decimal(10,2)")).otherwise(F.col("price"))
    later = rows.withColumn("price", moved).where("date_format(observed_at_utc, 'yyyyMM') <> '202503'")
    found = renew_summaries(spark, later, path)
    assert {f.split("month=")[1][:6] for f in files() ^ before} == {"202505", "202503"}
    dated = later.select("origin", "destination", F.to_date("observed_at_utc").alias("day"), "price")
    check(period_quantiles(found).collect(), dated.collect())
    after = files()
    renew_summaries(spark, later, path)
    assert files() == after
