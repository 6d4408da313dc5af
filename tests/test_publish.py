"""The whole scheduled run, and the releases built from its observations."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from fareindex.operators import index as I
from fareindex.plans import publish, reports, serving
from fareindex.plans.common import index_history, served_dir
from fareindex.schema import RAW_SCHEMA
from fareindex.sources.tables import conform

COLUMNS = """id long, observed_at_utc timestamp, source_tier string, source_detail string, origin string,
    destination string, departure_date date, booking_window_days int, airline string, price double"""


@pytest.fixture(scope="module")
def own_tables(tables_small, tmp_path_factory) -> str:
    """A copy of the small tables, so that runs published here stay out of other tests."""
    return shutil.copytree(tables_small, str(tmp_path_factory.mktemp("publish")), dirs_exist_ok=True)


def observed(spark, rows):
    """Made-up usable observations from (id, time, tier, source, departure, window, airline, price)."""
    full = [(i, t, tier, src, "KVR", "TPZ", dep, w, a, p) for i, t, tier, src, dep, w, a, p in rows]
    return conform(spark.createDataFrame(full, COLUMNS), RAW_SCHEMA)


def offer(i, t, price, window=7):
    return i, t, "tier1_google_flights", "offer-search", dt.date(2025, 6, 1), window, "Old Air", price


def test_next_run_follows_the_published_one(spark, own_tables):
    first = {(r.origin, r.destination): r for r in publish.collect_and_publish(spark, own_tables).collect()}
    later = publish.PUBLISH_TIME + dt.timedelta(hours=12)
    second = publish.collect_and_publish(spark, own_tables, later).where("is_new").collect()
    assert second and all(r.previous_value == first[r.origin, r.destination].index_value for r in second)
    ids = index_history(spark, served_dir(spark, own_tables)).select("id")
    assert ids.count() == ids.distinct().count()


def test_reports_over_the_served_tables_show_what_was_published(spark, own_tables):
    published = {(r.origin, r.destination): r.index_value for r in publish.collect_and_publish(spark, own_tables).collect()}
    served = served_dir(spark, own_tables)
    carriers = reports.airline_stats(spark, served)
    added = carriers.join(reports.airline_stats(spark, own_tables), carriers.columns, "left_anti")
    assert added.count() > 0  # carriers whose collected fares count
    shown = {(r.origin, r.destination): r.index_value for r in serving.index_latest(spark, served).collect()}
    assert shown == published
    for report in (serving.route_map, reports.unknown_codes):
        report(spark, served).count()


def test_index_at_runs_counts_up_and_repeats_quiet_runs(spark):
    rows = observed(spark, [
        offer(1, dt.datetime(2025, 1, 1, 0, 30), 100.0),
        offer(2, dt.datetime(2025, 1, 1, 0, 30, 0, 1), 300.0),
        offer(3, dt.datetime(2025, 1, 2, 13, 0), 800.0),
    ])
    got = [(r.computed_at_utc, r.index_value, r.n_observations)
           for r in I.index_at_runs(rows).orderBy("computed_at_utc").collect()]
    half = dt.timedelta(hours=12)
    start = dt.datetime(2025, 1, 1, 0, 30)
    assert got == [(start, 100.0, 1), (start + half, 100.0, 2), (start + 2 * half, 100.0, 2),
                   (start + 3 * half, 100.0, 2), (start + 4 * half, 200.0, 3)]


def test_basket_carries_prices_and_ignores_new_windows(spark):
    rows = observed(spark, [
        offer(1, dt.datetime(2025, 1, 5), 100.0), offer(2, dt.datetime(2025, 1, 6), 100.0),
        offer(3, dt.datetime(2025, 1, 5), 200.0, window=30),
        offer(4, dt.datetime(2025, 3, 5), 150.0), offer(5, dt.datetime(2025, 3, 5), 999.0, window=45),
    ])
    got = I.monthly_basket_index(rows).where("origin = 'KVR'").orderBy("month").collect()
    assert [(r.month.month, r.index_value, r.contribution, r.n_observations, r.n_carried) for r in got] == [
        (1, 100.0, None, 3, 0), (2, 100.0, 0.0, 0, 2), (3, 125.0, 25.0, 1, 1)]
