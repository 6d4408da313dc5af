"""Hand-made corner cases and laws of the operators, on rows the tests build.

The observations built here (carriers, routes, prices) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareindex.functions.columns import ist_day, parse_price_text, status3, status4
from fareindex.operators import anomaly as A
from fareindex.operators import clean as C
from fareindex.operators import index as I
from fareindex.operators import reports as R
from fareindex.operators import serving as S
from fareindex.schema import CITIES_SCHEMA, INDEX_HISTORY_SCHEMA, RAW_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 10, 0, 0, tzinfo=UTC)


def obs(spark, rows):
    """Raw observations from partial dicts; unspecified columns get plain defaults."""
    base = {
        "observed_at_utc": T0, "source_tier": "tier1_google_flights", "source_detail": "offer-search",
        "origin": "KVR", "destination": "TPZ", "departure_date": dt.date(2025, 3, 10), "booking_window_days": 9,
        "airline": "Coral Wings", "fare_type": "economy", "price": Decimal("100.00"), "currency": "INR",
        "is_price_band": False, "raw_ref": "r",
    }
    out = []
    for i, r in enumerate(rows, start=1):
        row = {**base, "id": i, **r}
        if isinstance(row["price"], (int, float)):
            row["price"] = Decimal(str(row["price"]))
        out.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


def flags(df):
    return {r["id"]: (r["is_duplicate"], r["is_outlier"]) for r in C.flag_observations(df).collect()}


def test_duplicates_null_key_parts_are_equal(spark):
    df = obs(spark, [{"departure_date": None}, {"departure_date": None, "observed_at_utc": T0 + dt.timedelta(minutes=5)}])
    assert flags(df) == {1: (False, False), 2: (True, False)}


def test_duplicates_split_at_the_hour(spark):
    df = obs(spark, [{"observed_at_utc": dt.datetime(2025, 3, 1, 10, 59, 59, tzinfo=UTC)},
                     {"observed_at_utc": dt.datetime(2025, 3, 1, 11, 0, 0, tzinfo=UTC)}])
    assert flags(df) == {1: (False, False), 2: (False, False)}


def test_first_duplicate_is_by_time_then_id(spark):
    df = obs(spark, [{"observed_at_utc": T0 + dt.timedelta(minutes=30)}, {}, {}])
    f = flags(df)
    assert [i for i, (d, _) in f.items() if not d] == [2]


def _spread(prices, **extra):
    return [{"price": p, "airline": f"a{i}", **extra} for i, p in enumerate(prices)]


def test_iqr_flags_only_the_far_price(spark):
    f = flags(obs(spark, _spread([1, 2, 3, 4, 100])))
    assert [i for i, (_, o) in f.items() if o] == [5]


def test_iqr_needs_four_prices(spark):
    f = flags(obs(spark, _spread([1, 2, 100])))
    assert not any(o for _, o in f.values())


def test_iqr_ignores_rows_without_departure_date(spark):
    f = flags(obs(spark, _spread([1, 2, 3, 4, 100], departure_date=None)))
    assert not any(o for _, o in f.values())


def test_iqr_with_a_null_price(spark):
    rows = _spread([1, 2, 3, 100]) + [{"price": None, "airline": "x"}]
    f = flags(obs(spark, rows))
    assert f[4] == (False, True) and f[5] == (False, False)
    fences = C.outlier_fences(obs(spark, rows)).collect()[0]
    assert fences["fence_lo"] == pytest.approx(-36.5) and fences["fence_hi"] == pytest.approx(65.5)


def test_flags_keep_every_row_and_one_first_per_key(spark, tables_odd):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_odd}/fare_observations.parquet")
    flagged = C.flag_observations(raw)
    assert flagged.count() == raw.count()
    keyed = flagged.withColumn("hb", F.date_trunc("hour", "observed_at_utc"))
    per_key = keyed.groupBy("source_tier", "origin", "destination", "departure_date", "airline", "hb").agg(
        F.count_if(~F.col("is_duplicate")).alias("firsts"))
    assert per_key.where(F.col("firsts") != 1).count() == 0


def test_summary_tiers_add_up(spark, tables_odd):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_odd}/fare_observations.parquet")
    rows = {r["source_tier"]: r for r in C.cleaning_summary(C.flag_observations(raw)).collect()}
    total = rows.pop("ALL")
    assert total["n_rows"] == raw.count()
    assert sum(r["n_rows"] for r in rows.values()) == total["n_rows"]
    assert sum(r["n_duplicates"] for r in rows.values()) == total["n_duplicates"]


def usable_of(spark, rows):
    return C.usable(C.flag_observations(obs(spark, rows)))


def test_route_index_base_day_and_current(spark):
    d1, d2 = dt.datetime(2025, 3, 1, 9, tzinfo=UTC), dt.datetime(2025, 3, 2, 9, tzinfo=UTC)
    u = usable_of(spark, [{"observed_at_utc": d1, "price": 100, "airline": "a"},
                          {"observed_at_utc": d1, "price": 200, "airline": "b"},
                          {"observed_at_utc": d2, "price": 300, "airline": "c"}])
    r = I.route_index(u, T0).collect()[0]
    assert r["index_value"] == pytest.approx(133.3333) and r["n_observations"] == 3
    assert r["base_period"] == dt.date(2025, 3, 1)
    cpi = I.route_cpi_latest(u).collect()[0]
    assert cpi["cpi"] == pytest.approx(200.0)


def test_route_index_zero_base_is_absent(spark):
    d1, d2 = dt.datetime(2025, 3, 1, 9, tzinfo=UTC), dt.datetime(2025, 3, 2, 9, tzinfo=UTC)
    u = usable_of(spark, [{"observed_at_utc": d1, "price": 0}, {"observed_at_utc": d2, "price": 300, "airline": "c"}])
    assert I.route_index(u, T0).count() == 0


def test_national_weighted(spark):
    d1, d2 = dt.datetime(2025, 3, 1, 9, tzinfo=UTC), dt.datetime(2025, 3, 2, 9, tzinfo=UTC)
    rows = [{"observed_at_utc": d1, "price": 100, "airline": "a"}, {"observed_at_utc": d1, "price": 200, "airline": "b"},
            {"observed_at_utc": d2, "price": 300, "airline": "c"},
            {"origin": "NLM", "observed_at_utc": d1, "price": 50, "airline": "a"}]
    n = I.national_cpi_weighted(usable_of(spark, rows)).collect()[0]
    assert n["national_cpi"] == pytest.approx((200 * 3 + 100 * 1) / 4) and n["n_routes"] == 2


def test_national_mean_is_100_without_history(spark):
    empty = spark.createDataFrame([], INDEX_HISTORY_SCHEMA)
    r = S.national_cpi_mean(S.latest_index(empty)).collect()[0]
    assert r["national_cpi"] == 100.0 and r["n_routes"] == 0


def test_ist_day_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 20, 0, tzinfo=UTC),)], "ts timestamp")
    assert df.select(ist_day("ts")).collect()[0][0] == dt.date(2024, 1, 2)


def z_alerts(spark, prices, threshold=2.5, block_rows=A.DEFAULT_BLOCK_ROWS):
    rows = [{"observed_at_utc": T0 + dt.timedelta(hours=i), "price": p} for i, p in enumerate(prices)]
    u = obs(spark, rows)
    return A.rolling_z_alerts(u, threshold, block_rows=block_rows).collect()


@pytest.mark.parametrize("n_before,expected", [(7, 0), (8, 1), (12, 1)])
def test_rolling_z_needs_nine_rows(spark, n_before, expected):
    alerts = z_alerts(spark, [5] * n_before + [50])
    assert len(alerts) == expected
    if expected:
        want = {8: 2.6667, 12: 2.8460}[n_before]
        assert alerts[0]["z"] == pytest.approx(want, abs=1e-4)


def test_rolling_z_flat_series_never_alerts(spark):
    assert z_alerts(spark, [5] * 12) == []


def test_rolling_blocks_equal_one_window(spark, tables_odd):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_odd}/fare_observations.parquet")
    u = C.usable(C.flag_observations(raw))
    whole = {r["id"]: r["z"] for r in A.rolling_z_alerts(u).collect()}
    split = {r["id"]: r["z"] for r in A.rolling_z_alerts(u, block_rows=11).collect()}
    assert whole.keys() == split.keys() and len(whole) > 0
    assert all(whole[k] == pytest.approx(split[k]) for k in whole)


def test_probe_is_caught_on_a_long_route(spark):
    rows = [{"observed_at_utc": T0 + dt.timedelta(hours=i), "price": 100 + (i % 3)} for i in range(12)]
    out = A.probe_anomaly(usable_of(spark, rows), dt.datetime(2026, 1, 1, tzinfo=UTC)).collect()
    assert [r["is_probe"] for r in out] == [True]


def test_probe_is_not_caught_on_a_short_route(spark):
    rows = [{"observed_at_utc": T0 + dt.timedelta(hours=i), "price": 100 + (i % 3)} for i in range(6)]
    assert A.probe_anomaly(usable_of(spark, rows), dt.datetime(2026, 1, 1, tzinfo=UTC)).collect() == []


def test_status_cut_points(spark):
    df = spark.createDataFrame([(v,) for v in (110.0, 105.0, 95.0, 110.01, 105.01, 94.99)], "v double")
    got = [r[0] for r in df.select(status4("v")).collect()]
    assert got == ["Warning", "Stable", "Stable", "Critical", "Warning", "Deflation"]
    got3 = [r[0] for r in df.select(status3("v")).collect()]
    assert got3 == ["Inflation", "Stable", "Stable", "Inflation", "Inflation", "Deflation"]


def test_price_text(spark):
    texts = ["₹4,521", "Rs. 4,521.50", "", "sold out", None, "4521.0", "₹4,521 – ₹5,425"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_price_text("t")).collect()]
    assert got == [4521.0, None, None, None, None, 4521.0, 45215425.0]


def test_lenient_usable_counts_null_flags(spark):
    df = spark.createDataFrame([(None, False, Decimal("1.00")), (False, False, Decimal("2.00"))],
                               "is_duplicate boolean, is_outlier boolean, price decimal(10,2)")
    assert df.where(C.is_usable()).count() == 1
    assert df.where(C.is_usable_lenient()).count() == 2


def test_airline_stats_round_half_to_even(spark):
    rows = [{"airline": "a", "price": 0}, {"airline": "a", "price": 1, "observed_at_utc": T0 + dt.timedelta(hours=1)},
            {"airline": "b", "price": 1}, {"airline": "b", "price": 2, "observed_at_utc": T0 + dt.timedelta(hours=1)},
            {"airline": "c", "price": 2}, {"airline": "c", "price": 3, "observed_at_utc": T0 + dt.timedelta(hours=1)}]
    got = {r["airline"]: r["mean_price"] for r in R.airline_stats_rounded(usable_of(spark, rows)).collect()}
    assert got == {"a": 0.0, "b": 2.0, "c": 2.0}


def test_route_map_drops_unknown_endpoints(spark):
    hist = spark.createDataFrame(
        [(1, T0, "KVR", "TPZ", "2025-01-01", 101.0, 5), (2, T0, "KVR", "ZZZ", "2025-01-01", 99.0, 5)],
        INDEX_HISTORY_SCHEMA)
    cities = spark.createDataFrame([("KVR", "K", 1.0, 2.0), ("TPZ", "T", None, None)], CITIES_SCHEMA)
    u = usable_of(spark, [{"price": 10}])
    rows = S.route_map(S.latest_index(hist), cities, u).collect()
    assert [(r["origin"], r["destination"], r["dest_lat"], r["mean_fare"]) for r in rows] == [("KVR", "TPZ", None, 10.0)]


def test_shares_and_hierarchy_add_up(spark, tables_odd):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_odd}/fare_observations.parquet")
    u = C.usable(C.flag_observations(raw))
    assert sum(r["share"] for r in R.airline_share(u).collect()) == pytest.approx(1.0)
    h = R.route_hierarchy(u).collect()
    routes = {r["label"]: r for r in h if r["parent"] == ""}
    for label, parent in routes.items():
        kids = [r for r in h if r["parent"] == label]
        assert sum(k["n_obs"] for k in kids) == parent["n_obs"]
        assert sum(k["share"] for k in kids) == pytest.approx(1.0)


def test_histogram_covers_every_row(spark, tables_odd):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_odd}/fare_observations.parquet")
    u = C.usable(C.flag_observations(raw))
    h = R.fare_histogram(u).collect()
    assert len(h) == 40 and sum(r["n"] for r in h) == u.count()


def test_daily_index_starts_at_100(spark, tables_odd):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_odd}/fare_observations.parquet")
    d = I.daily_route_index(C.usable(C.flag_observations(raw)))
    firsts = d.groupBy("origin", "destination").agg(F.min_by("index_value", "ist_day").alias("v"))
    assert {r["v"] for r in firsts.collect()} == {100.0}


def test_status_counts_cover_every_route(spark, tables_odd):
    from fareindex.plans import serving

    counts = {r["status"]: r["n_routes"] for r in serving.status_counts(spark, tables_odd).collect()}
    assert set(counts) == {"Critical", "Warning", "Stable", "Deflation"}
    assert sum(counts.values()) == serving.index_latest(spark, tables_odd).count()


def test_time_id_order_round_trips_any_id(spark):
    from fareindex.operators.clean import id_of_order, time_id_order

    ids = [-(2**63), -5, 0, 7, 2**63 - 1]
    times = [dt.datetime(1969, 12, 31, 23, 59, tzinfo=UTC), T0]
    df = spark.createDataFrame([(t, i) for t in times for i in ids], "observed_at_utc timestamp, id long")
    rows = df.select("observed_at_utc", "id", time_id_order().alias("o")).orderBy("o").collect()
    assert [(r["observed_at_utc"], r["id"]) for r in rows] == sorted((r["observed_at_utc"], r["id"]) for r in rows)
    back = df.select("id", id_of_order(time_id_order()).alias("back")).collect()
    assert all(r["id"] == r["back"] for r in back)


def test_route_index_calendar_is_a_parameter(spark):
    late = dt.datetime(2025, 3, 1, 20, 0, tzinfo=UTC)
    next_day = dt.datetime(2025, 3, 2, 9, 0, tzinfo=UTC)
    u = usable_of(spark, [{"observed_at_utc": late, "price": 100, "airline": "a"},
                          {"observed_at_utc": next_day, "price": 300, "airline": "b"}])
    utc = I.route_index(u, T0, "utc").collect()[0]
    ist = I.route_index(u, T0, "ist").collect()[0]
    assert utc["base_period"] == dt.date(2025, 3, 1) and utc["index_value"] == pytest.approx(200.0)
    assert ist["base_period"] == dt.date(2025, 3, 2) and ist["index_value"] == pytest.approx(100.0)
    with pytest.raises(ValueError):
        I.route_index(u, T0, "mars")
