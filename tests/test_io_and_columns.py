"""Table formats, empty tables, column helpers and the anomaly method switch.

Small rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareindex.functions.columns import departure_from_window, provenance_key, route_from_label, route_label
from fareindex.operators.anomaly import scan_anomalies
from fareindex.operators.clean import observations_since, usable, flag_observations
from fareindex.schema import RAW_SCHEMA
from fareindex.sources.tables import read_source, read_table, read_table_or_empty, write_table

T0 = dt.datetime(2025, 3, 1, 22, 0, 0, tzinfo=dt.timezone.utc)


def test_departure_and_provenance(spark):
    df = spark.createDataFrame([(T0, 7, "KVR", "TPZ", dt.date(2025, 3, 8))],
                               "observed_at_utc timestamp, w int, origin string, destination string, departure_date date")
    r = df.select(departure_from_window("w").alias("d"), provenance_key().alias("k"),
                  provenance_key(F.lit("Feed")).alias("kf")).collect()[0]
    assert r["d"] == dt.date(2025, 3, 8)
    assert r["k"] == "KVRTPZ_2025-03-08_2025-03-01T22:00:00+00:00" and r["kf"].startswith("Feed_KVRTPZ_")


def test_route_label_round_trip(spark):
    df = spark.createDataFrame([("KVR", "TPZ")], "origin string, destination string")
    o, d = route_from_label(route_label())
    assert df.select(o, d).collect()[0] == ("KVR", "TPZ")


def test_missing_table_reads_empty(spark, tmp_path):
    df = read_table_or_empty(spark, str(tmp_path), "fare_observations")
    assert df.count() == 0 and df.schema == RAW_SCHEMA


def test_csv_append_round_trip(spark, tables_small, tmp_path):
    rows = read_table(spark, tables_small, "fare_observations").limit(50)
    out = str(tmp_path / "csv")
    write_table(rows, out, "csv")
    write_table(rows, out, "csv")
    back = read_source(spark, out, RAW_SCHEMA, "csv")
    assert back.count() == 100
    assert back.select("id").distinct().count() == 50


def test_since_is_inclusive_and_pushed_down(spark, tables_small, capsys):
    raw = read_table(spark, tables_small, "fare_observations")
    since = raw.select(F.min("observed_at_utc")).first()[0]
    picked = observations_since(raw, since)
    assert picked.count() == raw.count()
    capsys.readouterr()
    picked.explain()
    assert "GreaterThanOrEqual(observed_at_utc" in capsys.readouterr().out


@pytest.mark.parametrize("method", ["rolling_z", "static_z", "iforest"])
def test_scan_switch(spark, tables_small, method):
    u = usable(flag_observations(read_table(spark, tables_small, "fare_observations")))
    found = scan_anomalies(u, method)
    assert 0 < found.count() <= u.count()
    assert found.join(u, "id", "left_anti").isEmpty()


def test_scan_switch_rejects_unknown(spark, tables_small):
    u = usable(flag_observations(read_table(spark, tables_small, "fare_observations")))
    with pytest.raises(ValueError):
        scan_anomalies(u, "nope")


def test_conform_adds_missing_columns(spark):
    from fareindex.schema import INDEX_SCHEMA
    from fareindex.sources.tables import conform

    df = spark.createDataFrame([("KVR", "TPZ", 101.5)], "origin string, destination string, index_value double")
    out = conform(df, INDEX_SCHEMA)
    assert out.schema == INDEX_SCHEMA
    row = out.collect()[0]
    assert row["index_value"] == 101.5 and row["base_period"] is None and row["n_observations"] is None


def test_history_files_without_base_period_conform_to_null(spark, tmp_path):
    from fareindex.plans.serving import index_history_conform

    tables = tmp_path / "tables"
    old = spark.createDataFrame(
        [(1, T0, "KVR", "TPZ", 101.0, 5)],
        "id long, computed_at_utc timestamp, origin string, destination string, index_value double, "
        "n_observations long")
    old.coalesce(1).write.parquet(str(tables / "route_index_history.parquet"))
    rows = index_history_conform(spark, str(tables)).collect()
    assert [(r["id"], r["base_period"], r["legacy_label"], r["index_value"]) for r in rows] == [(1, None, None, 101.0)]


def test_missing_tables_give_empty_results(spark, tmp_path):
    from fareindex.plans import indices, reports, serving

    empty = str(tmp_path / "no_tables")
    assert reports.airline_stats(spark, empty).count() == 0
    assert indices.route_cpi_latest(spark, empty).count() == 0
    assert serving.index_latest(spark, empty).count() == 0
    national = serving.national_cpi_mean(spark, empty).collect()[0]
    assert national["national_cpi"] == 100.0 and national["n_routes"] == 0
    assert [r["n_routes"] for r in serving.status_counts(spark, empty).collect()] == [0, 0, 0, 0]


def test_queries_use_utc_whatever_the_session_zone(spark, tables_small):
    from fareindex.plans import reports
    from tests.compare import diff, duck, duck_rows, spark_rows

    reports.fare_volatility(spark, tables_small).count()  # stores the flags
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark_rows(reports.fare_volatility(spark, tables_small))
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert diff(got, duck_rows(duck(tables_small), reports.FARE_VOLATILITY_SQL)) is None
