"""Physical plan shapes that keep the jobs scalable: no Python in built-in queries, pushdown and pruning,
hash-based flag aggregates, top-k cut before the shuffle, bounded rolling windows, broadcast dimensions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fareindex.operators.clean import flag_observations, outlier_fences
from fareindex.plans import anomalies, forecasts, indices, reports, serving
from fareindex.plans.flag_store import flag_month
from fareindex.sources.tables import gather, read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


BUILT_IN = [
    (reports, "airline_stats"), (reports, "route_hierarchy"), (reports, "fare_mean_median"),
    (reports, "fare_histogram"), (indices, "route_cpi_latest"), (indices, "window_composite"),
    (indices, "anova_f_dow"), (serving, "route_metrics"), (serving, "status_counts"),
    (forecasts, "forecast_backtest"), (anomalies, "anomaly_scan"), (anomalies, "static_z_alerts"),
]


@pytest.mark.parametrize("mod,name", BUILT_IN, ids=[n for _, n in BUILT_IN])
def test_no_python_in_built_in_queries(spark, tables_small, capsys, mod, name):
    text = plan_text(getattr(mod, name)(spark, tables_small), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_duplicate_aggregate_is_hash_based(spark, tables_small, capsys):
    text = plan_text(flag_observations(read_table(spark, tables_small, "fare_observations")), capsys)
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_stored_flags_shuffle_whole_rows_once(spark, tables_small, tmp_path, capsys):
    raw = read_table(spark, tables_small, "fare_observations").withColumn("month", flag_month())
    outlier_fences(raw).write.parquet(str(tmp_path / "fences"))
    fences = F.broadcast(spark.read.parquet(str(tmp_path / "fences")))
    rows = gather(raw, "month", F.hash("origin", "destination"))
    text = plan_text(flag_observations(rows, fences, gathered_by=["month", "split"]), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1


def test_flag_filters_and_pruning_reach_the_scan(spark, tables_small, capsys):
    text = plan_text(reports.airline_stats(spark, tables_small), capsys)
    details = re.search(r"\n\(\d+\) Scan parquet.*?\n\n", text, re.S)
    assert details is not None
    scan = details.group(0)
    assert "PushedFilters" in scan and "is_duplicate" in scan and "is_outlier" in scan
    assert "raw_ref" not in scan and "source_detail" not in scan


def test_latest_fares_skip_older_rows_in_the_scan(spark, tables_small, capsys):
    for report in (reports.fares_latest, reports.recent_fares):
        pushed = re.findall(r"PushedFilters: (.*)", plan_text(report(spark, tables_small), capsys))
        assert any("GreaterThanOrEqual(observed_at_utc" in p and "is_outlier" in p for p in pushed)


def test_first_hits_per_route_are_cut_before_the_shuffle(spark, tables_small, capsys):
    assert "WindowGroupLimit" in plan_text(anomalies.static_z_alerts(spark, tables_small), capsys)


def test_rolling_windows_are_bounded(spark, tables_small, capsys):
    text = plan_text(anomalies.anomaly_scan(spark, tables_small), capsys)
    assert "_bucket" in text and "_block" in text


def test_city_dimension_is_broadcast(spark, tables_small, capsys):
    text = plan_text(serving.route_map(spark, tables_small), capsys)
    assert "BroadcastExchange" in text
