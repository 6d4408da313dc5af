"""Stored tables stay right when rows are delivered again, corrected, rejected or absent."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareindex.operators.iforest import iforest_flags
from fareindex.plans.common import flagged, usable_rows
from fareindex.run import available_queries
from fareindex.schema import RAW_SCHEMA, TABLE_SCHEMAS
from fareindex.sources import tables
from fareindex.sources.tables import conform, empty_frame, write_partition

MARCH, MAY = dt.datetime(2025, 3, 5), dt.datetime(2025, 5, 5)


def raw(spark, rows):
    """Made-up observations from (id, time, price)."""
    full = [(i, t, "tier1_google_flights", "offer-search", "KVR", "TPZ", p) for i, t, p in rows]
    names = "id long, observed_at_utc timestamp, source_tier string, source_detail string, origin string, destination string, price double"
    return conform(spark.createDataFrame(full, names), RAW_SCHEMA)


def test_partitioned_write_makes_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).withColumn("part", F.col("id") % 5)
    write_partition(rows, str(tmp_path / "t"), "part")
    files = [f for _, _, names in os.walk(tmp_path / "t") for f in names if f.endswith(".parquet")]
    assert len(files) <= 10


def test_forest_flags_do_not_depend_on_row_order(spark, tables_small):
    rows = usable_rows(spark, tables_small)
    first = iforest_flags(rows).select("id", "is_anomaly").collect()
    assert sorted(first) == sorted(iforest_flags(rows.orderBy(F.desc("id")).repartition(5)).select("id", "is_anomaly").collect())


@pytest.fixture(scope="module")
def empty_tables(spark, tables_small, tmp_path_factory):
    """The small tables with no fare observations."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        source = os.path.join(tables_small, f"{name}.parquet")
        if name != "fare_observations" and os.path.exists(source):
            os.symlink(source, folder / f"{name}.parquet")
    empty_frame(spark, RAW_SCHEMA).write.parquet(str(folder / "fare_observations.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_queries()))
def test_every_query_runs_without_observations(spark, empty_tables, name):
    available_queries()[name](spark, empty_tables).count()


def test_new_files_bring_only_their_departure_months_up_to_date(spark, tmp_path):
    # Made-up observations: (id, departure month or none, price).
    def add(rows):
        full = [(i, MARCH, "t", "KVR", "TPZ", month and dt.date(2025, month, 9), "A", p) for i, month, p in rows]
        names = ("id long, observed_at_utc timestamp, source_tier string, origin string, destination string, "
                 "departure_date date, airline string, price double")
        conform(spark.createDataFrame(full, names), RAW_SCHEMA).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "fare_observations.parquet"))

    def flags():
        found = flagged(spark, str(tmp_path))
        return {r.id: r.is_duplicate for r in found.collect()}, set(found.inputFiles())

    add([(1, 4, 5.0), (2, 5, 5.0), (3, None, 5.0)])
    first, before = flags()
    assert first == {1: False, 2: False, 3: False} and len(before) == 3
    add([(4, 5, 6.0), (5, 6, 6.0)])
    second, after = flags()
    assert second == {1: False, 2: False, 3: False, 4: True, 5: False}
    assert len(after) == 4 and len(before & after) == 2
    assert flags() == (second, after)

    # A replaced table starts over.
    empty_frame(spark, RAW_SCHEMA).write.mode("overwrite").parquet(str(tmp_path / "fare_observations.parquet"))
    assert flags()[0] == {}
    add([(7, 4, 5.0)])
    assert flags()[0] == {7: False}
