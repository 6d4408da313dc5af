"""Streaming queries: each runs its stream over the observation file until caught up, then reads its sink.

The stream reads the ``fare_observations`` table of the tables folder (one
Parquet file, or a folder of them) as arriving files. Checkpoints and sinks live with the other stored tables, so
running a query again resumes from its checkpoint: files already processed
are not read twice and the result is unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareindex.plans.common import DEFAULT_BATCH_TIME, store_path
from fareindex.plans.indices import COMPUTE_ROUTE_INDEX_SQL as _ROUTE_INDEX_SQL
from fareindex.session import use_utc
from fareindex.sources.tables import table_location
from fareindex.streaming import jobs as J
from fareindex.streaming.closed_days import read_closed_days, start_closed_days

def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return J.table_stream(spark, table_location(tables_dir, "fare_observations"))


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    return store_path(spark, tables_dir, f"streams/{name}/sink"), store_path(
        spark, tables_dir, f"streams/{name}/checkpoint")


def stream_ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming append of arriving observation files to the raw table, exactly once."""
    sink, ck = _paths(spark, tables_dir, "ingest")
    J.start_ingest(_stream(spark, tables_dir), sink, ck).awaitTermination()
    return spark.read.parquet(sink).select("id", "observed_at_utc", "origin", "destination", "price")


STREAM_INGEST_OBSERVATIONS_SQL = "select id, observed_at_utc, origin, destination, price from fare_observations"


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming duplicate removal with bounded state, keeping the first-arrived row of each key."""
    sink, ck = _paths(spark, tables_dir, "dedup")
    J.start_dedup(_stream(spark, tables_dir), sink, ck).awaitTermination()
    return J.read_dedup(spark, sink)


STREAM_DEDUP_SQL = """
select id, observed_at_utc, source_tier, origin, destination, departure_date, airline, price
from fare_observations
qualify row_number() over (partition by source_tier, origin, destination, departure_date, airline,
                                        date_trunc('hour', observed_at_utc at time zone 'UTC') order by id) = 1
"""


def stream_daily_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily mean fare per route and IST day, counting rows up to 21 days late."""
    sink, ck = _paths(spark, tables_dir, "daily_fare")
    J.start_daily_fare(_stream(spark, tables_dir), sink, ck).awaitTermination()
    return J.read_daily_fare(spark, sink)


STREAM_DAILY_FARE_SQL = """
select origin, destination, cast((observed_at_utc at time zone 'UTC') + interval 330 minute as date) as ist_day,
       avg(price::double) as mean_price, count(*) as n
from fare_observations where price is not null group by all
"""


def stream_closed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean fare per route, published once two days after the end of the day; later fares are only counted."""
    sink, ck = _paths(spark, tables_dir, "closed_days")
    start_closed_days(_stream(spark, tables_dir), sink, ck).awaitTermination()
    return read_closed_days(spark, sink)


STREAM_CLOSED_DAYS_SQL = """
with arrived as (
  select *, cast((observed_at_utc at time zone 'UTC') + interval 330 minute as date) as ist_day,
         max(observed_at_utc) over (order by id rows between unbounded preceding and 1 preceding) as clock
  from fare_observations
), dated as (
  select *, (cast(ist_day + 1 as timestamp) - interval 330 minute + interval 2 day) at time zone 'UTC' as deadline from arrived
)
select origin, destination, ist_day, avg(price::double) filter (where coalesce(clock < deadline, true)) as mean_price,
       count(*) filter (where coalesce(clock < deadline, true)) as n_obs, count(*) filter (where clock >= deadline) as n_late
from dated
where price is not null and deadline <= (select max(observed_at_utc) from fare_observations)
group by all
"""


def stream_clean_index(spark: SparkSession, tables_dir: str,
                       batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Streaming re-clean of touched departure dates and route index refresh per micro-batch."""
    raw = store_path(spark, tables_dir, "streams/clean_index/raw")
    clean = store_path(spark, tables_dir, "streams/clean_index/clean")
    index = store_path(spark, tables_dir, "streams/clean_index/index")
    ck = store_path(spark, tables_dir, "streams/clean_index/checkpoint")
    J.start_clean_index(_stream(spark, tables_dir), raw, clean, index, ck, batch_time).awaitTermination()
    return J.read_latest_index(spark, index).select(
        "origin", "destination", "base_period", "index_value", "n_observations")


STREAM_CLEAN_INDEX_SQL = _ROUTE_INDEX_SQL.replace(
    "timestamptz '2026-01-01 00:00:00+00' as computed_at_utc, ", "")


def stream_z_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateful streaming rolling z alerts per route over the last ten prices in arrival order."""
    sink, ck = _paths(spark, tables_dir, "z_alerts")
    J.start_z_alerts(_stream(spark, tables_dir), sink, ck).awaitTermination()
    return J.read_z_alerts(spark, sink)


STREAM_Z_ALERTS_SQL = """
with p as (
  select * from fare_observations
  qualify row_number() over (partition by source_tier, origin, destination, departure_date, airline,
                                          date_trunc('hour', observed_at_utc at time zone 'UTC') order by id) = 1),
r as (select id, origin, destination, price::double as price,
        count(price) over w as n, avg(price::double) over w as m, stddev_samp(price::double) over w as s
      from p where price is not null
      window w as (partition by origin, destination order by id rows between 9 preceding and current row))
select id, origin, destination, price, (price - m) / s as z from r where n >= 3 and s > 0 and abs((price - m) / s) > 2.5
"""
