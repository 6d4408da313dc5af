"""The scheduled run as a whole: collected feeds in, served index out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareindex.operators import serving as S
from fareindex.plans import feeds
from fareindex.plans.cleaning import ALERTS_TABLE, CLEAN_TABLE, RAW_TABLE, batch_key, run_daily_batch
from fareindex.plans.common import (
    CLEAN_CTES, DEFAULT_BATCH_TIME, flagged, index_history, observations, served_dir, store_path,
)
from fareindex.plans.indices import INDEX_TABLE
from fareindex.schema import INDEX_HISTORY_SCHEMA, ROUTE
from fareindex.sources.ingest import append_new_rows, with_obs_month
from fareindex.sources.tables import conform, read_table_or_empty, table_location, write_batch

SERVED_HISTORY_TABLE = "served/route_index_history.parquet"

# Lists that reports look names up in; they are served as given.
LOOKUP_TABLES = ("cities", "carrier_aliases", "tracked_routes")

# Run instant when none is given: an hour after the other jobs' one, so no job replaces another's batch.
PUBLISH_TIME = DEFAULT_BATCH_TIME + dt.timedelta(hours=1)


def append_to_history(spark: SparkSession, tables_dir: str, index_rows: DataFrame, batch_time: dt.datetime) -> None:
    """Append one run's index rows to the served history, replacing that run's if it was published before.

    The served history starts with the given one. Ids continue above those of the other runs, in route order; there is
    one row per route to number.
    """
    path = store_path(spark, tables_dir, SERVED_HISTORY_TABLE)
    write_batch(index_history(spark, tables_dir), path, "run", "given")
    served = index_history(spark, served_dir(spark, tables_dir))
    others = served.where(F.col("computed_at_utc").isNull() | (F.col("computed_at_utc") != F.lit(batch_time)))
    last_id = others.select(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = index_rows.withColumn("id", F.lit(last_id) + F.row_number().over(Window.orderBy(*ROUTE)))
    write_batch(conform(numbered, INDEX_HISTORY_SCHEMA), path, "run", batch_key(batch_time))


def collect_and_publish(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = PUBLISH_TIME) -> DataFrame:
    """Store collected feeds, clean all observations, index routes, scan anomalies, serve each route's latest index.

    ``batch_time`` must be later than that of earlier runs. Every step skips or
    replaces what it stored before, so a run that stopped can be repeated. An
    error in any step ends the run before the history changes. Reports over
    :func:`fareindex.plans.common.served_dir` read the observations, flags and
    index history that this run stored.
    """
    served = served_dir(spark, tables_dir)
    append_new_rows(with_obs_month(observations(spark, tables_dir)), store_path(spark, tables_dir, RAW_TABLE),
                    partition_by="obs_month")
    feeds.offers_to_observations(spark, tables_dir)
    feeds.payloads_to_observations(spark, tables_dir)
    feeds.tariff_to_band_observations(spark, tables_dir)
    for name in LOOKUP_TABLES:
        read_table_or_empty(spark, tables_dir, name).write.mode("overwrite").parquet(table_location(served, name))
    index_rows = run_daily_batch(
        flagged(spark, served),
        batch_time,
        store_path(spark, tables_dir, CLEAN_TABLE),
        store_path(spark, tables_dir, INDEX_TABLE),
        store_path(spark, tables_dir, ALERTS_TABLE),
    )
    append_to_history(spark, tables_dir, index_rows, batch_time)
    return S.latest_with_previous(index_history(spark, served), batch_time)


COLLECT_AND_PUBLISH_SQL = feeds.FEED_OBS_CTES + """
, all_obs as (
  select * from fare_observations
  union all
  select * replace (round(price, 2)::decimal(18, 2) as price) from feed_obs
  where observed_at_utc is not null and source_tier is not null and source_detail is not null
    and length(origin) = 3 and length(destination) = 3 and (price is null or abs(price) <= 99999999.99)
), """ + CLEAN_CTES.strip().removeprefix("with ").replace("from fare_observations", "from all_obs") + """
, d as (select origin, destination, cast(observed_at_utc at time zone 'UTC' as date) as day, price::double as p
        from usable),
r as (select origin, destination, min(day) as base_period, avg(p) as cur, count(*) as n from d group by all),
b as (select d.origin, d.destination, avg(p) as base from d join r using (origin, destination)
      where d.day = r.base_period group by all),
grown as (
  select id, computed_at_utc, origin, destination, base_period, index_value, n_observations, false as is_new
  from route_index_history
  union all
  select 9000000000000000000, timestamptz '2026-01-01 01:00:00+00', r.origin, r.destination,
         strftime(r.base_period, '%Y-%m-%d'), round(100 * r.cur / b.base, 4), r.n, true
  from r join b using (origin, destination) where b.base <> 0
)
select origin, destination, base_period, index_value, n_observations,
       lead(index_value) over w as previous_value, is_new
from grown window w as (partition by origin, destination order by computed_at_utc desc, id desc)
qualify row_number() over w = 1
"""
