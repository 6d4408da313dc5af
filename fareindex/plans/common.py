"""Shared inputs of the query plans: raw, flagged and usable observations, index history.

Each plan function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one Parquet table per name (``fare_observations.parquet`` and so on).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.operators.clean import flag_observations, usable
from fareindex.operators.serving import latest_index
from fareindex.plans.flag_store import stored_flags
from fareindex.session import table_path, use_utc
from fareindex.sources.tables import path_exists, read_table_or_empty, table_location

# Run instant used when a plan is run without one (the scheduler passes its own).
DEFAULT_BATCH_TIME = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


# Layout version of stored tables and stream checkpoints. Raised whenever a
# job's stored state changes meaning, so old state is never resumed.
STORE_VERSION = 10


def store_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job over the tables in ``tables_dir`` stores its table ``name``.

    Stored tables are kept apart per input folder (and layout version), so
    jobs over different inputs never read each other's results.
    """
    folder = os.path.abspath(tables_dir).rstrip("/")
    key = f"{os.path.basename(folder)}-{hashlib.sha1(folder.encode()).hexdigest()[:10]}-v{STORE_VERSION}"
    return table_path(spark, key, name)


def served_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder of tables that collecting and publishing jobs over ``tables_dir`` keep up to date.

    It holds the given observations with all collected feeds, and the index history with all published runs. Every
    report takes it as its tables folder, and then shows what the last run published.
    """
    return store_path(spark, tables_dir, "served")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fare observations of the tables folder, read with the declared schema (times in UTC).

    A missing table reads as an empty one, so queries give empty results rather than errors.
    """
    use_utc(spark)
    return read_table_or_empty(spark, tables_dir, "fare_observations")


FLAGS_TABLE = "observation_flags"


def raw_version(spark: SparkSession, tables_dir: str) -> str:
    """Fingerprint of the raw observation files: their paths, sizes and modification times.

    Only file metadata is read (the content column is pruned), and it is
    reduced to one row on the executors.
    """
    files = spark.read.format("binaryFile").load(table_location(tables_dir, "fare_observations"))
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("mtime"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return hashlib.sha1(repr(tuple(row)).encode()).hexdigest()[:16]


def flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw observations with duplicate and outlier flags (the clean rules).

    The flags are stored, and every query over the same raw files reads that
    table, so the reporting queries scan one table with pushed-down filters
    instead of repeating the flagging shuffles. New raw files bring the
    departure months they touch up to date.
    """
    use_utc(spark)
    location = table_location(tables_dir, "fare_observations")
    if not path_exists(spark, location):
        return flag_observations(observations(spark, tables_dir))
    return stored_flags(spark, location, store_path(spark, tables_dir, FLAGS_TABLE))


def usable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations not flagged duplicate or outlier, with a price."""
    return usable(flagged(spark, tables_dir))


def index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored route index history of the tables folder, read with its declared schema (empty when missing)."""
    use_utc(spark)
    return read_table_or_empty(spark, tables_dir, "route_index_history")


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored index row per route."""
    return latest_index(index_history(spark, tables_dir))


# Reference SQL (DuckDB) for the clean rules, as common table expressions that
# the per-query reference SQL builds on. Times are converted to UTC explicitly.
CLEAN_CTES = """
with _b as (
  select *, date_trunc('hour', observed_at_utc at time zone 'UTC') as hour_bucket
  from fare_observations
), _d as (
  select *, row_number() over (
      partition by source_tier, origin, destination, departure_date, airline, hour_bucket
      order by observed_at_utc, id) > 1 as is_duplicate
  from _b
), _q as (
  select origin, destination, departure_date, count(price) as n,
         quantile_cont(price::double, 0.25) as q1, quantile_cont(price::double, 0.75) as q3
  from fare_observations
  where departure_date is not null and price is not null
  group by origin, destination, departure_date
), flagged as (
  select _d.* exclude (hour_bucket),
         coalesce(_q.n >= 4 and (_d.price::double < _q.q1 - 1.5 * (_q.q3 - _q.q1)
                                 or _d.price::double > _q.q3 + 1.5 * (_q.q3 - _q.q1)), false) as is_outlier
  from _d left join _q
    on _d.origin = _q.origin and _d.destination = _q.destination and _d.departure_date = _q.departure_date
), usable as (
  select * from flagged where not is_duplicate and not is_outlier and price is not null
)
"""

LATEST_CTE = """
, latest as (
  select * from route_index_history
  qualify row_number() over (partition by origin, destination order by computed_at_utc desc, id desc) = 1
)
"""

LATEST_ONLY_CTES = """
with latest as (
  select * from route_index_history
  qualify row_number() over (partition by origin, destination order by computed_at_utc desc, id desc) = 1
)
"""
