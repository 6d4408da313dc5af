"""Serving queries over the stored index history: latest rows, statuses, cards and map rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareindex.operators import serving as S
from fareindex.plans.common import (
    CLEAN_CTES,
    LATEST_CTE,
    LATEST_ONLY_CTES,
    index_history,
    latest,
    store_path,
    usable_rows,
)
from fareindex.sources.tables import read_table

INDEX_JSON_FOLDER = "index_latest_json"
CONFORMED_HISTORY_TABLE = "route_index_history_conformed"


def index_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored index row of each route, as the index endpoint serves it."""
    return latest(spark, tables_dir)


INDEX_LATEST_SQL = LATEST_ONLY_CTES + """
select id, origin, destination, computed_at_utc, base_period, index_value, n_observations from latest
"""


def index_latest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest index per route as JSON records, also written as text files for the serving layer."""
    records = S.latest_index_json(latest(spark, tables_dir))
    out = store_path(spark, tables_dir, INDEX_JSON_FOLDER)
    records.select("record").write.mode("overwrite").text(out)
    return records


def index_latest_nonnull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and column, the most recent non-null stored index value."""
    return S.latest_index_nonnull(index_history(spark, tables_dir))


INDEX_LATEST_NONNULL_SQL = """
select origin, destination, max(computed_at_utc) as computed_at_utc,
       arg_max(base_period, (computed_at_utc, id)) filter (where base_period is not null) as base_period,
       arg_max(index_value, (computed_at_utc, id)) filter (where index_value is not null) as index_value,
       arg_max(n_observations, (computed_at_utc, id)) filter (where n_observations is not null) as n_observations
from route_index_history group by origin, destination
"""


def national_cpi_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted national index: mean of the routes' latest stored indices, 100 when none."""
    return S.national_cpi_mean(latest(spark, tables_dir))


NATIONAL_CPI_MEAN_SQL = LATEST_ONLY_CTES + """
select coalesce(avg(index_value), 100.0) as national_cpi, count(*) as n_routes from latest
"""


def route_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-way status (Critical, Warning, Stable, Deflation) of each route from its latest index."""
    return S.route_status(latest(spark, tables_dir))


_STATUS4 = """case when index_value > 110 then 'Critical' when index_value > 105 then 'Warning'
     when index_value < 95 then 'Deflation' else 'Stable' end"""

ROUTE_STATUS_SQL = LATEST_ONLY_CTES + f"""
select origin, destination, index_value, index_value - 100 as change, {_STATUS4} as status from latest
"""


def route_status3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-way inflation status of each route from its latest index."""
    return S.route_status3(latest(spark, tables_dir))


ROUTE_STATUS3_SQL = LATEST_ONLY_CTES + """
select origin, destination, index_value,
       case when index_value > 105 then 'Inflation' when index_value < 95 then 'Deflation' else 'Stable' end as status
from latest
"""


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of routes in each status band, all four bands shown."""
    return S.status_counts(latest(spark, tables_dir))


STATUS_COUNTS_SQL = LATEST_ONLY_CTES + f"""
, s as (select * from (values ('Critical'), ('Warning'), ('Stable'), ('Deflation')) t(status)),
c as (select {_STATUS4} as status, count(*) as n from latest group by 1)
select s.status, coalesce(c.n, 0) as n_routes from s left join c using (status)
"""


def top_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten routes with the highest latest stored index."""
    return S.top_routes(latest(spark, tables_dir), k)


TOP_ROUTES_SQL = LATEST_ONLY_CTES + """
select (row_number() over (order by index_value desc, origin, destination))::int as rank, origin, destination,
       index_value
from latest order by index_value desc, origin, destination limit 10
"""


def status_list(spark: SparkSession, tables_dir: str, k: int = 9) -> DataFrame:
    """The first nine routes by latest index, with their status."""
    return S.status_list(latest(spark, tables_dir), k)


STATUS_LIST_SQL = LATEST_ONLY_CTES + f"""
select (row_number() over (order by index_value desc, origin, destination))::int as pos, origin, destination,
       index_value, {_STATUS4} as status
from latest order by index_value desc, origin, destination limit 9
"""


def route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route cards: latest index, change, label and fare statistics, highest index first."""
    return S.route_metrics(latest(spark, tables_dir), usable_rows(spark, tables_dir))


ROUTE_METRICS_SQL = CLEAN_CTES + LATEST_CTE + """
, f as (select origin, destination, count(*) as n_obs, count(distinct airline) as n_airlines,
          avg(price::double) as mean_fare, min(price::double) as min_fare, max(price::double) as max_fare
        from usable group by origin, destination)
select l.origin, l.destination, l.index_value as cpi, l.index_value - 100 as change,
       case when l.index_value > 110 then 'CRITICAL' when l.index_value > 105 then 'HIGH'
            when l.index_value < 95 then 'LOW' else 'NORMAL' end as label,
       coalesce(f.n_obs, 0) as n_obs, coalesce(f.n_airlines, 0) as n_airlines, f.mean_fare, f.min_fare, f.max_fare
from latest l left join f using (origin, destination)
order by cpi desc, origin, destination
"""


def route_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows: latest index, status, endpoint coordinates and mean fare of routes between known cities."""
    return S.route_map(latest(spark, tables_dir), read_table(spark, tables_dir, "cities"),
                       usable_rows(spark, tables_dir))


ROUTE_MAP_SQL = CLEAN_CTES + LATEST_CTE + f"""
, f as (select origin, destination, avg(price::double) as m from usable group by origin, destination)
select l.origin, l.destination, l.index_value, {_STATUS4} as status, o.lat as origin_lat, o.lon as origin_lon,
       d.lat as dest_lat, d.lon as dest_lon, coalesce(f.m, 0.0) as mean_fare
from latest l join cities o on l.origin = o.code join cities d on l.destination = d.code
left join f on l.origin = f.origin and l.destination = f.destination
"""


def index_history_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed index history, written as its own table (created when absent, replaced otherwise)."""
    out = store_path(spark, tables_dir, CONFORMED_HISTORY_TABLE)
    S.conform_index_history(index_history(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


INDEX_HISTORY_CONFORM_SQL = """
select id, computed_at_utc, origin, destination,
       case when regexp_full_match(base_period, '\\d{4}-\\d{2}-\\d{2}') then try_cast(base_period as date) end
         as base_period,
       case when base_period is not null and (not regexp_full_match(base_period, '\\d{4}-\\d{2}-\\d{2}')
                 or try_cast(base_period as date) is null) then base_period end as legacy_label,
       index_value, n_observations
from route_index_history
"""


def index_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each route's stored index since the run before its latest, for the status list arrows."""
    return S.index_run_changes(index_history(spark, tables_dir))


INDEX_RUN_CHANGES_SQL = """
with runs as (select origin, destination, computed_at_utc, arg_max(index_value, id) as index_value
              from route_index_history group by origin, destination, computed_at_utc),
r as (select *, row_number() over (partition by origin, destination order by computed_at_utc desc) as k from runs)
select origin, destination,
       max(case when k = 1 then computed_at_utc end) as computed_at_utc,
       max(case when k = 1 then index_value end) as index_value,
       max(case when k = 2 then computed_at_utc end) as previous_computed_at_utc,
       max(case when k = 2 then index_value end) as previous_index_value,
       max(case when k = 1 then index_value end) - max(case when k = 2 then index_value end) as change
from r where k <= 2 group by origin, destination
"""
