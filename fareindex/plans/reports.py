"""Reporting queries over usable fares, each with its DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareindex.operators import reports as R
from fareindex.operators.clean import is_usable_lenient
from fareindex.operators.summaries import period_quantiles, renew_summaries
from fareindex.plans.common import CLEAN_CTES, LATEST_CTE, flagged, latest, observations, store_path, usable_rows
from fareindex.sources.tables import read_table

# Limit of the fares endpoint: the most recent usable rows served.
FARES_ENDPOINT_ROWS = 5000


def airline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: observations, mean/min/max fare and distinct routes, busiest first."""
    return R.airline_stats(usable_rows(spark, tables_dir))


AIRLINE_STATS_SQL = CLEAN_CTES + """
select airline, count(*) as n_obs, avg(price::double) as mean_price, min(price::double) as min_price,
       max(price::double) as max_price, count(distinct (origin, destination)) as n_routes
from usable where airline is not null group by airline order by n_obs desc, airline
"""


def airline_stats_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline statistics as displayed, price figures rounded to whole rupees with ties to even."""
    return R.airline_stats_rounded(usable_rows(spark, tables_dir))


AIRLINE_STATS_ROUNDED_SQL = CLEAN_CTES + """
select airline, count(*) as n_obs, round_even(avg(price::double), 0) as mean_price,
       round_even(min(price::double), 0) as min_price, round_even(max(price::double), 0) as max_price,
       count(distinct (origin, destination)) as n_routes
from usable where airline is not null group by airline order by n_obs desc, airline
"""


def airline_fare_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, lowest and highest usable fare per airline, for the fare-range chart."""
    return R.airline_fare_range(usable_rows(spark, tables_dir))


AIRLINE_FARE_RANGE_SQL = CLEAN_CTES + """
select airline, avg(price::double) as mean_price, min(price::double) as min_price, max(price::double) as max_price
from usable where airline is not null group by airline
"""


def route_airline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare statistics of each airline within each route."""
    return R.route_airline_stats(usable_rows(spark, tables_dir))


ROUTE_AIRLINE_STATS_SQL = CLEAN_CTES + """
select origin, destination, airline, count(*) as n_obs, avg(price::double) as mean_price,
       min(price::double) as min_price, max(price::double) as max_price
from usable where airline is not null group by origin, destination, airline
"""


def route_airline_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and observations per route and airline, for the breakdown view."""
    return R.route_airline_breakdown(usable_rows(spark, tables_dir))


ROUTE_AIRLINE_BREAKDOWN_SQL = CLEAN_CTES + """
select origin, destination, airline, avg(price::double) as mean_price, count(*) as n_obs
from usable where airline is not null group by origin, destination, airline
"""


def window_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, lowest and highest usable fare per booking window (bands form window -1)."""
    return R.window_fares(usable_rows(spark, tables_dir))


WINDOW_FARES_SQL = CLEAN_CTES + """
select booking_window_days, count(*) as n_obs, avg(price::double) as mean_price,
       min(price::double) as min_price, max(price::double) as max_price
from usable where booking_window_days is not null group by booking_window_days
"""


def window_tier_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable fare per positive booking window and source tier."""
    return R.window_tier_fares(usable_rows(spark, tables_dir))


WINDOW_TIER_FARES_SQL = CLEAN_CTES + """
select booking_window_days, source_tier, avg(price::double) as mean_price, count(*) as n_obs
from usable where booking_window_days > 0 group by booking_window_days, source_tier
"""


def fare_mean_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and exact median of all usable fares."""
    return R.fare_mean_median(usable_rows(spark, tables_dir))


FARE_MEAN_MEDIAN_SQL = CLEAN_CTES + """
select count(*) as n_obs, avg(price::double) as mean_price, quantile_cont(price::double, 0.5) as median_price
from usable
"""


def fare_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of usable fares per route, for data too wide for exact percentiles."""
    return R.fare_median_approx(usable_rows(spark, tables_dir))


def fare_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable fares counted in 40 equal-width bins between the lowest and highest fare."""
    return R.fare_histogram(usable_rows(spark, tables_dir))


FARE_HISTOGRAM_SQL = CLEAN_CTES + """
, b as (select min(price::double) as lo, max(price::double) as hi, (max(price::double) - min(price::double)) / 40 as w
        from usable),
bins as (select range::int as bin from range(40)),
c as (select case when b.w > 0 then least(floor((price::double - b.lo) / b.w), 39) else 0 end::int as bin,
             count(*) as n
      from usable, b group by 1)
select bins.bin, b.lo + bins.bin * b.w as bin_lo, b.lo + (bins.bin + 1) * b.w as bin_hi, coalesce(c.n, 0) as n
from bins cross join b left join c on bins.bin = c.bin
where b.lo is not null
"""


def airline_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's share of the usable observations."""
    return R.airline_share(usable_rows(spark, tables_dir))


AIRLINE_SHARE_SQL = CLEAN_CTES + """
select airline, count(*) as n_obs, count(*) / sum(count(*)) over () as share
from usable where airline is not null group by airline
"""


def route_airline_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's share of the observations within its route."""
    return R.route_airline_share(usable_rows(spark, tables_dir))


ROUTE_AIRLINE_SHARE_SQL = CLEAN_CTES + """
select origin, destination, airline, count(*) as n_obs,
       count(*) / sum(count(*)) over (partition by origin, destination) as share
from usable where airline is not null group by origin, destination, airline
"""


def route_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route -> airline tree of observations and mean fares, with shares of the parent node."""
    return R.route_hierarchy(usable_rows(spark, tables_dir))


ROUTE_HIERARCHY_SQL = CLEAN_CTES + """
, u as (select origin || ' → ' || destination as route, airline, price::double as p
        from usable where airline is not null),
r as (select route, count(*) as n, avg(p) as m from u group by route),
a as (select route, airline, count(*) as n, avg(p) as m from u group by route, airline)
select route as label, '' as parent, n as n_obs, m as mean_price, n / sum(n) over () as share from r
union all
select a.airline, a.route, a.n, a.m, a.n / r.n from a join r on a.route = r.route
"""


def platform_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per airline over the latest served fares, rounded half up, highest first."""
    return R.platform_avg(latest_fares(flagged(spark, tables_dir)))


PLATFORM_AVG_SQL = CLEAN_CTES + """
, served as (
  select * from flagged
  where coalesce(is_duplicate, false) = false and coalesce(is_outlier, false) = false and price is not null
  order by observed_at_utc desc, id desc limit 5000)
select airline, floor(avg(price::double) + 0.5)::bigint as avg_price from served group by airline
order by avg_price desc, airline nulls first
"""


def latest_fares(flagged_rows: DataFrame, n: int = FARES_ENDPOINT_ROWS) -> DataFrame:
    """The ``n`` most recent rows the serving layer treats as usable."""
    return R.most_recent(flagged_rows.where(is_usable_lenient()), n)


def fares_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent fares the serving layer treats as usable (NULL flags count as not flagged)."""
    return latest_fares(flagged(spark, tables_dir)).select(
        "id", "airline", "origin", "destination", "price", "observed_at_utc", "is_duplicate", "is_outlier"
    )


FARES_LATEST_SQL = CLEAN_CTES + """
select id, airline, origin, destination, price, observed_at_utc, is_duplicate, is_outlier from flagged
where coalesce(is_duplicate, false) = false and coalesce(is_outlier, false) = false and price is not null
order by observed_at_utc desc, id desc limit 5000
"""


def usable_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the serving layer treats as usable; a guard before publishing."""
    return R.usable_count(flagged(spark, tables_dir))


USABLE_COUNT_SQL = CLEAN_CTES + """
select count(*) as n_usable from flagged
where coalesce(is_duplicate, false) = false and coalesce(is_outlier, false) = false and price is not null
"""


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes that have usable fares, with their display label, sorted by label."""
    return R.distinct_routes(usable_rows(spark, tables_dir))


DISTINCT_ROUTES_SQL = CLEAN_CTES + """
select distinct origin, destination, origin || ' → ' || destination as route from usable order by route
"""


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes used in observations that the city table does not know, with their row counts."""
    return R.unknown_codes(observations(spark, tables_dir), read_table(spark, tables_dir, "cities"))


UNKNOWN_CODES_SQL = """
with codes as (
  select origin as code from fare_observations
  union all
  select destination from fare_observations where destination is distinct from origin
)
select code, count(*) as n_rows from codes where code not in (select code from cities) group by code
"""


def recent_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recent usable fares with IST time and route label, for the overview page."""
    return R.recent_fares(usable_rows(spark, tables_dir))


RECENT_FARES_SQL = CLEAN_CTES + """
select id, ((observed_at_utc at time zone 'UTC') + interval 330 minute) as observed_at_ist,
       origin || ' → ' || destination as route, source_tier, airline, price, booking_window_days
from usable order by observed_at_utc desc, id desc limit 50
"""


def route_fares(spark: SparkSession, tables_dir: str, origin: str = "KVR", destination: str = "TPZ") -> DataFrame:
    """The time-ordered usable fare series of one route (default KVR to TPZ), numbered from 1."""
    return R.route_fares(usable_rows(spark, tables_dir), origin, destination)


ROUTE_FARES_SQL = CLEAN_CTES + """
select id, row_number() over (order by observed_at_utc, id) as seq, observed_at_utc, airline, price,
       booking_window_days, source_tier
from usable where origin = 'KVR' and destination = 'TPZ'
"""


def airline_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked by usable observations, with mean fare scaled to 0..1 for the performance view."""
    return R.airline_rank(usable_rows(spark, tables_dir))


AIRLINE_RANK_SQL = CLEAN_CTES + """
, g as (select airline, count(*) as n_obs, avg(price::double) as mean_price from usable
        where airline is not null group by airline)
select airline, (row_number() over (order by n_obs desc, airline))::int as rank, n_obs, mean_price,
       (mean_price - min(mean_price) over ()) / greatest(max(mean_price) over () - min(mean_price) over (), 1)
         as scaled_fare
from g
"""


def top_airlines(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The k airlines with the most usable observations (default 8)."""
    return R.top_airlines(usable_rows(spark, tables_dir), k)


TOP_AIRLINES_SQL = CLEAN_CTES + """
, g as (select airline, count(*) as n_obs, avg(price::double) as mean_price from usable
        where airline is not null group by airline)
select (row_number() over (order by n_obs desc, airline))::int as rank, airline, n_obs, mean_price
from g order by n_obs desc, airline limit 8
"""


def top_airlines_by_fare(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest airlines, listed by mean fare."""
    return R.top_airlines_by_fare(usable_rows(spark, tables_dir), k)


TOP_AIRLINES_BY_FARE_SQL = CLEAN_CTES + """
, g as (select airline, count(*) as n_obs, avg(price::double) as mean_price from usable
        where airline is not null group by airline order by n_obs desc, airline limit 10)
select (row_number() over (order by mean_price, airline))::int as pos, airline, n_obs, mean_price from g
"""


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: usable rows, routes, airlines and the mean latest stored index."""
    return R.headline_kpis(usable_rows(spark, tables_dir), latest(spark, tables_dir))


HEADLINE_KPIS_SQL = CLEAN_CTES + LATEST_CTE + """
select count(*) as n_obs, count(distinct (origin, destination)) as n_routes,
       count(distinct airline) as n_airlines,
       (select coalesce(avg(index_value), 100.0) from latest) as mean_latest_index
from usable
"""


def fare_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spread of usable fares per route (coefficient of variation)."""
    return R.fare_volatility(usable_rows(spark, tables_dir))


FARE_VOLATILITY_SQL = CLEAN_CTES + """
, g as (select origin, destination, date_trunc('month', observed_at_utc at time zone 'UTC')::date as month,
          count(*) as n_obs, avg(price::double) as mean_price, stddev_samp(price::double) as std_price
        from usable group by all)
select *, std_price / nullif(mean_price, 0) as cv from g
"""


def carrier_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each carrier in a route's usable observations."""
    return R.carrier_share_trend(usable_rows(spark, tables_dir))


CARRIER_SHARE_TREND_SQL = CLEAN_CTES + """
, g as (select origin, destination, date_trunc('month', observed_at_utc at time zone 'UTC')::date as month, airline,
          count(*) as n_obs
        from usable where airline is not null group by all)
select *, n_obs / sum(n_obs) over (partition by origin, destination, month) as share from g
"""


def period_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and quartiles of fares per route for months, quarters and years, from stored daily summaries."""
    summaries = renew_summaries(spark, usable_rows(spark, tables_dir), store_path(spark, tables_dir, "fare_summaries"))
    return period_quantiles(summaries)
