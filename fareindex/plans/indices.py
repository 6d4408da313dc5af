"""Index queries: route, daily, point-to-point, national, booking-window and seasonal indices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.operators import clean as C
from fareindex.operators import index as I
from fareindex.operators.bootstrap import index_confidence as _index_confidence
from fareindex.plans.common import CLEAN_CTES, DEFAULT_BATCH_TIME, store_path, usable_rows
from fareindex.sources.tables import write_batch

INDEX_TABLE = "route_index"
RESTATED_HISTORY_TABLE = "route_index_restated"


def append_index_rows(index_rows: DataFrame, path: str, batch_time: dt.datetime) -> DataFrame:
    """Append one run's index rows to the index table at ``path``, idempotently.

    Rows are partitioned by run; writing a run again replaces that run's rows.
    Returns the stored rows of this run.
    """
    run = batch_time.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return write_batch(index_rows, path, "run", run)


def compute_route_index(spark: SparkSession, tables_dir: str,
                        batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Route index of one run from usable cleaned rows, appended to the index table."""
    rows = I.route_index(usable_rows(spark, tables_dir), batch_time)
    return append_index_rows(rows, store_path(spark, tables_dir, INDEX_TABLE), batch_time)


_ROUTE_INDEX_BODY = """
, d as (select origin, destination, cast(observed_at_utc at time zone 'UTC' as date) as day, price::double as p
        from usable {where}),
r as (select origin, destination, min(day) as base_period, avg(p) as cur, count(*) as n
      from d group by origin, destination),
b as (select d.origin, d.destination, avg(p) as base from d join r using (origin, destination)
      where d.day = r.base_period group by d.origin, d.destination)
"""

COMPUTE_ROUTE_INDEX_SQL = CLEAN_CTES + _ROUTE_INDEX_BODY.format(where="") + """
select r.origin, r.destination, timestamptz '2026-01-01 00:00:00+00' as computed_at_utc, r.base_period,
       round(100 * r.cur / b.base, 4) as index_value, r.n as n_observations
from r join b using (origin, destination) where b.base <> 0
"""


def index_without_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route index over transacted prices only, with published bands left out."""
    return I.route_index_without_bands(usable_rows(spark, tables_dir))


INDEX_WITHOUT_BANDS_SQL = CLEAN_CTES + _ROUTE_INDEX_BODY.format(
    where="where not coalesce(is_price_band, false)") + """
select r.origin, r.destination, r.base_period, round(100 * r.cur / b.base, 4) as index_value, r.n as n_observations
from r join b using (origin, destination) where b.base <> 0
"""


def route_index_jevons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route index with geometric means (Jevons) in place of arithmetic means."""
    return I.route_index_jevons(usable_rows(spark, tables_dir))


ROUTE_INDEX_JEVONS_SQL = CLEAN_CTES + """
, d as (select origin, destination, cast(observed_at_utc at time zone 'UTC' as date) as day, ln(price::double) as lp
        from usable where price > 0),
r as (select origin, destination, min(day) as base_period, avg(lp) as cur, count(*) as n
      from d group by origin, destination),
b as (select d.origin, d.destination, avg(lp) as base from d join r using (origin, destination)
      where d.day = r.base_period group by d.origin, d.destination)
select r.origin, r.destination, r.base_period, round(100 * exp(r.cur) / exp(b.base), 4) as index_value,
       r.n as n_observations
from r join b using (origin, destination)
"""


def tier_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price each route from live tiers when it has any, else from published bands, naming the basis."""
    return C.tier_fallback(usable_rows(spark, tables_dir))


TIER_FALLBACK_SQL = CLEAN_CTES + """
, g as (select origin, destination,
          count(*) filter (where source_tier in ('tier1_google_flights', 'tier2_airline_direct')) as n_live,
          avg(price::double) filter (where source_tier in ('tier1_google_flights', 'tier2_airline_direct')) as m_live,
          count(*) filter (where source_tier = 'tier0_dgca') as n_band,
          avg(price::double) filter (where source_tier = 'tier0_dgca') as m_band
        from usable group by origin, destination)
select origin, destination, case when n_live > 0 then 'live' else 'bands' end as basis,
       case when n_live > 0 then n_live else n_band end as n_used,
       case when n_live > 0 then m_live else m_band end as mean_price
from g where n_live > 0 or n_band > 0
"""


def daily_route_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean usable fare per route on the IST calendar."""
    return I.daily_route_fare(usable_rows(spark, tables_dir))


_IST_DAY = "cast((observed_at_utc at time zone 'UTC') + interval 330 minute as date)"

DAILY_ROUTE_FARE_SQL = CLEAN_CTES + f"""
select origin, destination, {_IST_DAY} as ist_day, avg(price::double) as mean_price, count(*) as n_obs
from usable group by all
"""

_DAILY_INDEX_CTE = f"""
, dm as (select origin, destination, {_IST_DAY} as ist_day, avg(price::double) as m, count(*) as n
         from usable group by all),
dri as (select origin, destination, ist_day,
          round(100 * m / first(m order by ist_day) over (partition by origin, destination), 2) as index_value,
          n as n_observations
        from dm qualify count(*) over (partition by origin, destination) >= 2)
"""


def daily_route_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each IST day's mean fare per route against the route's first day (routes with two days or more)."""
    return I.daily_route_index(usable_rows(spark, tables_dir))


DAILY_ROUTE_INDEX_SQL = CLEAN_CTES + _DAILY_INDEX_CTE + "select * from dri"

_P2P_CTE = f"""
, dm as (select origin, destination, {_IST_DAY} as ist_day, avg(price::double) as m, count(*) as n
         from usable group by all),
p2p as (select origin, destination, min(ist_day) as base_day, max(ist_day) as latest_day,
          arg_min(m, ist_day) as base_fare, arg_max(m, ist_day) as current_fare, sum(n) as n_obs
        from dm group by origin, destination having arg_min(m, ist_day) > 0)
"""


def route_cpi_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-to-point route index: latest IST day against the earliest, with both dates and fares."""
    return I.route_cpi_latest(usable_rows(spark, tables_dir))


ROUTE_CPI_LATEST_SQL = CLEAN_CTES + _P2P_CTE + """
select origin, destination, base_day, latest_day, round(base_fare, 2) as base_fare,
       round(current_fare, 2) as current_fare, round(100 * current_fare / base_fare, 2) as cpi, n_obs
from p2p
"""


def national_cpi_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National index: route point-to-point indices weighted by route observations."""
    return I.national_cpi_weighted(usable_rows(spark, tables_dir))


NATIONAL_CPI_WEIGHTED_SQL = CLEAN_CTES + _P2P_CTE + """
select sum(100 * current_fare / base_fare * n_obs) / sum(n_obs) as national_cpi, count(*) as n_routes,
       coalesce(sum(n_obs), 0)::bigint as n_obs
from p2p
"""


def inflation_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflation, deflation or stable per route and nationally, with a 0.01-point dead band."""
    return I.inflation_signal(usable_rows(spark, tables_dir))


INFLATION_SIGNAL_SQL = CLEAN_CTES + _P2P_CTE + """
, c as (select origin, destination, 100 * current_fare / base_fare as cpi from p2p
        union all
        select 'ALL', 'ALL', sum(100 * current_fare / base_fare * n_obs) / sum(n_obs) from p2p having count(*) > 0)
select origin, destination, cpi, cpi - 100 as delta,
       case when cpi - 100 > 0.01 then 'inflation' when cpi - 100 < -0.01 then 'deflation' else 'stable' end as signal
from c
"""


def national_trend_14d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National daily index over the last 14 calendar days."""
    return I.national_trend(I.daily_route_index(usable_rows(spark, tables_dir)), 14)


NATIONAL_TREND_14D_SQL = CLEAN_CTES + _DAILY_INDEX_CTE + """
, y as (select ist_day, sum(index_value * n_observations) / sum(n_observations) as national_index,
          count(*) as n_routes from dri group by ist_day)
select * from y where ist_day > (select max(ist_day) from y) - interval 14 day
"""


def window_subindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route index formula per booking window, with the route-day cells behind it."""
    return I.window_subindex(usable_rows(spark, tables_dir))


_WINDOW_SUBINDEX_CTE = """
, wd as (select booking_window_days as w, origin, destination,
           cast(observed_at_utc at time zone 'UTC' as date) as day, price::double as p
         from usable where booking_window_days > 0),
wr as (select w, min(day) as base_period, avg(p) as cur, count(*) as n,
         count(distinct (origin, destination, day)) as cells from wd group by w),
wb as (select wd.w, avg(p) as base from wd join wr using (w) where wd.day = wr.base_period group by wd.w),
wsi as (select wr.w as booking_window_days, base_period, round(100 * cur / base, 4) as index_value,
          cur as mean_price, cells, n as n_obs
        from wr join wb using (w) where base <> 0)
"""

WINDOW_SUBINDEX_SQL = CLEAN_CTES + _WINDOW_SUBINDEX_CTE + "select * from wsi"


def window_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite of the booking-window sub-indices with fixed window weights."""
    sub = I.window_subindex(usable_rows(spark, tables_dir))
    return I.window_composite(sub, I.window_weights(spark))


WINDOW_COMPOSITE_SQL = CLEAN_CTES + _WINDOW_SUBINDEX_CTE + """
, wt as (select * from (values (1, 0.22), (7, 0.34), (15, 0.24), (30, 0.14), (45, 0.06)) t(booking_window_days, weight))
select sum(weight * index_value) / sum(weight) as composite, count(*)::int as n_windows
from wsi join wt using (booking_window_days)
"""


def yield_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare level per booking window relative to the 15-day window, matched within routes."""
    return I.yield_curve(usable_rows(spark, tables_dir))


YIELD_CURVE_SQL = CLEAN_CTES + """
, rw as (select origin, destination, booking_window_days, avg(price::double) as m, count(*) as n
         from usable where booking_window_days > 0 group by all),
b as (select origin, destination, m as mb from rw where booking_window_days = 15)
select booking_window_days, sum(100 * m / mb * n) / sum(n) as yield_pct, count(*) as n_routes, sum(n) as n_obs
from rw join b using (origin, destination) group by booking_window_days
"""


def dow_multiplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per departure weekday against the overall mean, in percent."""
    return I.dow_multiplier(usable_rows(spark, tables_dir))


DOW_MULTIPLIER_SQL = CLEAN_CTES + """
, u as (select isodow(departure_date)::int as dow, price::double as p from usable where departure_date is not null)
select dow, avg(p) as mean_price, count(*) as n_obs, 100 * avg(p) / (select avg(p) from u) as multiplier_pct
from u group by dow
"""


def anova_f_dow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of usable fares across departure weekdays: F and its degrees of freedom."""
    return I.anova_f_dow(usable_rows(spark, tables_dir))


ANOVA_F_DOW_SQL = CLEAN_CTES + """
, u as (select isodow(departure_date) as dow, price::double as p from usable where departure_date is not null),
g as (select dow, count(*) as n, avg(p) as m from u group by dow),
t as (select count(*) as k, sum(n) as n, sum(n * m) / sum(n) as gm from g),
ssb as (select sum(g.n * (g.m - t.gm) ^ 2) as ssb from g, t),
ssw as (select sum((u.p - g.m) ^ 2) as ssw from u join g using (dow))
select t.k::int as k, t.n::bigint as n, (t.k - 1)::int as df_between, (t.n - t.k)::bigint as df_within,
       case when t.k - 1 = 0 or t.n - t.k = 0 or ssw = 0 then null
            else (ssb / (t.k - 1)) / (ssw / (t.n - t.k)) end as f_stat
from t, ssb, ssw
"""


def seasonal_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable fare per calendar quarter against the overall mean."""
    return I.seasonal_factor(usable_rows(spark, tables_dir))


SEASONAL_FACTOR_SQL = CLEAN_CTES + """
, u as (select year(observed_at_utc at time zone 'UTC')::int as year, quarter(observed_at_utc at time zone 'UTC')::int
          as quarter, price::double as p from usable)
select year, quarter, avg(p) as mean_price, count(*) as n_obs, avg(p) / (select avg(p) from u) as factor
from u group by year, quarter
"""


def national_chained_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly national index chained from observation-weighted route price relatives, first month = 100."""
    return I.national_chained_index(usable_rows(spark, tables_dir))


NATIONAL_CHAINED_INDEX_SQL = CLEAN_CTES + """
, mo as (select origin, destination, date_trunc('month', observed_at_utc at time zone 'UTC')::date as month,
           avg(price::double) as m, count(*) as n from usable group by all),
rel as (select a.month, a.m, a.n, b.m as m_prev, b.n as n_prev from mo a join mo b
          on a.origin = b.origin and a.destination = b.destination and b.month = (a.month - interval 1 month)::date
        where b.m > 0),
links as (select month, sum(n_prev * m / m_prev) / sum(n_prev) as link, count(*) as n_routes from rel group by month),
months as (select distinct month from mo)
select months.month, links.link,
       100 * exp(sum(ln(coalesce(links.link, 1.0))) over (order by months.month)) as index_value,
       coalesce(links.n_routes, 0) as n_routes
from months left join links using (month)
"""


def rebuild_index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route index at every scheduled run of the period, restated from today's cleaned observations.

    The restated history is one stored table, which each rebuild replaces as a whole.
    """
    rows = I.index_at_runs(usable_rows(spark, tables_dir))
    path = store_path(spark, tables_dir, RESTATED_HISTORY_TABLE)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


REBUILD_INDEX_HISTORY_SQL = CLEAN_CTES + """
, u as (select origin, destination, observed_at_utc at time zone 'UTC' as t, price::double as p from usable),
span as (select min(t) as lo, max(t) as hi from u),
grid as (select unnest(generate_series(date_trunc('day', lo) + interval 30 minute, hi + interval 12 hour, interval 12 hour)) as run,
           lo, hi from span),
runs as (select run from grid where run >= lo and run < hi + interval 12 hour),
f as (select origin, destination, min(cast(t as date)) as base_period from u group by all),
x as (select run, u.origin, u.destination, f.base_period, avg(p) as cur, count(*) as n,
        avg(p) filter (where cast(t as date) = f.base_period) as base
      from u join f using (origin, destination) join runs on u.t <= runs.run group by all)
select run at time zone 'UTC' as computed_at_utc, origin, destination, base_period,
       round(100 * cur / base, 4) as index_value, n as n_observations
from x where base <> 0
"""


def monthly_cpi_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fixed-basket airfare index, national and per route, with each route's part of the change."""
    return I.monthly_basket_index(usable_rows(spark, tables_dir))


MONTHLY_CPI_RELEASE_SQL = CLEAN_CTES + """
, c as (select origin, destination, booking_window_days as w,
          date_trunc('month', observed_at_utc at time zone 'UTC')::date as month, avg(price::double) as p, count(*) as n
        from usable where booking_window_days > 0 group by all),
span as (select min(month) as lo, max(month) as hi from c),
months as (select unnest(generate_series(lo, hi, interval 1 month))::date as month from span),
basket as (select origin, destination, w, n as q from c, span where month = lo),
x as (select m.month, b.origin, b.destination, q, c.n,
        last_value(c.p ignore nulls) over (partition by b.origin, b.destination, b.w order by m.month) as p
      from basket b cross join months m
      left join c on c.origin = b.origin and c.destination = b.destination and c.w = b.w and c.month = m.month),
r as (select month, origin, destination, sum(q * p) as v, coalesce(sum(n), 0)::bigint as n_obs,
        count(*) filter (where n is null) as n_carried from x group by all),
a as (select * from r union all
      select month, 'ALL', 'ALL', sum(v), sum(n_obs)::bigint, sum(n_carried)::bigint from r group by month),
l as (select *, first_value(v) over w as v1, lag(v) over w as v0 from a window w as (partition by origin, destination order by month)),
nation as (select month, v0 from l where origin = 'ALL')
select l.month, origin, destination, round(100 * v / nullif(v1, 0), 4) as index_value,
       round(100 * (v - l.v0) / nullif(nation.v0, 0), 4) as contribution, n_obs as n_observations, n_carried
from l join nation using (month)
"""


def index_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95 % interval of each route's point-to-point index and of the national one, from resampled observations."""
    return _index_confidence(usable_rows(spark, tables_dir))
