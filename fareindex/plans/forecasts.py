"""Forecast queries over the national daily index built from fare observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareindex.operators import forecast as Fc
from fareindex.operators.index import daily_route_index
from fareindex.plans.common import CLEAN_CTES, usable_rows
from fareindex.plans.indices import _DAILY_INDEX_CTE


def national_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National daily index series ``(ist_day, y)``."""
    return Fc.series_from_daily_index(daily_route_index(usable_rows(spark, tables_dir)))


def forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift forecast of the national daily index 30 days ahead, with a widening 95 % band."""
    return Fc.forecast_drift(national_series(spark, tables_dir)).drop("yT")


def forecast_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drift forecast at 1, 3, 7, 14 and 30 days with change against the latest value."""
    return Fc.forecast_horizons(national_series(spark, tables_dir))


def forecast_seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-naive forecast: each future day repeats the same weekday of the last week."""
    return Fc.forecast_seasonal_naive(national_series(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day-ahead error of naive, seasonal-naive and drift forecasts of the national index."""
    return Fc.forecast_backtest(national_series(spark, tables_dir))


_SERIES_CTE = CLEAN_CTES + _DAILY_INDEX_CTE + """
, y as (select ist_day, sum(index_value * n_observations) / sum(n_observations) as y from dri group by ist_day),
yd as (select ist_day, y, y - lag(y) over (order by ist_day) as d from y),
st as (select max(ist_day) as T, arg_max(y, ist_day) as yT, avg(d) as drift, stddev_samp(d) as sigma from yd),
hs as (select range::int as h from range(1, 31))
"""

FORECAST_DRIFT_SQL = _SERIES_CTE + """
select h, (T + h)::date as forecast_day, yT + h * drift as forecast,
       yT + h * drift - 1.96 * sigma * sqrt(h) as low, yT + h * drift + 1.96 * sigma * sqrt(h) as high
from st, hs
"""

FORECAST_HORIZONS_SQL = _SERIES_CTE + """
select h, (T + h)::date as forecast_day, yT + h * drift as forecast,
       yT + h * drift - 1.96 * sigma * sqrt(h) as low, yT + h * drift + 1.96 * sigma * sqrt(h) as high,
       100 * (h * drift) / yT as change_pct
from st, hs where h in (1, 3, 7, 14, 30)
"""

FORECAST_SEASONAL_NAIVE_SQL = _SERIES_CTE + """
select h, (T + h)::date as forecast_day, y.y as forecast
from st cross join hs left join y on y.ist_day = (T + h - 7 * ceil(h / 7)::int)::date
"""

FORECAST_BACKTEST_SQL = _SERIES_CTE + """
, bt as (select yd.ist_day, yd.y, y1.y as y1, y7.y as y7,
           avg(yd.d) over (order by yd.ist_day rows between unbounded preceding and 1 preceding) as mean_d,
           count(yd.d) over (order by yd.ist_day rows between unbounded preceding and 1 preceding) as n_d
         from yd left join y y1 on y1.ist_day = yd.ist_day - interval 1 day
                 left join y y7 on y7.ist_day = yd.ist_day - interval 7 day),
e as (select 'naive' as method, y, y1 as pred from bt where y1 is not null and y7 is not null and n_d >= 2
      union all select 'seasonal_naive', y, y7 from bt where y1 is not null and y7 is not null and n_d >= 2
      union all select 'drift', y, y1 + mean_d from bt where y1 is not null and y7 is not null and n_d >= 2),
g as (select method, count(*) as n_days, 100 * avg(abs((y - pred) / y)) as mape_pct,
        sqrt(avg((y - pred) ^ 2)) as rmse from e group by method)
select method, n_days, mape_pct, rmse, (row_number() over (order by mape_pct, method))::int as rank from g
"""


def route_forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift forecast of each route's daily index 30 days ahead, with the route's own backtest."""
    return Fc.route_forecast_drift(daily_route_index(usable_rows(spark, tables_dir)))


ROUTE_FORECAST_DRIFT_SQL = CLEAN_CTES + _DAILY_INDEX_CTE + """
, y as (select origin, destination, ist_day, index_value as y from dri where index_value is not null and isfinite(index_value)),
yd as (select *, y - lag(y) over (partition by origin, destination order by ist_day) as d from y),
bt as (select yd.*, y1.y as y1, y7.y as y7, avg(d) over w as mean_d, count(d) over w as n_d
       from yd left join y y1 on y1.origin = yd.origin and y1.destination = yd.destination and y1.ist_day = yd.ist_day - 1
               left join y y7 on y7.origin = yd.origin and y7.destination = yd.destination and y7.ist_day = yd.ist_day - 7
       window w as (partition by yd.origin, yd.destination order by yd.ist_day rows between unbounded preceding and 1 preceding)),
e as (select *, y1 is not null and y7 is not null and n_d >= 2 and y <> 0 as ok from bt),
g as (select origin, destination, max(ist_day) as T, arg_max(y, ist_day) as yT, avg(d) as drift, stddev_samp(d) as sigma,
        count(*) filter (where ok) as n_days,
        100 * avg(abs((y - y1) / y)) filter (where ok) as m1, sqrt(avg((y - y1) ^ 2) filter (where ok)) as r1,
        100 * avg(abs((y - y7) / y)) filter (where ok) as m7, sqrt(avg((y - y7) ^ 2) filter (where ok)) as r7,
        100 * avg(abs((y - y1 - mean_d) / y)) filter (where ok) as md, sqrt(avg((y - y1 - mean_d) ^ 2) filter (where ok)) as rd
      from e group by origin, destination)
select origin, destination, h, (T + h)::date as forecast_day, yT + h * drift as forecast,
       yT + h * drift - 1.96 * sigma * sqrt(h) as low, yT + h * drift + 1.96 * sigma * sqrt(h) as high,
       n_days, m1, r1, m7, r7, md, rd
from g, (select range::int as h from range(1, 31))
"""
