"""Anomaly queries: rolling z scan, static z alerts, detector probe, isolation forest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.operators import anomaly as A
from fareindex.operators.clean import flag_observations, usable
from fareindex.operators.fare_model import learn_prices, score_fares
from fareindex.operators.iforest import iforest_flags as _iforest
from fareindex.plans.common import CLEAN_CTES, DEFAULT_BATCH_TIME, observations, raw_version, store_path, usable_rows
from fareindex.sources.tables import write_committed


def anomaly_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling z-score scan per route; observations more than 2.5 rolling deviations from the mean."""
    return A.rolling_z_alerts(usable_rows(spark, tables_dir))


_ROLLING = """
, r as (select *, count(price) over w as n, avg(price) over w as m, stddev_samp(price) over w as s
        from scan_rows
        window w as (partition by origin, destination order by observed_at_utc, id
                     rows between 9 preceding and current row))
"""

ANOMALY_SCAN_SQL = CLEAN_CTES + """
, scan_rows as (select id, origin, destination, price::double as price, source_detail, observed_at_utc from usable)
""" + _ROLLING + """
select id, origin, destination, price, source_detail, observed_at_utc, (price - m) / s as z
from r where n >= 3 and s > 0 and abs((price - m) / s) > 2.5
"""


def probe_anomaly(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Detector self-test: the rolling scan over usable rows plus one synthetic extreme row in memory."""
    return A.probe_anomaly(usable_rows(spark, tables_dir), batch_time)


PROBE_ANOMALY_SQL = CLEAN_CTES + """
, probe as (select null::bigint as id, origin, destination, (select 5 * avg(price::double) from usable) as price,
              'SYNTHETIC_TEST_ROW_NOT_REAL' as source_detail, timestamptz '2026-01-01 00:00:00+00' as observed_at_utc,
              true as is_probe
            from usable order by origin desc, destination desc, observed_at_utc desc, id desc limit 1),
scan_rows as (select id, origin, destination, price::double as price, source_detail, observed_at_utc,
                false as is_probe from usable
              union all select * from probe)
""" + _ROLLING + """
select id, origin, destination, price, (price - m) / s as z, is_probe
from r where n >= 3 and s > 0 and abs((price - m) / s) > 2.5
"""


def static_z_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spikes and drops against each route's overall mean, first two per route, strongest first."""
    return A.static_z_alerts(usable_rows(spark, tables_dir))


STATIC_Z_ALERTS_SQL = CLEAN_CTES + """
, st as (select origin, destination, avg(price::double) as mu, stddev_samp(price::double) as s
         from usable group by origin, destination),
h as (select u.id, u.origin, u.destination, u.airline, u.observed_at_utc, u.price::double as p, st.mu,
             (u.price::double - st.mu) / st.s as zz
      from usable u join st using (origin, destination)
      where st.s > 0 and abs((u.price::double - st.mu) / st.s) > 2.0),
k as (select *, row_number() over (partition by origin, destination order by observed_at_utc, id) as rn from h)
select id, origin || ' → ' || destination as route, airline, p as price, round_even(mu, 0)::bigint as expected,
       round(abs(zz), 2) as z, round(100 * (p - mu) / mu, 1) as dev_pct,
       case when p > mu then 'SPIKE' else 'DROP' end as kind
from k where rn <= 2 order by round(abs(zz), 2) desc, id
"""


def iforest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation-forest anomaly score and flag for every usable row of routes with ten rows or more."""
    return _iforest(usable_rows(spark, tables_dir))


def score_new_fares(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    """Score of every fare observed at or after ``since`` under each route's prices before it.

    ``since`` is a UTC time such as ``2025-12-01 06:00:00``, by default 30 days before the latest observation. The model is
    learned from usable rows before it and stored; later calls with the same observations and ``since`` only read it.
    """
    rows = observations(spark, tables_dir)
    if since is None:
        since = rows.agg((F.max("observed_at_utc") - F.expr("interval 720 hours")).cast("string")).first()[0]
        if since is None:  # nothing has been observed
            return score_fares(rows, learn_prices(rows))
    start = F.lit(since).cast("timestamp")
    key = "".join(c for c in since if c.isdigit())
    path = store_path(spark, tables_dir, f"price_model/{raw_version(spark, tables_dir)}-{key}")
    if not write_committed(spark, path):
        earlier = flag_observations(rows.where(F.col("observed_at_utc") < start))
        learn_prices(usable(earlier)).write.mode("overwrite").parquet(path)
    return score_fares(rows.where(F.col("observed_at_utc") >= start), spark.read.parquet(path))
