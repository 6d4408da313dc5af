"""Single-step queries: each shows one operator's output over the whole observation table.

They make the building blocks of the larger jobs inspectable on their own:
the duplicate and outlier flags with their fences, time columns, booking
windows, route labels, price-text parsing, rolling statistics and the basic
scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.functions import columns as col_fns
from fareindex.functions.columns import ist_day, ist_local_time, parse_price_text, route_from_label, utc_day
from fareindex.operators import anomaly as A
from fareindex.operators import clean as C
from fareindex.plans.cleaning import DEFAULT_SINCE
from fareindex.plans.common import CLEAN_CTES, index_history, observations, usable_rows
from fareindex.session import use_utc
from fareindex.sources.tables import read_table


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate flag of every observation: only the first row of a key (tier, route, day, carrier, hour) is kept."""
    return C.duplicate_flags(observations(spark, tables_dir))


FLAG_DUPLICATES_SQL = CLEAN_CTES + "select id, is_duplicate from flagged"


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier flag of every observation with the Tukey fences of its (route, departure day) group."""
    obs = observations(spark, tables_dir)
    fences = C.outlier_fences(obs)
    price = F.col("price").cast("double")
    return obs.join(fences, ["origin", "destination", "departure_date"], "left").select(
        "id", "fence_lo", "fence_hi",
        F.coalesce((price < F.col("fence_lo")) | (price > F.col("fence_hi")), F.lit(False)).alias("is_outlier"),
    )


FLAG_OUTLIERS_SQL = CLEAN_CTES + """
select f.id, _q.q1 - 1.5 * (_q.q3 - _q.q1) as fence_lo, _q.q3 + 1.5 * (_q.q3 - _q.q1) as fence_hi, f.is_outlier
from flagged f left join _q on f.origin = _q.origin and f.destination = _q.destination
  and f.departure_date = _q.departure_date and _q.n >= 4
"""


def hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC hour each observation falls in (part of the duplicate key)."""
    return observations(spark, tables_dir).select("id", "observed_at_utc", col_fns.hour_bucket().alias("hour_bucket"))


HOUR_BUCKET_SQL = """
select id, observed_at_utc, timezone('UTC', date_trunc('hour', observed_at_utc at time zone 'UTC')) as hour_bucket
from fare_observations
"""


def booking_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored booking window against the one computed from the dates, to find rows where they disagree."""
    obs = observations(spark, tables_dir).where(F.col("departure_date").isNotNull())
    computed = col_fns.booking_window()
    return obs.select(
        "id", utc_day().alias("obs_date"), "departure_date", "booking_window_days",
        computed.alias("computed_window_days"),
        (computed != F.col("booking_window_days")).alias("differs"),
    )


BOOKING_WINDOW_SQL = """
select id, cast(observed_at_utc at time zone 'UTC' as date) as obs_date, departure_date, booking_window_days,
       (departure_date - cast(observed_at_utc at time zone 'UTC' as date))::int as computed_window_days,
       (departure_date - cast(observed_at_utc at time zone 'UTC' as date)) <> booking_window_days as differs
from fare_observations where departure_date is not null
"""


def departure_from_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure date implied by each positive booking window (observation date plus window)."""
    obs = observations(spark, tables_dir).where(F.col("booking_window_days") > 0)
    return obs.select("id", "booking_window_days", "departure_date", col_fns.departure_from_window().alias("implied_departure_date"))


DEPARTURE_FROM_WINDOW_SQL = """
select id, booking_window_days, departure_date,
       (cast(observed_at_utc at time zone 'UTC' as date) + booking_window_days)::date as implied_departure_date
from fare_observations where booking_window_days > 0
"""


def local_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation's UTC date, Indian wall-clock time and Indian calendar date (they can differ by a day)."""
    return observations(spark, tables_dir).select(
        "id", "observed_at_utc", utc_day().alias("utc_day"), ist_local_time().alias("observed_at_ist"),
        ist_day().alias("ist_day"),
    )


LOCAL_DATE_SQL = """
select id, observed_at_utc, cast(observed_at_utc at time zone 'UTC' as date) as utc_day,
       (observed_at_utc at time zone 'UTC') + interval 330 minute as observed_at_ist,
       cast((observed_at_utc at time zone 'UTC') + interval 330 minute as date) as ist_day
from fare_observations
"""


def route_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct routes of the observations with their display label and the codes read back from it."""
    routes = observations(spark, tables_dir).select("origin", "destination").distinct()
    labelled = routes.select("origin", "destination", col_fns.route_label().alias("route"))
    back_o, back_d = route_from_label("route")
    return labelled.select("*", back_o.alias("label_origin"), back_d.alias("label_destination"))


ROUTE_LABEL_SQL = """
select distinct origin, destination, origin || ' → ' || destination as route, origin as label_origin,
       destination as label_destination
from fare_observations
"""


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displayed offer price text and the number read from it (NULL when it is not one valid number)."""
    use_utc(spark)
    offers = read_table(spark, tables_dir, "offer_results")
    return offers.select("offer_id", F.col("price").alias("price_text"), parse_price_text("price").alias("price"))


PARSE_PRICE_SQL = """
select offer_id, price as price_text,
  case when regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+\\.?[0-9]*|\\.[0-9]+')
       then regexp_replace(price, '[^0-9.]', '', 'g')::double end as price
from offer_results
"""


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling count, mean and sample deviation of each usable row and up to nine rows before it in its route."""
    rows = usable_rows(spark, tables_dir).select(
        "id", "origin", "destination", "observed_at_utc", F.col("price").cast("double").alias("price_d"))
    return A.rolling_stats(rows).select(
        "id", "origin", "destination", F.col("price_d").alias("price"), "roll_n", "roll_mean", "roll_std")


ROLLING_STATS_SQL = CLEAN_CTES + """
select id, origin, destination, price::double as price, count(price) over w as roll_n,
       avg(price::double) over w as roll_mean, stddev_samp(price::double) over w as roll_std
from usable
window w as (partition by origin, destination order by observed_at_utc, id rows between 9 preceding and current row)
"""


def scan_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations that feed indices and reports: not flagged duplicate or outlier, with a price."""
    return usable_rows(spark, tables_dir).select("id", "origin", "destination", "airline", "price",
                                                 "observed_at_utc")


SCAN_USABLE_SQL = CLEAN_CTES + "select id, origin, destination, airline, price, observed_at_utc from usable"


def scan_since(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Observations at or after an instant (inclusive), the input of an incremental clean."""
    return C.observations_since(observations(spark, tables_dir), since).select(
        "id", "observed_at_utc", "origin", "destination", "price")


SCAN_SINCE_SQL = """
select id, observed_at_utc, origin, destination, price from fare_observations
where observed_at_utc >= timestamptz '2025-07-01 00:00:00+00'
"""


def scan_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored index history in computation order."""
    return index_history(spark, tables_dir).orderBy("computed_at_utc", "id")


SCAN_INDEX_SQL = "select * from route_index_history order by computed_at_utc, id"

