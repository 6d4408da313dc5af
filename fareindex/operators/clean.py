"""Cleaning: flag duplicate and outlier observations without deleting rows.

Every exclusion stays explainable because rows are flagged, never dropped:
the clean table has exactly the rows of the raw table plus two flags and the
batch stamp.

Plan shape (chosen for skewed data, where one route or one key may hold a
large share of all rows):

* Duplicates: a window over each duplicate key. A key holds what one carrier
  asked for one departure day of one route within one hour, so even a busy
  route is dealt to many tasks, and whole rows are shuffled only once.
* Outliers: exact quartiles per (route, departure day) with the ``percentile``
  aggregate, also combined map-side (its buffer is a value -> count map, so it
  is bounded by distinct prices, not rows). The fences table has one row per
  group and is joined back on the group key. A caller that has stored it can
  pass it on, so that a small one is broadcast and no row is shuffled for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.functions.columns import hour_bucket
from fareindex.schema import DUPLICATE_KEY, LIVE_TIERS, OUTLIER_GROUP, RAW_COLUMNS, TIER_BANDS

# Tukey fence multiplier and the minimum number of prices in a group before
# any of them can be called an outlier.
IQR_FENCE = 1.5
MIN_PRICES_FOR_OUTLIERS = 4


# Any BIGINT id plus 2**63 lies in [0, 2**64), below 10**20, so
# ``micros * 10**20 + (id + 2**63)`` keeps the order of ``(observed_at_utc, id)``
# in one DECIMAL(38,0) (timestamps need at most 18 digits of microseconds).
_ID_SPAN = "100000000000000000000"
_ID_OFFSET = "9223372036854775808"


def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(38,0)")


def time_id_order(ts: str = "observed_at_utc", ident: str = "id") -> Column:
    """One DECIMAL(38,0) number that sorts like ``(ts, id)``.

    Taking its ``min`` keeps the aggregate hash-based (a struct minimum would
    force a sort-based aggregate).
    """
    shifted_id = F.col(ident).cast("decimal(38,0)") + _dec(_ID_OFFSET)
    return F.unix_micros(F.col(ts)).cast("decimal(38,0)") * _dec(_ID_SPAN) + shifted_id


def id_of_order(order: Column) -> Column:
    """The id part of :func:`time_id_order`."""
    return (F.pmod(order, _dec(_ID_SPAN)) - _dec(_ID_OFFSET)).cast("bigint")


def observations_since(obs: DataFrame, since: dt.datetime) -> DataFrame:
    """Observations at or after ``since`` (inclusive); the filter reaches the Parquet scan."""
    return obs.where(F.col("observed_at_utc") >= F.lit(since))


def first_of_keys(obs: DataFrame) -> DataFrame:
    """``first_id``: the id of the first row of every duplicate key.

    Key: source tier, route, departure date, airline text and UTC hour of the
    observation; NULLs equal NULLs (grouping treats them alike). The first row
    is the least ``(observed_at_utc, id)``.
    """
    keyed = obs.select(*DUPLICATE_KEY[:-1], hour_bucket().alias("hour_bucket"), time_id_order().alias("o"))
    firsts = keyed.groupBy(*DUPLICATE_KEY).agg(F.min("o").alias("first"))
    return firsts.select(id_of_order(F.col("first")).alias("first_id"))


def duplicate_flags(obs: DataFrame) -> DataFrame:
    """``(id, is_duplicate)`` for every observation; only a key's first row is false."""
    return (
        obs.select("id")
        .join(first_of_keys(obs), F.col("id") == F.col("first_id"), "left")
        .select("id", F.col("first_id").isNull().alias("is_duplicate"))
    )


def outlier_fences(obs: DataFrame) -> DataFrame:
    """Tukey fences per (origin, destination, departure_date).

    Quartiles are exact and linearly interpolated, over every non-null price
    of the group (duplicates and bands included). Groups with fewer than four
    prices get no fences, so nothing in them is flagged; rows without a
    departure date form no group.
    """
    priced = obs.where(F.col("departure_date").isNotNull() & F.col("price").isNotNull())
    q = (
        priced.groupBy(*OUTLIER_GROUP)
        .agg(
            F.count("price").alias("n_prices"),
            F.percentile(F.col("price").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        )
        .where(F.col("n_prices") >= MIN_PRICES_FOR_OUTLIERS)
    )
    iqr = q["q"][1] - q["q"][0]
    return q.select(
        *OUTLIER_GROUP,
        (q["q"][0] - IQR_FENCE * iqr).alias("fence_lo"),
        (q["q"][1] + IQR_FENCE * iqr).alias("fence_hi"),
    )


def flag_observations(obs: DataFrame, fences: DataFrame | None = None, gathered_by: Sequence[str] = ()) -> DataFrame:
    """Raw columns plus ``is_duplicate`` and ``is_outlier``; one row per input row.

    ``fences`` are those of :func:`outlier_fences` if they are known already. ``gathered_by`` names columns by which
    ``obs`` is partitioned; they must follow from the duplicate key, are kept, and save another shuffle.
    """
    price = F.col("price").cast("double")
    outlier = F.coalesce((price < F.col("fence_lo")) | (price > F.col("fence_hi")), F.lit(False))
    by_time = Window.partitionBy(*gathered_by, *DUPLICATE_KEY).orderBy(
        F.asc_nulls_last("observed_at_utc"), F.asc_nulls_last("id")).rowsBetween(Window.unboundedPreceding, 0)
    first_id = F.first(F.when(F.col("observed_at_utc").isNotNull(), F.col("id")), ignorenulls=True).over(by_time)
    return (
        obs.join(outlier_fences(obs) if fences is None else fences, OUTLIER_GROUP, "left")
        .select(*RAW_COLUMNS, *gathered_by, hour_bucket().alias("hour_bucket"), outlier.alias("is_outlier"))
        .withColumn("is_duplicate", ~F.coalesce(F.col("id") == first_id, F.lit(False)))
        .select(*RAW_COLUMNS, "is_duplicate", "is_outlier", *gathered_by)
    )


def clean_observations(obs: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """The clean table of one batch: raw columns, both flags and ``cleaned_at_utc``."""
    return flag_observations(obs).withColumn("cleaned_at_utc", F.lit(batch_time).cast("timestamp"))


def is_usable() -> Column:
    """Strict usable predicate: both flags false and a price present."""
    return (~F.col("is_duplicate")) & (~F.col("is_outlier")) & F.col("price").isNotNull()


def is_usable_lenient() -> Column:
    """Serving-layer predicate: flags false or NULL, and a price present."""
    unset = lambda flag: F.col(flag).isNull() | ~F.col(flag)  # a form that scans can filter by
    return unset("is_duplicate") & unset("is_outlier") & F.col("price").isNotNull()


def usable(flagged: DataFrame) -> DataFrame:
    """Rows that feed indices and reports."""
    return flagged.where(is_usable())


def cleaning_summary(flagged: DataFrame) -> DataFrame:
    """Rows, duplicates and outliers per source tier plus an ``ALL`` row."""
    per_tier = flagged.groupBy("source_tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_duplicate")).alias("n_duplicates"),
        F.count_if(F.col("is_outlier")).alias("n_outliers"),
    )
    total = per_tier.agg(
        F.lit("ALL").alias("source_tier"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_duplicates").cast("bigint").alias("n_duplicates"),
        F.sum("n_outliers").cast("bigint").alias("n_outliers"),
    )
    return per_tier.unionByName(total)


def tier_fallback(usable_rows: DataFrame) -> DataFrame:
    """Price each route from live tiers when it has any, else from published bands.

    ``basis`` says which rows were used; ``n_used`` and ``mean_price`` are
    over those rows only. One aggregation computes both candidates.
    """
    price = F.col("price").cast("double")
    live = F.col("source_tier").isin(*LIVE_TIERS)
    band = F.col("source_tier") == TIER_BANDS
    agg = usable_rows.groupBy("origin", "destination").agg(
        F.count_if(live).alias("n_live"),
        F.avg(F.when(live, price)).alias("mean_live"),
        F.count_if(band).alias("n_band"),
        F.avg(F.when(band, price)).alias("mean_band"),
    )
    has_live = F.col("n_live") > 0
    return agg.where(has_live | (F.col("n_band") > 0)).select(
        "origin",
        "destination",
        F.when(has_live, "live").otherwise("bands").alias("basis"),
        F.when(has_live, F.col("n_live")).otherwise(F.col("n_band")).alias("n_used"),
        F.when(has_live, F.col("mean_live")).otherwise(F.col("mean_band")).alias("mean_price"),
    )


def repair_carrier_aliases(observations_df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rewrite retired carrier names (exact text) to their current names; other values unchanged."""
    a = aliases.select(F.col("alias").alias("airline"), "canonical")
    return observations_df.join(a, "airline", "left").select(
        *[F.coalesce(F.col("canonical"), F.col("airline")).alias("airline") if c == "airline" else F.col(c)
          for c in observations_df.columns]
    )
