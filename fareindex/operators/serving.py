"""Serving the stored index history: latest rows, statuses, cards, map rows.

The latest row per route is an aggregate (``max_by`` on
``(computed_at_utc, id)``), combined map-side, so the route present in every
run does not gather its history in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.functions.columns import status3, status4, status_card_label
from fareindex.schema import ROUTE

HISTORY_COLUMNS = ["id", "computed_at_utc", "base_period", "index_value", "n_observations"]
STATUSES = ("Critical", "Warning", "Stable", "Deflation")


def _recency() -> Column:
    return F.struct("computed_at_utc", "id")


def latest_index(history: DataFrame) -> DataFrame:
    """The stored row with the greatest ``(computed_at_utc, id)`` of each route."""
    g = history.groupBy(*ROUTE).agg(F.max_by(F.struct(*HISTORY_COLUMNS), _recency()).alias("r"))
    return g.select(
        F.col("r.id").alias("id"),
        *ROUTE,
        F.col("r.computed_at_utc").alias("computed_at_utc"),
        F.col("r.base_period").alias("base_period"),
        F.col("r.index_value").alias("index_value"),
        F.col("r.n_observations").alias("n_observations"),
    )


def latest_with_previous(history: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Latest index row of each route with the value of the row before it; ``is_new`` marks rows of ``run_time``."""
    recent = Window.partitionBy(*ROUTE).orderBy(F.desc("computed_at_utc"), F.desc("id"))
    last_two = history.withColumn("place", F.row_number().over(recent)).where(F.col("place") <= 2)
    latest = F.col("place") == 1
    return last_two.groupBy(*ROUTE).agg(
        *[F.max(F.when(latest, F.col(c))).alias(c) for c in ("base_period", "index_value", "n_observations")],
        F.max(F.when(~latest, F.col("index_value"))).alias("previous_value"),
        F.max(F.when(latest, F.col("computed_at_utc") == F.lit(run_time))).alias("is_new"),
    )


def latest_index_nonnull(history: DataFrame) -> DataFrame:
    """Per route and per column, the most recent non-null stored value."""

    def recent(c: str) -> Column:
        """Value of column ``c`` from the most recent row where it is not NULL."""
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), _recency())).alias(c)

    return history.groupBy(*ROUTE).agg(
        F.max("computed_at_utc").alias("computed_at_utc"),
        recent("base_period"),
        recent("index_value"),
        recent("n_observations"),
    )


def latest_index_json(latest: DataFrame) -> DataFrame:
    """Latest index rows as JSON records for the serving layer."""
    record = F.to_json(
        F.struct(
            "origin",
            "destination",
            "base_period",
            "index_value",
            "n_observations",
            F.date_format("computed_at_utc", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'").alias("computed_at_utc"),
        ),
        {"ignoreNullFields": "false"},
    )
    return latest.select(*ROUTE, record.alias("record"))


def national_cpi_mean(latest: DataFrame) -> DataFrame:
    """Mean of each route's latest index, 100 when nothing is stored."""
    return latest.agg(
        F.coalesce(F.avg("index_value"), F.lit(100.0)).alias("national_cpi"),
        F.count(F.lit(1)).alias("n_routes"),
    )


def route_status(latest: DataFrame) -> DataFrame:
    """Four-way status and change against 100 of each route's latest index."""
    v = F.col("index_value")
    return latest.select(*ROUTE, "index_value", (v - 100).alias("change"), status4(v).alias("status"))


def route_status3(latest: DataFrame) -> DataFrame:
    """Three-way inflation status of each route's latest index."""
    return latest.select(*ROUTE, "index_value", status3("index_value").alias("status"))


def status_counts(latest: DataFrame) -> DataFrame:
    """Routes per status band; all four bands present, possibly with 0."""
    spark = latest.sparkSession
    bands = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = latest.groupBy(status4("index_value").alias("status")).agg(F.count(F.lit(1)).alias("n_routes"))
    return bands.join(counts, "status", "left").select(
        "status", F.coalesce(F.col("n_routes"), F.lit(0)).alias("n_routes")
    )


def top_routes(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest latest index, ranked from 1."""
    order = [F.desc("index_value"), "origin", "destination"]
    top = latest.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), *ROUTE, "index_value")


def status_list(latest: DataFrame, k: int = 9) -> DataFrame:
    """The first ``k`` routes by latest index with their four-way status."""
    order = [F.desc("index_value"), "origin", "destination"]
    top = latest.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order))
    return top.select(pos.cast("int").alias("pos"), *ROUTE, "index_value", status4("index_value").alias("status"))


def route_fare_stats(usable_rows: DataFrame) -> DataFrame:
    """Per route: rows, distinct airlines and mean/min/max fare (one row per route).

    Rows are reduced to one per (route, airline) first; distinct airlines are
    then the non-null airline rows of that table.
    """
    p = F.col("price").cast("double")
    per = usable_rows.groupBy(*ROUTE, "airline").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("s"), F.min(p).alias("lo"), F.max(p).alias("hi"))
    return per.groupBy(*ROUTE).agg(
        F.sum("n").alias("n_obs"),
        F.count("airline").alias("n_airlines"),
        (F.sum("s") / F.sum("n")).alias("mean_fare"),
        F.min("lo").alias("min_fare"),
        F.max("hi").alias("max_fare"),
    )


def route_metrics(latest: DataFrame, usable_rows: DataFrame) -> DataFrame:
    """Route cards: latest index, change, label and fare statistics, highest index first.

    Fares are aggregated once per route and then joined to the latest index.
    """
    stats = route_fare_stats(usable_rows)
    cpi = F.col("index_value")
    return (
        latest.join(stats, ROUTE, "left")
        .select(
            *ROUTE,
            cpi.alias("cpi"),
            (cpi - 100).alias("change"),
            status_card_label(cpi).alias("label"),
            F.coalesce(F.col("n_obs"), F.lit(0)).alias("n_obs"),
            F.coalesce(F.col("n_airlines"), F.lit(0)).alias("n_airlines"),
            "mean_fare",
            "min_fare",
            "max_fare",
        )
        .orderBy(F.desc("cpi"), "origin", "destination")
    )


def route_map(latest: DataFrame, cities: DataFrame, usable_rows: DataFrame) -> DataFrame:
    """Map rows: routes whose two endpoints are known cities, with coordinates, status and mean fare."""
    c = cities.select("code", "lat", "lon")
    o = c.select(F.col("code").alias("origin"), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"))
    d = c.select(F.col("code").alias("destination"), F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"))
    fares = usable_rows.groupBy(*ROUTE).agg(F.avg(F.col("price").cast("double")).alias("mean_fare"))
    return (
        latest.join(o, "origin")
        .join(d, "destination")
        .join(fares, ROUTE, "left")
        .select(
            *ROUTE,
            "index_value",
            status4("index_value").alias("status"),
            "origin_lat",
            "origin_lon",
            "dest_lat",
            "dest_lon",
            F.coalesce(F.col("mean_fare"), F.lit(0.0)).alias("mean_fare"),
        )
    )


def conform_index_history(history: DataFrame) -> DataFrame:
    """Typed base period: ISO dates parse, anything else (legacy labels, NULL) becomes NULL.

    The original text is kept in ``legacy_label`` when it did not parse.
    """
    text = F.col("base_period")
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    parsed = F.when(iso, F.try_to_date(text, "yyyy-MM-dd"))
    return history.select(
        "id",
        "computed_at_utc",
        *ROUTE,
        parsed.alias("base_period"),
        F.when(parsed.isNull() & text.isNotNull(), text).alias("legacy_label"),
        "index_value",
        "n_observations",
    )


def index_run_changes(history: DataFrame) -> DataFrame:
    """Per route: latest stored index, the one of the run before, and the change between them.

    A run stored twice for a route counts once, with its greatest-id row.
    The two most recent runs per route come from ``row_number() <= 2``,
    which Spark cuts per partition before the shuffle. A route stored in one
    run only has no previous value.
    """
    runs = history.groupBy(*ROUTE, "computed_at_utc").agg(F.max_by("index_value", "id").alias("index_value"))
    recent = Window.partitionBy(*ROUTE).orderBy(F.desc("computed_at_utc"))
    top2 = runs.withColumn("_k", F.row_number().over(recent)).where(F.col("_k") <= 2)
    g = top2.groupBy(*ROUTE).agg(
        F.max(F.when(F.col("_k") == 1, F.col("computed_at_utc"))).alias("computed_at_utc"),
        F.max(F.when(F.col("_k") == 1, F.col("index_value"))).alias("index_value"),
        F.max(F.when(F.col("_k") == 2, F.col("computed_at_utc"))).alias("previous_computed_at_utc"),
        F.max(F.when(F.col("_k") == 2, F.col("index_value"))).alias("previous_index_value"),
    )
    return g.select("*", (F.col("index_value") - F.col("previous_index_value")).alias("change"))
