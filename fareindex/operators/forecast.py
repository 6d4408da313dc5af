"""Forecasts of the national and route daily indices and their backtest.

The national series has one row per IST day (bounded by the calendar, not by
rows), so windows over it without a partition key are cheap. Each forecast
derives its statistics in one aggregate row and explodes the horizons from
it; no joins back to the series are needed except day lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareindex.operators.index import national_daily_series
from fareindex.schema import ROUTE

HORIZON_DAYS = 30
SUMMARY_HORIZONS = (1, 3, 7, 14, 30)
Z95 = 1.96
SEASON_DAYS = 7


def series_from_daily_index(daily_index: DataFrame) -> DataFrame:
    """``(ist_day, y)``: national daily index, route daily indices weighted by daily row counts."""
    return national_daily_series(daily_index).select("ist_day", F.col("national_index").alias("y"))


def _with_diffs(series: DataFrame) -> DataFrame:
    w = Window.orderBy("ist_day")
    return series.withColumn("d", F.col("y") - F.lag("y").over(w))


def forecast_drift(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Drift forecast: last value plus h times the mean daily change, with a sqrt(h)-widening 95 % band."""
    s = _with_diffs(series).agg(
        F.max("ist_day").alias("T"),
        F.max_by("y", "ist_day").alias("yT"),
        F.avg("d").alias("drift"),
        F.stddev_samp("d").alias("sigma"),
    )
    h = s.where(F.col("T").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    forecast = F.col("yT") + F.col("h") * F.col("drift")
    band = Z95 * F.col("sigma") * F.sqrt(F.col("h"))
    return h.select(
        F.col("h").cast("int").alias("h"),
        F.date_add("T", F.col("h")).alias("forecast_day"),
        forecast.alias("forecast"),
        (forecast - band).alias("low"),
        (forecast + band).alias("high"),
        "yT",
    )


def forecast_horizons(series: DataFrame, horizons: tuple[int, ...] = SUMMARY_HORIZONS) -> DataFrame:
    """Drift forecast at the summary horizons with change against the latest value in percent."""
    f = forecast_drift(series, max(horizons))
    return f.where(F.col("h").isin(*horizons)).select(
        "h", "forecast_day", "forecast", "low", "high",
        (100 * (F.col("forecast") - F.col("yT")) / F.col("yT")).alias("change_pct"),
    )


def forecast_seasonal_naive(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each future day takes the value of the same weekday in the last observed week (NULL if absent)."""
    last_week = series.withColumn("T", F.max("ist_day").over(Window.partitionBy())).where(
        F.col("ist_day") > F.date_sub("T", SEASON_DAYS)
    )
    s = last_week.agg(
        F.max("T").alias("T"),
        F.map_from_entries(F.collect_list(F.struct("ist_day", "y"))).alias("week"),
    )
    h = s.where(F.col("T").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    source_day = F.date_add("T", F.col("h") - SEASON_DAYS * F.ceil(F.col("h") / SEASON_DAYS).cast("int"))
    return h.select(
        F.col("h").cast("int").alias("h"),
        F.date_add("T", F.col("h")).alias("forecast_day"),
        F.try_element_at("week", source_day).alias("forecast"),
    )


def forecast_backtest(series: DataFrame) -> DataFrame:
    """One-day-ahead MAPE and RMSE of naive, seasonal-naive and drift forecasts, ranked by MAPE."""
    d = _with_diffs(series)
    before = Window.orderBy("ist_day").rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("ist_day", "y", F.avg("d").over(before).alias("mean_d"), F.count("d").over(before).alias("n_d"))
    prev = series.select(F.date_add("ist_day", 1).alias("ist_day"), F.col("y").alias("y1"))
    week = series.select(F.date_add("ist_day", SEASON_DAYS).alias("ist_day"), F.col("y").alias("y7"))
    e = (
        d.join(prev, "ist_day").join(week, "ist_day")
        .where(F.col("n_d") >= 2)
        .select(
            "y",
            F.array(
                F.struct(F.lit("naive").alias("method"), F.col("y1").alias("pred")),
                F.struct(F.lit("seasonal_naive").alias("method"), F.col("y7").alias("pred")),
                F.struct(F.lit("drift").alias("method"), (F.col("y1") + F.col("mean_d")).alias("pred")),
            ).alias("preds"),
        )
        .select("y", F.explode("preds").alias("p"))
        .select("y", "p.method", "p.pred")
    )
    err = F.col("y") - F.col("pred")
    g = e.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_days"),
        (100 * F.avg(F.abs(err / F.col("y")))).alias("mape_pct"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
    rank = F.row_number().over(Window.orderBy("mape_pct", "method"))
    return g.select("method", "n_days", "mape_pct", "rmse", rank.cast("int").alias("rank"))


def route_forecast_drift(daily_index: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Drift forecast of each route's daily index with the route's own one-day-ahead backtest.

    The band is NULL for a route with a single daily change. A day is evaluated
    when the day before and the day a week before are present, two changes lie
    before it and its index is not 0; errors are NULL for a route without such
    days. All figures of a route come from one pass over its days.
    """
    days = daily_index.where(F.col("index_value").isNotNull()).select(
        *ROUTE, "ist_day", F.col("index_value").alias("y"), F.unix_date("ist_day").alias("t"))
    by_day = Window.partitionBy(*ROUTE).orderBy("t")
    changes = days.select(
        "*",
        (F.col("y") - F.lag("y").over(by_day)).alias("d"),
        F.max("y").over(by_day.rangeBetween(-1, -1)).alias("naive"),
        F.max("y").over(by_day.rangeBetween(-SEASON_DAYS, -SEASON_DAYS)).alias("seasonal_naive"),
    )
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    predicted = changes.select(
        "*",
        (F.col("naive") + F.avg("d").over(before)).alias("drift"),
        (F.col("naive").isNotNull() & F.col("seasonal_naive").isNotNull() & (F.col("y") != 0)
         & (F.count("d").over(before) >= 2)).alias("evaluated"),
    )
    errors = []
    for method in ("naive", "seasonal_naive", "drift"):
        miss = F.when(F.col("evaluated"), F.col("y") - F.col(method))
        share = F.when(F.col("evaluated"), F.abs(F.try_divide(miss, F.col("y"))))
        errors += [(100 * F.avg(share)).alias(f"{method}_mape_pct"), F.sqrt(F.avg(miss * miss)).alias(f"{method}_rmse")]
    routes = predicted.groupBy(*ROUTE).agg(
        F.max("ist_day").alias("last_day"),
        F.max_by("y", "t").alias("last_y"),
        F.avg("d").alias("change"),
        F.stddev_samp("d").alias("sigma"),
        F.count_if("evaluated").alias("n_days"),
        *errors,
    )
    ahead = routes.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    forecast = F.col("last_y") + F.col("h") * F.col("change")
    band = Z95 * F.col("sigma") * F.sqrt("h")
    return ahead.select(
        *ROUTE, "h", F.date_add("last_day", F.col("h")).alias("forecast_day"), forecast.alias("forecast"),
        (forecast - band).alias("low"), (forecast + band).alias("high"), "n_days",
        *[f"{m}_{e}" for m in ("naive", "seasonal_naive", "drift") for e in ("mape_pct", "rmse")],
    )
