"""Price index family.

All indices start from pre-aggregated daily sums, one row per (key, day), so
the heavy work is a map-side-combined aggregation and everything after it
runs on a table whose size is bounded by keys x calendar days, not by rows.
Base-day and latest-day figures are taken with ``min_by``/``max_by`` over
that table, which avoids joining the rows back to their own base day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.functions.columns import ist_day, utc_day
from fareindex.schema import ROUTE, WINDOW_WEIGHTS

INDEX_DECIMALS = 4
DAILY_INDEX_DECIMALS = 2
CPI_DECIMALS = 2


def _price() -> Column:
    return F.col("price").cast("double")


def daily_sums(rows: DataFrame, keys: list[str], day: Column, value: Column | None = None) -> DataFrame:
    """``(keys, day, s, n)``: sum and count of ``value`` (default price) per key and day."""
    value = _price() if value is None else value
    return rows.groupBy(*keys, day.alias("day")).agg(F.sum(value).alias("s"), F.count(value).alias("n"))


def index_from_daily(daily: DataFrame, keys: list[str], geometric: bool = False,
                     decimals: int = INDEX_DECIMALS) -> DataFrame:
    """Base-period index from daily sums ``(keys, day, s, n)``; see :func:`base_period_index`.

    Daily sums are additive, so they can be kept per partition of the input
    and re-summed here, which lets a stream refresh the index from a small
    sums table instead of rescanning rows.
    """
    per_key = daily.groupBy(*keys).agg(
        F.min("day").alias("base_period"),
        F.min_by(F.struct("s", "n"), F.col("day")).alias("base"),
        F.sum("s").alias("total_s"),
        F.sum("n").alias("n_observations"),
    )
    base_mean = per_key["base"]["s"] / per_key["base"]["n"]
    current = per_key["total_s"] / per_key["n_observations"]
    if geometric:
        base_mean, current = F.exp(base_mean), F.exp(current)
    return per_key.where(base_mean != 0).select(
        *keys,
        "base_period",
        F.round(F.try_divide(100 * current, base_mean), decimals).alias("index_value"),
        current.alias("current_mean"),
        F.col("n_observations").cast("bigint").alias("n_observations"),
    )


def base_period_index(rows: DataFrame, keys: list[str], day: Column | None = None, geometric: bool = False,
                      decimals: int = INDEX_DECIMALS) -> DataFrame:
    """Index of each key's mean price against the mean of its earliest day.

    ``base_period`` is the earliest day (UTC calendar by default); the base is
    the mean price on it; the current level is the mean over all rows of the
    key, base day included. ``index_value = 100 * current / base``, rounded.
    Keys whose base is 0 (or undefined) are absent. With ``geometric`` both
    means are geometric (Jevons elementary index) and rows with price <= 0 are
    dropped first.

    Returns ``keys, base_period, index_value, current_mean, n_observations``.
    """
    day = utc_day() if day is None else day
    if geometric:
        rows = rows.where(F.col("price") > 0)
        value = F.ln(_price())
    else:
        value = _price()
    return index_from_daily(daily_sums(rows, keys, day, value), keys, geometric, decimals)


def stamp_run(index_rows: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Route index rows in stored order, stamped with the run instant."""
    return index_rows.select(
        "origin",
        "destination",
        F.lit(batch_time).cast("timestamp").alias("computed_at_utc"),
        "base_period",
        "index_value",
        "n_observations",
    )


CALENDARS = {"utc": utc_day, "ist": ist_day}


def route_index(usable_rows: DataFrame, batch_time: dt.datetime, calendar: str = "utc") -> DataFrame:
    """Route index rows of one run, stamped with the run instant.

    ``calendar`` chooses the day the base period is taken on: ``utc`` (the
    stored index) or ``ist`` (the Indian calendar the dashboards use).
    """
    if calendar not in CALENDARS:
        raise ValueError(f"unknown calendar {calendar!r}; choose one of {sorted(CALENDARS)}")
    return stamp_run(base_period_index(usable_rows, ROUTE, day=CALENDARS[calendar]()), batch_time)


def route_index_without_bands(usable_rows: DataFrame) -> DataFrame:
    """Route index over transacted prices only (published bands removed; NULL is not a band)."""
    rows = usable_rows.where(~F.coalesce(F.col("is_price_band"), F.lit(False)))
    return base_period_index(rows, ROUTE).drop("current_mean")


def route_index_jevons(usable_rows: DataFrame) -> DataFrame:
    """Route index with geometric means in place of arithmetic means."""
    return base_period_index(usable_rows, ROUTE, geometric=True).drop("current_mean")


def daily_route_fare(usable_rows: DataFrame) -> DataFrame:
    """Mean fare and row count per route and IST calendar day that has rows."""
    d = daily_sums(usable_rows, ROUTE, ist_day())
    return d.select(*ROUTE, F.col("day").alias("ist_day"), (F.col("s") / F.col("n")).alias("mean_price"),
                    F.col("n").alias("n_obs"))


def daily_route_index(usable_rows: DataFrame) -> DataFrame:
    """Each IST day's mean fare against the route's first day, routes with two or more days.

    The window runs over the daily table (one row per route and day), not over rows.
    """
    d = daily_route_fare(usable_rows)
    w = Window.partitionBy(*ROUTE)
    first_mean = F.min_by("mean_price", "ist_day").over(w)
    days = F.count(F.lit(1)).over(w)
    return (
        d.select("*", first_mean.alias("first_mean"), days.alias("n_days"))
        .where(F.col("n_days") >= 2)
        .select(
            *ROUTE,
            "ist_day",
            F.round(F.try_divide(100 * F.col("mean_price"), F.col("first_mean")), DAILY_INDEX_DECIMALS).alias(
                "index_value"
            ),
            F.col("n_obs").alias("n_observations"),
        )
    )


def point_to_point(usable_rows: DataFrame) -> DataFrame:
    """Per route: mean fare on the earliest and latest IST days and their ratio (unrounded).

    Routes whose base-day mean is not positive are absent.
    """
    d = daily_sums(usable_rows, ROUTE, ist_day())
    per = d.groupBy(*ROUTE).agg(
        F.min("day").alias("base_day"),
        F.max("day").alias("latest_day"),
        F.min_by(F.struct("s", "n"), F.col("day")).alias("b"),
        F.max_by(F.struct("s", "n"), F.col("day")).alias("c"),
        F.sum("n").alias("n_obs"),
    )
    base = per["b"]["s"] / per["b"]["n"]
    cur = per["c"]["s"] / per["c"]["n"]
    return per.where(base > 0).select(
        *ROUTE,
        "base_day",
        "latest_day",
        base.alias("base_fare"),
        cur.alias("current_fare"),
        (100 * cur / base).alias("cpi"),
        F.col("n_obs").cast("bigint").alias("n_obs"),
    )


def route_cpi_latest(usable_rows: DataFrame) -> DataFrame:
    """Point-to-point route index with both days and fares, rounded to 2 decimals."""
    p = point_to_point(usable_rows)
    return p.select(
        *ROUTE,
        "base_day",
        "latest_day",
        F.round("base_fare", CPI_DECIMALS).alias("base_fare"),
        F.round("current_fare", CPI_DECIMALS).alias("current_fare"),
        F.round("cpi", CPI_DECIMALS).alias("cpi"),
        "n_obs",
    )


def national_cpi_weighted(usable_rows: DataFrame) -> DataFrame:
    """Route point-to-point indices averaged with route observation counts as weights."""
    p = point_to_point(usable_rows)
    return p.agg(
        F.try_divide(F.sum(F.col("cpi") * F.col("n_obs")), F.sum("n_obs")).alias("national_cpi"),
        F.count(F.lit(1)).alias("n_routes"),
        F.coalesce(F.sum("n_obs"), F.lit(0)).cast("bigint").alias("n_obs"),
    )


def inflation_signal(usable_rows: DataFrame, dead_band: float = 0.01) -> DataFrame:
    """Inflation / deflation / stable per route and for the nation (``ALL``)."""
    p = point_to_point(usable_rows)
    national = p.agg(
        F.lit("ALL").alias("origin"),
        F.lit("ALL").alias("destination"),
        F.try_divide(F.sum(F.col("cpi") * F.col("n_obs")), F.sum("n_obs")).alias("cpi"),
    ).where(F.col("cpi").isNotNull())
    both = p.select(*ROUTE, "cpi").unionByName(national)
    delta = F.col("cpi") - 100
    return both.select(
        *ROUTE,
        "cpi",
        delta.alias("delta"),
        F.when(delta > dead_band, "inflation").when(delta < -dead_band, "deflation").otherwise("stable").alias(
            "signal"
        ),
    )


def national_daily_series(daily_index: DataFrame) -> DataFrame:
    """National index per IST day: daily route indices weighted by daily row counts."""
    return daily_index.groupBy("ist_day").agg(
        (F.sum(F.col("index_value") * F.col("n_observations")) / F.sum("n_observations")).alias("national_index"),
        F.count(F.lit(1)).alias("n_routes"),
    )


def national_trend(daily_index: DataFrame, days: int = 14) -> DataFrame:
    """National daily index over the trailing ``days`` calendar days ending at the latest day."""
    series = national_daily_series(daily_index)
    latest = series.select(F.max("ist_day")).scalar()
    return series.where(F.col("ist_day") > F.date_sub(latest, days))


def window_subindex(usable_rows: DataFrame) -> DataFrame:
    """The route index formula per booking window (> 0 days), with route-day cells behind it."""
    rows = usable_rows.where(F.col("booking_window_days") > 0)
    cells = rows.groupBy("booking_window_days", *ROUTE, utc_day().alias("day")).agg(
        F.sum(_price()).alias("s"), F.count(F.lit(1)).alias("n")
    )
    daily = cells.groupBy("booking_window_days", "day").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("cells")
    )
    per = daily.groupBy("booking_window_days").agg(
        F.min("day").alias("base_period"),
        F.min_by(F.struct("s", "n"), F.col("day")).alias("b"),
        F.sum("s").alias("total_s"),
        F.sum("n").alias("n_obs"),
        F.sum("cells").alias("cells"),
    )
    base = per["b"]["s"] / per["b"]["n"]
    current = per["total_s"] / per["n_obs"]
    return per.where(base != 0).select(
        "booking_window_days",
        "base_period",
        F.round(100 * current / base, INDEX_DECIMALS).alias("index_value"),
        current.alias("mean_price"),
        F.col("cells").cast("bigint").alias("cells"),
        F.col("n_obs").cast("bigint").alias("n_obs"),
    )


def window_weights(spark) -> DataFrame:
    """The fixed composite weights per booking window, as a five-row table."""
    return spark.createDataFrame(list(WINDOW_WEIGHTS), "booking_window_days int, weight double")


def window_composite(subindex: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted mean of window sub-indices over the weighted windows present."""
    j = subindex.join(F.broadcast(weights), "booking_window_days")
    return j.agg(
        F.try_divide(F.sum(F.col("weight") * F.col("index_value")), F.sum("weight")).alias("composite"),
        F.count(F.lit(1)).cast("int").alias("n_windows"),
    )


def yield_curve(usable_rows: DataFrame, base_window: int = 15) -> DataFrame:
    """Fare level per booking window relative to the base window, matched within routes."""
    per = (
        usable_rows.where(F.col("booking_window_days") > 0)
        .groupBy(*ROUTE, "booking_window_days")
        .agg(F.avg(_price()).alias("m"), F.count(F.lit(1)).alias("n"))
    )
    base = per.where(F.col("booking_window_days") == base_window).select(*ROUTE, F.col("m").alias("m_base"))
    ratio = F.try_divide(100 * F.col("m"), F.col("m_base"))
    return (
        per.join(base, ROUTE)
        .groupBy("booking_window_days")
        .agg(
            F.try_divide(F.sum(ratio * F.col("n")), F.sum("n")).alias("yield_pct"),
            F.count(F.lit(1)).alias("n_routes"),
            F.sum("n").cast("bigint").alias("n_obs"),
        )
    )


def _with_overall_mean(groups: DataFrame) -> DataFrame:
    """Adds ``overall`` = mean price over all groups' rows (groups carry ``s`` and ``n``).

    ``groups`` is already aggregated to a handful of rows (weekdays, quarters).
    """
    w = Window.partitionBy()
    return groups.withColumn("overall", F.sum("s").over(w) / F.sum("n").over(w))


def dow_multiplier(usable_rows: DataFrame) -> DataFrame:
    """Mean fare by departure weekday (1 = Monday) against the overall mean, in percent."""
    g = (
        usable_rows.where(F.col("departure_date").isNotNull())
        .groupBy((F.weekday("departure_date") + 1).alias("dow"))
        .agg(F.sum(_price()).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    g = _with_overall_mean(g)
    mean = F.col("s") / F.col("n")
    return g.select(
        F.col("dow").cast("int").alias("dow"),
        mean.alias("mean_price"),
        F.col("n").alias("n_obs"),
        (100 * mean / F.col("overall")).alias("multiplier_pct"),
    )


def anova_f_dow(usable_rows: DataFrame) -> DataFrame:
    """One-way ANOVA of fares across departure weekdays.

    Within-group sums of squares come from each group's sample variance
    (a numerically stable aggregate), not from sums of squares of raw prices.
    """
    g = (
        usable_rows.where(F.col("departure_date").isNotNull())
        .groupBy(F.weekday("departure_date").alias("dow"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_price()).alias("mean"),
            F.coalesce(F.var_samp(_price()), F.lit(0.0)).alias("var"),
        )
    )
    w = Window.partitionBy()
    g = g.withColumn("grand", F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w))
    s = g.agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"),
        F.sum((F.col("n") - 1) * F.col("var")).alias("ssw"),
    )
    df_b = F.col("k") - 1
    df_w = F.col("n") - F.col("k")
    f_stat = F.try_divide(F.try_divide(F.col("ssb"), df_b), F.try_divide(F.col("ssw"), df_w))
    return s.select(
        "k", "n", df_b.cast("int").alias("df_between"), df_w.cast("bigint").alias("df_within"),
        f_stat.alias("f_stat"),
    )


def seasonal_factor(usable_rows: DataFrame) -> DataFrame:
    """Mean fare per calendar quarter (UTC) against the mean of all rows."""
    g = usable_rows.groupBy(
        F.year("observed_at_utc").alias("year"), F.quarter("observed_at_utc").alias("quarter")
    ).agg(F.sum(_price()).alias("s"), F.count(F.lit(1)).alias("n"))
    g = _with_overall_mean(g)
    mean = F.col("s") / F.col("n")
    return g.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        mean.alias("mean_price"),
        F.col("n").alias("n_obs"),
        (mean / F.col("overall")).alias("factor"),
    )


def national_chained_index(usable_rows: DataFrame) -> DataFrame:
    """Monthly national index chained from month-to-month links.

    A month's link is the mean of route price relatives (the route's mean
    fare this month over last month), weighted by last month's observations,
    over routes present in both months. Links are multiplied up from 100 at
    the first month; a month without any such route keeps the level before
    it (its link is NULL). Everything after the first aggregation runs on
    one row per route and month.
    """
    month = F.trunc(F.to_date("observed_at_utc"), "month")
    monthly = usable_rows.groupBy(*ROUTE, month.alias("month")).agg(
        F.avg(_price()).alias("m"), F.count(F.lit(1)).alias("n"))
    before = monthly.select(*ROUTE, F.add_months("month", 1).alias("month"), F.col("m").alias("m_prev"),
                            F.col("n").alias("n_prev"))
    relatives = monthly.join(before, [*ROUTE, "month"]).where(F.col("m_prev") > 0)
    links = relatives.groupBy("month").agg(
        (F.sum(F.col("n_prev") * F.col("m") / F.col("m_prev")) / F.sum("n_prev")).alias("link"),
        F.count(F.lit(1)).alias("n_routes"),
    )
    months = monthly.select("month").distinct().join(links, "month", "left")
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = 100 * F.exp(F.sum(F.ln(F.coalesce(F.col("link"), F.lit(1.0)))).over(running))
    return months.select(
        "month", "link", level.alias("index_value"), F.coalesce(F.col("n_routes"), F.lit(0)).alias("n_routes"))


# Index runs are scheduled at 00:30 and 12:30 UTC (06:00 and 18:00 in India).
RUN_SPACING_MICROS = 12 * 3600 * 10**6
FIRST_RUN_MICROS = 30 * 60 * 10**6


def next_run(ts: str = "observed_at_utc") -> Column:
    """The first scheduled run at or after ``ts``."""
    past = F.unix_micros(F.col(ts)) - FIRST_RUN_MICROS
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.pmod(-past, F.lit(RUN_SPACING_MICROS)))


def index_at_runs(usable_rows: DataFrame) -> DataFrame:
    """The route index as every scheduled run would have given it from the rows observed up to that run.

    Rows are first summed per route, run and day; running sums over that table
    give each run's figures, and a route without new rows repeats its last
    ones until the overall last run. The base day can still be filling up at a
    route's first runs, so its sums run along too.
    """
    sums = usable_rows.groupBy(*ROUTE, next_run().alias("run"), utc_day().alias("day")).agg(
        F.sum(_price()).alias("s"), F.count(F.lit(1)).alias("n"))
    base = F.col("day") == F.col("base_period")
    per_run = (
        sums.withColumn("base_period", F.min("day").over(Window.partitionBy(*ROUTE)))
        .groupBy(*ROUTE, "base_period", "run")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"),
             F.sum(F.when(base, F.col("s"))).alias("base_s"), F.sum(F.when(base, F.col("n"))).alias("base_n"))
    )
    in_order = Window.partitionBy(*ROUTE).orderBy("run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spacing = F.expr("interval 12 hours")
    last_run = sums.select(F.max("run")).scalar()
    until = F.coalesce(F.lead("run").over(in_order) - spacing, last_run)
    totals = per_run.select(
        *ROUTE, "base_period", "run", until.alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("s", "n", "base_s", "base_n")])
    base_mean = F.col("base_s") / F.col("base_n")
    return totals.where(base_mean != 0).select(
        F.explode(F.sequence("run", "until", spacing)).alias("computed_at_utc"),
        *ROUTE,
        "base_period",
        F.round(100 * (F.col("s") / F.col("n")) / base_mean, INDEX_DECIMALS).alias("index_value"),
        F.col("n").alias("n_observations"),
    )


def monthly_basket_index(usable_rows: DataFrame) -> DataFrame:
    """Monthly fixed-basket (Laspeyres) index per route and for the nation (``ALL``), first month = 100.

    The basket holds every (route, booking window) with rows in the first
    month, weighted by their number. A month without rows of an entry keeps the
    entry's last price (``n_carried`` counts those). ``contribution`` is the
    route's part of the nation's change on the month before, in percent.
    ``n_observations`` counts the rows of the basket's entries in the month.
    """
    entry = [*ROUTE, "booking_window_days"]
    cells = usable_rows.where(F.col("booking_window_days") > 0).groupBy(
        *entry, F.trunc(F.to_date("observed_at_utc"), "month").alias("observed")
    ).agg(F.avg(_price()).alias("p"), F.count(F.lit(1)).alias("n"))
    months = cells.select(F.min("observed").alias("first"), F.max("observed").alias("last"))
    first_month, last_month = months.select("first").scalar(), months.select("last").scalar()
    in_order = Window.partitionBy(*entry).orderBy("observed")
    until = F.coalesce(F.add_months(F.lead("observed").over(in_order), -1), last_month)
    prices = (
        cells.select("*", until.alias("until"), F.first("observed").over(in_order).alias("since"),
                     F.first("n").over(in_order).alias("q"))
        .where(F.col("since") == first_month)
        .select("*", F.explode(F.sequence("observed", "until", F.expr("interval 1 month"))).alias("month"))
    )
    carried = F.col("month") != F.col("observed")
    routes = prices.groupBy("month", *ROUTE).agg(
        F.sum(F.col("q") * F.col("p")).alias("v"),
        F.sum(F.when(carried, 0).otherwise(F.col("n"))).cast("bigint").alias("n_observations"),
        F.count_if(carried).alias("n_carried"),
    )
    nation = routes.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("v", "n_observations", "n_carried")]
    ).select("month", F.lit("ALL").alias("origin"), F.lit("ALL").alias("destination"), "v", "n_observations", "n_carried")
    before = nation.select(F.add_months("month", 1).alias("month"), F.col("v").alias("nation_before"))
    by_month = Window.partitionBy(*ROUTE).orderBy("month")
    change = F.col("v") - F.lag("v").over(by_month)
    return routes.unionByName(nation).join(before, "month", "left").select(
        "month",
        *ROUTE,
        F.round(F.try_divide(100 * F.col("v"), F.first("v").over(by_month)), INDEX_DECIMALS).alias("index_value"),
        F.round(F.try_divide(100 * change, F.col("nation_before")), INDEX_DECIMALS).alias("contribution"),
        "n_observations",
        "n_carried",
    )
