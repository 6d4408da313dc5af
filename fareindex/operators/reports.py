"""Reporting aggregates over usable fares: statistics, shares, rankings, distributions.

Rankings and shares are computed on already-aggregated rows (one per airline
or route); totals that every row needs are scalar subqueries or windows over
those few rows, never a global window over observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.functions.columns import ist_local_time, route_label
from fareindex.operators.anomaly import route_positions
from fareindex.operators.clean import is_usable_lenient
from fareindex.schema import ROUTE

HISTOGRAM_BINS = 40


def _price() -> Column:
    return F.col("price").cast("double")


def _fare_stats(n_name: str = "n_obs") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(n_name),
        F.avg(_price()).alias("mean_price"),
        F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"),
    ]


def _with_airline(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("airline").isNotNull())


def _airline_route_sums(usable_rows: DataFrame) -> DataFrame:
    """Rows, price sum, min and max per (airline, route): the pre-aggregate behind airline figures."""
    return _with_airline(usable_rows).groupBy("airline", *ROUTE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_price()).alias("s"), F.min(_price()).alias("lo"),
        F.max(_price()).alias("hi"),
    )


def airline_stats(usable_rows: DataFrame) -> DataFrame:
    """Per airline: count, mean, min and max fare and distinct routes, busiest first.

    Rows are first reduced to one per (airline, route), so the distinct-route
    count is a plain count of those rows and no observation is duplicated
    for a distinct aggregate.
    """
    per = _airline_route_sums(usable_rows)
    return (
        per.groupBy("airline")
        .agg(
            F.sum("n").alias("n_obs"),
            (F.sum("s") / F.sum("n")).alias("mean_price"),
            F.min("lo").alias("min_price"),
            F.max("hi").alias("max_price"),
            F.count(F.lit(1)).alias("n_routes"),
        )
        .orderBy(F.desc("n_obs"), "airline")
    )


def airline_stats_rounded(usable_rows: DataFrame) -> DataFrame:
    """Airline statistics with every price figure rounded to whole rupees, halves to even."""
    s = airline_stats(usable_rows)
    return s.select(
        "airline",
        "n_obs",
        *[F.bround(c, 0).alias(c) for c in ("mean_price", "min_price", "max_price")],
        "n_routes",
    ).orderBy(F.desc("n_obs"), "airline")


def airline_fare_range(usable_rows: DataFrame) -> DataFrame:
    """Mean, lowest and highest fare per airline."""
    return _with_airline(usable_rows).groupBy("airline").agg(*_fare_stats()).drop("n_obs")


def route_airline_stats(usable_rows: DataFrame) -> DataFrame:
    """Fare statistics of each airline within each route."""
    return _with_airline(usable_rows).groupBy(*ROUTE, "airline").agg(*_fare_stats())


def route_airline_breakdown(usable_rows: DataFrame) -> DataFrame:
    """Mean fare and count per route and airline."""
    return (
        _with_airline(usable_rows)
        .groupBy(*ROUTE, "airline")
        .agg(F.avg(_price()).alias("mean_price"), F.count(F.lit(1)).alias("n_obs"))
    )


def window_fares(usable_rows: DataFrame) -> DataFrame:
    """Mean, lowest and highest fare per booking window (bands' -1 is a window of its own)."""
    return (
        usable_rows.where(F.col("booking_window_days").isNotNull())
        .groupBy("booking_window_days")
        .agg(*_fare_stats())
    )


def window_tier_fares(usable_rows: DataFrame) -> DataFrame:
    """Mean fare per positive booking window and source tier."""
    return (
        usable_rows.where(F.col("booking_window_days") > 0)
        .groupBy("booking_window_days", "source_tier")
        .agg(F.avg(_price()).alias("mean_price"), F.count(F.lit(1)).alias("n_obs"))
    )


def fare_mean_median(usable_rows: DataFrame) -> DataFrame:
    """Count, mean and exact median of usable fares.

    Prices are first counted per distinct value (combined map-side), and the
    median is taken over that histogram with frequencies, so the final step
    sees one row per distinct price rather than every observation.
    """
    hist = usable_rows.groupBy(_price().alias("p")).agg(F.count(F.lit(1)).alias("c"))
    return hist.agg(
        F.sum("c").cast("bigint").alias("n_obs"),
        F.try_divide(F.sum(F.col("p") * F.col("c")), F.sum("c")).alias("mean_price"),
        F.percentile(F.col("p"), F.lit(0.5), F.col("c")).alias("median_price"),
    )


def fare_median_approx(usable_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per route (relative rank error about 1/accuracy), exact counts."""
    q = F.percentile_approx(_price(), [0.25, 0.5, 0.75], accuracy)
    g = usable_rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n_obs"), q.alias("q"))
    return g.select(*ROUTE, "n_obs", *[g["q"][i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def fare_histogram(usable_rows: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the lowest to the highest fare.

    The bounds are scalar subqueries; every bin is present, the maximum falls
    in the last bin, and with one distinct price every row is in bin 0.
    """
    spark = usable_rows.sparkSession
    bounds = usable_rows.agg(F.min(_price()).alias("lo"), F.max(_price()).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / bins
    b = F.when(width > 0, F.least(F.floor((_price() - lo) / width), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = usable_rows.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .where(lo.isNotNull())
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        )
    )


def airline_share(usable_rows: DataFrame) -> DataFrame:
    """Each airline's share of usable observations (airlines with text only)."""
    g = _with_airline(usable_rows).groupBy("airline").agg(F.count(F.lit(1)).alias("n_obs"))
    total = g.select(F.sum("n_obs")).scalar()
    return g.select("airline", "n_obs", (F.col("n_obs") / total).alias("share"))


def route_airline_share(usable_rows: DataFrame) -> DataFrame:
    """Each airline's share of observations within its route (on route x airline rows)."""
    g = _with_airline(usable_rows).groupBy(*ROUTE, "airline").agg(F.count(F.lit(1)).alias("n_obs"))
    w = Window.partitionBy(*ROUTE)
    return g.select("*", (F.col("n_obs") / F.sum("n_obs").over(w)).alias("share"))


def route_hierarchy(usable_rows: DataFrame) -> DataFrame:
    """Route -> airline tree of counts and mean fares with each node's share of its parent.

    Rows are reduced to one per (route, airline) first; one grouping-sets
    aggregation over those yields both levels, and shares are computed on the
    aggregated nodes.
    """
    pairs = _with_airline(usable_rows).groupBy(route_label().alias("route"), "airline").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_price()).alias("s"))
    g = pairs.groupingSets([["route"], ["route", "airline"]], "route", "airline").agg(
        F.sum("n").alias("n_obs"),
        (F.sum("s") / F.sum("n")).alias("mean_price"),
        F.grouping_id().alias("level"),
    )
    is_route = F.col("level") == 1
    w = Window.partitionBy("route")
    route_n = F.max(F.when(is_route, F.col("n_obs"))).over(w)
    total = g.where(is_route).select(F.sum("n_obs")).scalar()
    return g.select(
        F.when(is_route, F.col("route")).otherwise(F.col("airline")).alias("label"),
        F.when(is_route, F.lit("")).otherwise(F.col("route")).alias("parent"),
        "n_obs",
        "mean_price",
        F.when(is_route, F.col("n_obs") / total).otherwise(F.col("n_obs") / route_n).alias("share"),
    )


def _airline_counts(usable_rows: DataFrame) -> DataFrame:
    return _with_airline(usable_rows).groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg(_price()).alias("mean_price")
    )


def airline_rank(usable_rows: DataFrame) -> DataFrame:
    """Airline positions by count, with mean fare min-max scaled (range floored at 1)."""
    g = _airline_counts(usable_rows)
    lo = g.select(F.min("mean_price")).scalar()
    hi = g.select(F.max("mean_price")).scalar()
    rank = F.row_number().over(Window.orderBy(F.desc("n_obs"), "airline"))
    return g.select(
        "airline",
        rank.cast("int").alias("rank"),
        "n_obs",
        "mean_price",
        ((F.col("mean_price") - lo) / F.greatest(hi - lo, F.lit(1.0))).alias("scaled_fare"),
    )


def top_airlines(usable_rows: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` airlines with the most usable observations, ranked."""
    g = _airline_counts(usable_rows).orderBy(F.desc("n_obs"), "airline").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_obs"), "airline"))
    return g.select(rank.cast("int").alias("rank"), "airline", "n_obs", "mean_price")


def top_airlines_by_fare(usable_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest airlines, positioned by mean fare."""
    g = _airline_counts(usable_rows).orderBy(F.desc("n_obs"), "airline").limit(k)
    pos = F.row_number().over(Window.orderBy("mean_price", "airline"))
    return g.select(pos.cast("int").alias("pos"), "airline", "n_obs", "mean_price")


def distinct_routes(usable_rows: DataFrame) -> DataFrame:
    """Routes that have usable fares, with their display label, sorted by label."""
    return usable_rows.select(*ROUTE).distinct().select(*ROUTE, route_label().alias("route")).orderBy("route")


def route_fares(usable_rows: DataFrame, origin: str, destination: str) -> DataFrame:
    """Time-ordered usable fares of one route, numbered from 1.

    Numbering uses per-hour positions (see
    :func:`fareindex.operators.anomaly.route_positions`), so a busy route is
    not numbered in one task; the final order is a distributed sort.
    """
    rows = usable_rows.where((F.col("origin") == origin) & (F.col("destination") == destination))
    numbered = route_positions(rows)
    return numbered.select(
        "id", F.col("pos").cast("bigint").alias("seq"), "observed_at_utc", "airline", "price",
        "booking_window_days", "source_tier",
    ).orderBy("seq")


def most_recent(rows: DataFrame, n: int, ts: str = "observed_at_utc", tie: str = "id") -> DataFrame:
    """The ``n`` rows with the greatest ``(ts, tie)``.

    An ordered take sends up to ``n`` rows from every partition to one task.
    Rows are therefore first counted per UTC day (one row per day); the latest
    day from which at least ``n`` rows remain bounds a filter, and the ordered
    take runs only on the rows of those last days. The filter compares the time
    itself, so a Parquet scan skips whatever is older.
    """
    days = rows.groupBy(F.to_date(ts).alias("d")).agg(F.count(F.lit(1)).alias("c"))
    from_end = Window.orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = days.select("d", F.sum("c").over(from_end).alias("cum")).where(F.col("cum") >= n)
    everything = F.lit("0001-01-01").cast("timestamp")  # with fewer rows than asked for
    cutoff = enough.agg(F.coalesce(F.max("d").cast("timestamp"), everything)).scalar()
    recent = rows.where((F.col(ts) >= cutoff) | F.col(ts).isNull())
    return recent.orderBy(F.desc(ts), F.desc(tie)).limit(n)


def recent_fares(usable_rows: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent usable fares with IST time and route label."""
    top = most_recent(usable_rows, n)
    return top.select(
        "id",
        ist_local_time().alias("observed_at_ist"),
        route_label().alias("route"),
        "source_tier",
        "airline",
        "price",
        "booking_window_days",
    )


def unknown_codes(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Airport codes used as origin or destination that the city dimension lacks.

    A row with the same unknown code at both ends counts once. Rows are
    counted per route first, so only one row per route is exploded.
    """
    routes = observations.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"))
    codes = routes.select(F.explode(F.array_distinct(F.array(*ROUTE))).alias("code"), "n")
    known = cities.select("code")
    return codes.join(known, "code", "left_anti").groupBy("code").agg(F.sum("n").alias("n_rows"))


def headline_kpis(usable_rows: DataFrame, latest_index: DataFrame) -> DataFrame:
    """Usable rows, distinct routes and airlines, and the mean latest stored index (100 if none)."""
    mean_idx = latest_index.select(F.coalesce(F.avg("index_value"), F.lit(100.0))).scalar()
    per = usable_rows.groupBy(*ROUTE, "airline").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_obs"),
        F.count_distinct("origin", "destination").alias("n_routes"),
        F.count_distinct("airline").alias("n_airlines"),
    ).select("*", mean_idx.alias("mean_latest_index"))


def usable_count(flagged: DataFrame) -> DataFrame:
    """Rows the serving layer treats as usable (NULL flags count as not flagged)."""
    return flagged.agg(F.count_if(is_usable_lenient()).alias("n_usable"))


def platform_avg(latest_fares: DataFrame) -> DataFrame:
    """Mean price per airline over served fares, rounded half up, highest first."""
    return (
        latest_fares.groupBy("airline")
        .agg(F.floor(F.avg(_price()) + 0.5).cast("bigint").alias("avg_price"))
        .orderBy(F.desc("avg_price"), F.asc_nulls_first("airline"))
    )


def fare_volatility(usable_rows: DataFrame) -> DataFrame:
    """Per route and UTC month: rows, mean fare, sample deviation and coefficient of variation.

    A steadier companion to the z-score scans: a route whose fares spread
    widely within a month has a high coefficient (deviation / mean). It is
    NULL with fewer than two rows or a zero mean.
    """
    month = F.trunc(F.to_date("observed_at_utc"), "month")
    g = usable_rows.groupBy(*ROUTE, month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg(_price()).alias("mean_price"),
        F.stddev_samp(_price()).alias("std_price"),
    )
    return g.select("*", F.try_divide(F.col("std_price"), F.nullif(F.col("mean_price"), F.lit(0.0))).alias("cv"))


def carrier_share_trend(usable_rows: DataFrame) -> DataFrame:
    """Per route and UTC month, each airline's observations and share of the route's month.

    Shows how the carrier mix behind a route's index moves; shares are taken
    on the aggregated (route, month, airline) rows.
    """
    month = F.trunc(F.to_date("observed_at_utc"), "month")
    g = _with_airline(usable_rows).groupBy(*ROUTE, month.alias("month"), "airline").agg(
        F.count(F.lit(1)).alias("n_obs"))
    w = Window.partitionBy(*ROUTE, "month")
    return g.select("*", (F.col("n_obs") / F.sum("n_obs").over(w)).alias("share"))
