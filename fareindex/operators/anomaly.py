"""Price anomaly scans: rolling z per route, static z per route, detector probe.

Rolling z plan. A route's rows are ordered by ``(observed_at_utc, id)`` and
each row is compared with the mean and sample deviation of itself and up to
nine preceding rows. A window partitioned by route alone would put a hot
route in one task, so the scan runs in two bounded steps:

1. Position: rows are numbered within (route, UTC hour), and a per-hour
   count table (one row per route and hour) gives each hour's offset, so
   every row gets its position ``p`` in the route. The hour bounds the
   numbering step by what one route collects in an hour.
2. Blocks: positions are cut into blocks of ``block_rows``; the last nine rows
   of each block are also copied into the next block as context. The rolling
   window then runs per (route, block) and only the block's own rows are
   kept. Because a frame never reaches more than nine rows back, the result
   equals one window over the whole route.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareindex.functions.columns import route_label
from fareindex.operators.iforest import iforest_flags
from fareindex.schema import ROUTE

ROLLING_ROWS = 10
MIN_ROLLING_PRICES = 3
ROLLING_Z_THRESHOLD = 2.5
STATIC_Z_THRESHOLD = 2.0
STATIC_HITS_PER_ROUTE = 2
PROBE_MULTIPLIER = 5.0
PROBE_SOURCE_DETAIL = "SYNTHETIC_TEST_ROW_NOT_REAL"
DEFAULT_BLOCK_ROWS = 500_000


def route_positions(rows: DataFrame, bucket: Column | None = None,
                    order: Sequence[str] = ("observed_at_utc", "id")) -> DataFrame:
    """Adds ``pos``: 1-based position of each row in its route by the columns of ``order``.

    Rows are numbered within (route, ``bucket``), where buckets follow the
    order (UTC hours unless given); the offsets of the buckets come from a
    count table with one row per route and bucket.
    """
    rows = rows.withColumn("_bucket", F.date_trunc("hour", "observed_at_utc") if bucket is None else bucket)
    counts = rows.groupBy(*ROUTE, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*ROUTE).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*ROUTE, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_bucket = F.row_number().over(Window.partitionBy(*ROUTE, "_bucket").orderBy(*order))
    return (
        rows.withColumn("_rn", in_bucket)
        .join(offsets, [*ROUTE, "_bucket"])
        .withColumn("pos", F.col("_offset") + F.col("_rn"))
        .drop("_bucket", "_rn", "_offset")
    )


def rolling_stats(rows: DataFrame, value: str = "price_d", window_rows: int = ROLLING_ROWS,
                  block_rows: int = DEFAULT_BLOCK_ROWS, bucket: Column | None = None,
                  order: Sequence[str] = ("observed_at_utc", "id")) -> DataFrame:
    """Adds ``roll_n``, ``roll_mean``, ``roll_std`` over each row and its preceding ``window_rows - 1`` rows.

    ``bucket`` and ``order`` are those of :func:`route_positions`.
    """
    carry = window_rows - 1
    if block_rows <= carry:
        raise ValueError("block_rows must exceed the rolling window")
    positioned = route_positions(rows, bucket, order)
    block = F.floor((F.col("pos") - 1) / block_rows)
    in_tail = ((F.col("pos") - 1) % block_rows) >= (block_rows - carry)
    copies = F.when(
        in_tail,
        F.array(F.struct(block.alias("b"), F.lit(False).alias("c")), F.struct((block + 1).alias("b"), F.lit(True).alias("c"))),
    ).otherwise(F.array(F.struct(block.alias("b"), F.lit(False).alias("c"))))
    exploded = positioned.withColumn("_copy", F.explode(copies)).select(
        "*", F.col("_copy.b").alias("_block"), F.col("_copy.c").alias("_context")
    ).drop("_copy")
    w = Window.partitionBy(*ROUTE, "_block").orderBy("pos").rowsBetween(-carry, 0)
    v = F.col(value)
    return (
        exploded.select(
            "*",
            F.count(v).over(w).alias("roll_n"),
            F.avg(v).over(w).alias("roll_mean"),
            F.stddev_samp(v).over(w).alias("roll_std"),
        )
        .where(~F.col("_context"))
        .drop("_block", "_context")
    )


def rolling_z(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, bucket: Column | None = None,
              order: Sequence[str] = ("observed_at_utc", "id")) -> DataFrame:
    """Adds ``z`` = (price - rolling mean) / rolling sample std, NULL with < 3 prices or zero std."""
    r = rolling_stats(rows.withColumn("price_d", F.col("price").cast("double")), block_rows=block_rows,
                      bucket=bucket, order=order)
    z = F.when(
        F.col("roll_n") >= MIN_ROLLING_PRICES,
        F.try_divide(F.col("price_d") - F.col("roll_mean"), F.col("roll_std")),
    )
    return r.withColumn("z", z)


def rolling_z_alerts(usable_rows: DataFrame, threshold: float = ROLLING_Z_THRESHOLD,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One alert per usable row whose rolling |z| exceeds ``threshold``.

    A row is inside its own window, so |z| <= (n-1)/sqrt(n): no alert can
    fire before a route's ninth row at the default threshold.
    """
    rows = usable_rows.select("id", *ROUTE, "price", "source_detail", "observed_at_utc")
    z = rolling_z(rows, block_rows=block_rows)
    return z.where(F.abs("z") > threshold).select(
        "id", *ROUTE, F.col("price_d").alias("price"), "source_detail", "observed_at_utc", "z"
    )


def probe_row(usable_rows: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """A synthetic extreme row: the last usable row by route and time, priced at 5x the overall mean.

    It is built in memory for the detector self-test and never written.
    """
    cols = ["id", *ROUTE, "price", "source_detail", "observed_at_utc"]
    last = usable_rows.agg(
        F.max_by(F.struct(*ROUTE), F.struct(*ROUTE, "observed_at_utc", "id")).alias("r"),
        (F.avg(F.col("price").cast("double")) * PROBE_MULTIPLIER).alias("probe_price"),
    )
    return last.where(F.col("r").isNotNull()).select(
        F.lit(None).cast("bigint").alias("id"),
        F.col("r.origin").alias("origin"),
        F.col("r.destination").alias("destination"),
        F.col("probe_price").alias("price"),
        F.lit(PROBE_SOURCE_DETAIL).alias("source_detail"),
        F.lit(batch_time).cast("timestamp").alias("observed_at_utc"),
    ).select(*cols)


def probe_anomaly(usable_rows: DataFrame, batch_time: dt.datetime, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rolling z scan over usable rows plus one in-memory probe; reports whether the probe is caught."""
    cols = ["id", *ROUTE, "price", "source_detail", "observed_at_utc"]
    rows = usable_rows.select(*[F.col(c).cast("double") if c == "price" else F.col(c) for c in cols])
    rows = rows.withColumn("is_probe", F.lit(False)).unionByName(
        probe_row(usable_rows, batch_time).withColumn("is_probe", F.lit(True))
    )
    z = rolling_z(rows, block_rows=block_rows)
    return z.where(F.abs("z") > ROLLING_Z_THRESHOLD).select(
        "id", *ROUTE, F.col("price_d").alias("price"), "z", "is_probe"
    )


def static_z_alerts(usable_rows: DataFrame, threshold: float = STATIC_Z_THRESHOLD,
                    per_route: int = STATIC_HITS_PER_ROUTE) -> DataFrame:
    """Spikes and drops against each route's overall mean and sample deviation.

    The first ``per_route`` hits of a route by time are kept, strongest first.
    Route statistics are one aggregate row per route; the "first k per route"
    filter on ``row_number`` lets Spark cut each route to k rows before the
    shuffle.
    """
    p = F.col("price").cast("double")
    stats = usable_rows.groupBy(*ROUTE).agg(F.avg(p).alias("mu"), F.stddev_samp(p).alias("s"))
    stats = stats.where(F.col("s").isNotNull() & (F.col("s") != 0))
    z = (p - F.col("mu")) / F.col("s")
    hits = usable_rows.join(stats, ROUTE).where(F.abs(z) > threshold).select(
        "id", *ROUTE, "airline", "observed_at_utc", p.alias("price_d"), "mu", z.alias("z")
    )
    first = F.row_number().over(Window.partitionBy(*ROUTE).orderBy("observed_at_utc", "id"))
    kept = hits.withColumn("_k", first).where(F.col("_k") <= per_route)
    return kept.select(
        "id",
        route_label().alias("route"),
        "airline",
        F.col("price_d").alias("price"),
        F.bround("mu", 0).cast("bigint").alias("expected"),
        F.round(F.abs("z"), 2).alias("z"),
        F.round(100 * (F.col("price_d") - F.col("mu")) / F.col("mu"), 1).alias("dev_pct"),
        F.when(F.col("price_d") > F.col("mu"), "SPIKE").otherwise("DROP").alias("kind"),
    ).orderBy(F.desc("z"), "id")


SCAN_METHODS = ("rolling_z", "static_z", "iforest")


def scan_anomalies(usable_rows: DataFrame, method: str = "rolling_z") -> DataFrame:
    """Run one of the anomaly scans by name: ``rolling_z``, ``static_z`` or ``iforest``."""
    if method == "rolling_z":
        return rolling_z_alerts(usable_rows)
    if method == "static_z":
        return static_z_alerts(usable_rows)
    if method == "iforest":
        return iforest_flags(usable_rows).where(F.col("is_anomaly"))
    raise ValueError(f"unknown anomaly scan {method!r}; choose one of {SCAN_METHODS}")
