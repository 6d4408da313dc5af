"""Daily mean fares of each route, published once when the day is closed; later fares are kept apart.

The clock is the latest observation that has arrived. A day (in India) closes when the clock is past its end by a grace
time, and fares that arrive afterwards are late. Both follow the order of arrival (ascending ids), not the cut into
micro-batches: for each day, the first row that moves the clock past its deadline tells which rows of the same batch
came too late. So the result is the same however the files are dealt out to batches.

Three tables lie under the sink. ``published`` gains a day's rows when it closes and never changes them; ``late`` gains
the late fares; ``open`` holds the sums of the days that are still open, and the clock. It has two slots that take
turns, so a batch that is run again after a stop finds the sums as they were before it, and closed days leave no state.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareindex.functions.columns import ist_day
from fareindex.schema import ROUTE
from fareindex.sources.tables import path_exists, write_batch
from fareindex.streaming.jobs import run_stream

PUBLISHED = "origin string, destination string, ist_day date, mean_price double, n_obs long"
OPEN = "origin string, destination string, ist_day date, total decimal(38,2), n_obs long, clock date"
ALWAYS = -(2**63)  # closes a day before any row arrives


def _closing_ids(rows: DataFrame, closed_before: dt.date | None, grace: Column) -> tuple[DataFrame, dt.date | None]:
    """The row that closes each day of a batch (null while it is open), and the clock after the batch.

    The clock is a date, and all days before it are closed. Only one value for each calendar day is collected.
    """
    clock = ist_day(F.col("observed_at_utc") - grace)
    firsts = sorted(map(tuple, rows.groupBy(clock.alias("clock")).agg(F.min("id")).collect()))
    clocks, ids = [c for c, _ in firsts], [i for _, i in firsts]
    for i in range(len(ids) - 2, -1, -1):  # a later clock closes all earlier days too
        ids[i] = min(ids[i], ids[i + 1])

    def closing(day: dt.date) -> int | None:
        if closed_before and day < closed_before:
            return ALWAYS
        later = bisect_right(clocks, day)
        return ids[later] if later < len(ids) else None

    days = [(r[0], closing(r[0])) for r in rows.select("ist_day").distinct().collect()]
    now = max([*clocks[-1:], *([closed_before] if closed_before else [])], default=None)
    return rows.sparkSession.createDataFrame(days, "ist_day date, closing_id long"), now


def start_closed_days(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      grace_hours: int = 48) -> StreamingQuery:
    """Publish each route's mean fare of a day once, ``grace_hours`` after the end of the day.

    Rows without a price only move the clock; rows without an observation time are ignored.
    """
    grace = F.expr(f"interval {grace_hours} hours")

    def write(batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch; run again, it replaces what it wrote."""
        spark = batch.sparkSession
        rows = batch.where("observed_at_utc is not null").select("id", *ROUTE, "observed_at_utc", "price", ist_day().alias("ist_day"))
        rows = rows.persist()
        before = f"{sink}/open/slot={(batch_id - 1) % 2}"
        before = spark.read.schema(OPEN).parquet(before) if batch_id else spark.createDataFrame([], OPEN)
        closings, clock = _closing_ids(rows, before.agg(F.max("clock")).first()[0], grace)
        fares = rows.where("price is not null").join(F.broadcast(closings), "ist_day")
        is_late = F.coalesce(F.col("id") > F.col("closing_id"), F.lit(False))
        write_batch(fares.where(is_late).drop("closing_id"), f"{sink}/late", "batch", str(batch_id))

        sums = fares.where(~is_late).groupBy(*ROUTE, "ist_day").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_obs"))
        sums = sums.unionByName(before.where("ist_day is not null").drop("clock"))
        sums = sums.groupBy(*ROUTE, "ist_day").agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n_obs").alias("n_obs"))
        is_closed = F.coalesce(F.col("ist_day") < F.lit(clock).cast("date"), F.lit(False))
        mean = (F.col("total").cast("double") / F.col("n_obs")).alias("mean_price")
        write_batch(sums.where(is_closed).select(*ROUTE, "ist_day", mean, "n_obs"), f"{sink}/published", "batch", str(batch_id))
        still_open = sums.where(~is_closed).withColumn("clock", F.lit(None).cast("date"))
        still_open = still_open.unionByName(spark.createDataFrame([(None,) * 5 + (clock,)], OPEN))
        write_batch(still_open, f"{sink}/open", "slot", str(batch_id % 2))
        rows.unpersist()

    return run_stream(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_closed_days(spark: SparkSession, sink: str) -> DataFrame:
    """Every closed day of each route: the published mean and number of fares, and how many came late.

    A day whose fares all came late was never published: it has no mean and 0 fares.
    """
    if not path_exists(spark, f"{sink}/published"):
        return spark.createDataFrame([], PUBLISHED + ", n_late long")
    published = spark.read.schema(PUBLISHED).parquet(f"{sink}/published").withColumn("n_late", F.lit(0).cast("long"))
    late = spark.read.parquet(f"{sink}/late").groupBy(*ROUTE, "ist_day").agg(F.count(F.lit(1)).alias("n_late"))
    both = published.unionByName(late, allowMissingColumns=True)
    return both.groupBy(*ROUTE, "ist_day").agg(
        F.max("mean_price").alias("mean_price"), F.coalesce(F.max("n_obs"), F.lit(0)).alias("n_obs"), F.max("n_late").alias("n_late")
    )
