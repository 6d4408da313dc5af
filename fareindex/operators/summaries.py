"""Small daily summaries of each route's fares, and quantiles of any longer period from them.

A summary is a quantile sketch (KLL) of the fares of one route on one UTC day. Sketches of the same kind merge into one
of all their fares with no loss of accuracy, so months, quarters and years never go back to the fares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.functions.columns import utc_day
from fareindex.schema import ROUTE
from fareindex.session import shared_dir
from fareindex.sources.tables import path_exists, write_partition

SKETCH_SIZE = 2048  # keeps ranks within 1 % with a wide margin; a day with fewer fares is kept whole
SUMMARY_SCHEMA = "origin string, destination string, day date, n_obs long, content long, sketch binary, month int"
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def daily_summaries(usable_rows: DataFrame) -> DataFrame:
    """One summary for each route and UTC day; ``content`` tells whether its fares have changed."""
    price = F.col("price").cast("double")
    sketch = F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch")
    days = usable_rows.groupBy(*ROUTE, utc_day().alias("day")).agg(F.count(F.lit(1)).alias("n_obs"), _content(), sketch)
    return days.withColumn("month", _month())


def _content() -> Column:
    return F.bit_xor(F.xxhash64("id", "price")).alias("content")


def _month() -> Column:
    return F.date_format("day", "yyyyMM").cast("int")


def renew_summaries(spark: SparkSession, usable_rows: DataFrame, path: str) -> DataFrame:
    """Bring the stored summaries up to date and return them.

    Only routes and days whose fares have changed are summarised again, and only their months are written.
    """
    key = [*ROUTE, "day"]
    if not path_exists(spark, path):
        write_partition(daily_summaries(usable_rows), path, "month")
        return read_summaries(spark, path)
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    now = usable_rows.groupBy(*ROUTE, utc_day().alias("day")).agg(F.count(F.lit(1)).alias("n_obs"), _content())
    before = stored.select(*key, F.col("n_obs").alias("old_n"), F.col("content").alias("old_content"))
    same = F.col("content").eqNullSafe(F.col("old_content")) & F.coalesce("n_obs", F.lit(0)).eqNullSafe(F.col("old_n"))
    shared_dir(spark)
    changed = now.join(before, key, "full").where(~same).select(*key, F.col("n_obs").isNull().alias("gone")).checkpoint()
    months = [r[0] for r in changed.select(_month()).distinct().collect()]
    if months:
        dated = usable_rows.withColumn("day", utc_day())
        renewed = daily_summaries(dated.join(changed.where(~F.col("gone")), key, "left_semi").drop("day"))
        # A day without fares any more keeps an empty row, so its month is written even if nothing else is left in it.
        emptied = changed.where("gone").select(*key, F.lit(0).cast("long").alias("n_obs"), _month().alias("month"))
        kept = stored.where(F.col("month").isin(months)).join(changed, key, "left_anti")
        merged = kept.unionByName(renewed).unionByName(emptied, allowMissingColumns=True)
        write_partition(merged.checkpoint(), path, "month")
    return read_summaries(spark, path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries of all days with fares."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).where("n_obs > 0")


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Number of fares, median and quartiles of each route per month, quarter and year, from summaries alone.

    A value is a fare of the period whose rank is within 1 % of the exact one.
    """
    start = lambda period: F.to_date(F.date_trunc(period, "day")).alias("period_start")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start(p)) for p in ("month", "quarter", "year")])
    days = summaries.select(*ROUTE, "n_obs", "sketch", F.inline(periods))
    merged = days.groupBy(*ROUTE, "period", "period_start").agg(
        F.sum("n_obs").alias("n_obs"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*ROUTE, "period", "period_start", "n_obs", *values)
