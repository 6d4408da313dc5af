"""Fares of days without observations, estimated from how comparable routes and booking windows moved.

Every series of daily fares (a route and booking window) and every day get a few learned factors. Their product says how
far the series is off its own level on that day, so a series borrows the movements of those that moved alike. The
factors come from a matrix factorisation by alternating least squares, which Spark spreads over series and days.

A day's own fare must not tell its estimate. So all days of all series are dealt into folds, and each fold is estimated
by a model that has not seen it. That also makes the known fares a fair test of the estimates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareindex.operators.collection import SERIES, daily_series
from fareindex.session import shared_dir


def estimate_fares(usable_rows: DataFrame, folds: int = 3, rank: int = 6, regularisation: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """Observed and estimated fare of every series and day, from its first to its last observed day.

    Days whose mean price is 0 or less count as not observed. The estimate is above 0 on every day. Returns the series'
    columns, ``obs_date``, ``observed_price`` (null where not observed) and ``estimate``.
    """
    shared_dir(usable_rows.sparkSession)  # the factorisation cuts its lineage there
    days = daily_series(usable_rows).where("observed > 0").select(*SERIES, "obs_date", "observed")
    # One row for each series: few enough to be numbered in one task.
    spans = days.groupBy(*SERIES).agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    spans = spans.withColumn("series", F.row_number().over(Window.orderBy(*SERIES)))
    calendar = spans.select(*SERIES, "series", F.explode(F.sequence("first", "last")).alias("obs_date"))
    cells = calendar.join(days, [*SERIES, "obs_date"], "left").select(
        "*", F.unix_date("obs_date").alias("day"), F.ln("observed").alias("level"),
        F.pmod(F.xxhash64("series", "obs_date"), F.lit(folds)).alias("fold"),
    ).checkpoint()

    def estimated(fold: int) -> DataFrame:
        """The cells of one fold, estimated from all others."""
        known = cells.where((F.col("fold") != fold) & F.col("level").isNotNull())
        levels = known.groupBy("series").agg(F.avg("level").alias("usual"))
        moves = known.join(levels, "series").select("series", "day", (F.col("level") - F.col("usual")).alias("move"))
        moves = moves.checkpoint()
        asked = cells.where(F.col("fold") == fold)
        if not moves.isEmpty():
            columns = {"userCol": "series", "itemCol": "day", "ratingCol": "move"}
            model = ALS(rank=rank, regParam=regularisation, maxIter=8, seed=seed, **columns).fit(moves)
            asked = model.transform(asked)
        else:
            asked = asked.withColumn("prediction", F.lit(0.0))
        # A series seen only in this fold has the level of an average one; so has all that is unknown.
        overall = levels.agg(F.avg("usual")).first()[0]
        usual = F.coalesce("usual", F.lit(overall), F.lit(0.0))
        move = F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0))
        return asked.join(levels, "series", "left").select(
            *SERIES, "obs_date", F.col("observed").alias("observed_price"), F.exp(usual + move).alias("estimate")
        )

    return reduce(DataFrame.unionByName, [estimated(fold) for fold in range(folds)])
