"""Confidence intervals of the point-to-point indices, from resampled observations.

In a resample every row counts as often as a Poisson draw with mean 1 says, which needs no pass over the rows for each
resample: equal fares of a day count together, and their copies are one draw with their number as its mean. A route's
index depends only on its first and last day, so only the distinct fares of these days reach its task, beside the number
of all other rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareindex.functions.columns import ist_day
from fareindex.operators.index import point_to_point
from fareindex.schema import ROUTE

LOW, HIGH = 0.025, 0.975
BLOCK = 256  # distinct fares drawn at once


def resampled_index(prices: np.ndarray, counts: np.ndarray, is_base: np.ndarray, is_latest: np.ndarray, n_other: int,
                    resamples: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A route's index and number of rows in each resample; the index is NaN where the route drops out."""
    sums, rows = np.zeros((2, resamples)), np.zeros((2, resamples))
    total = rng.poisson(n_other, resamples).astype(float)
    for at in range(0, len(prices), BLOCK):
        part = slice(at, at + BLOCK)
        drawn = rng.poisson(counts[part], (resamples, len(prices[part]))).astype(float)
        total += drawn.sum(axis=1)
        for day, inside in enumerate((is_base[part], is_latest[part])):
            sums[day] += drawn[:, inside] @ prices[part][inside]
            rows[day] += drawn[:, inside].sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        base, latest = sums / rows
        return np.where(base > 0, 100 * latest / base, np.nan), total


def index_confidence(usable_rows: DataFrame, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """95 % interval of every route's point-to-point index and of the national one (``ALL``).

    The indices and row counts themselves are exact. The seed fixes the intervals.
    """
    index = point_to_point(usable_rows).select(*ROUTE, "base_day", "latest_day", "cpi", "n_obs")
    fares = usable_rows.groupBy(*ROUTE, ist_day().alias("day"), F.col("price").cast("double").alias("price")).count()
    fares = fares.join(index, ROUTE).where("day = base_day or day = latest_day").select(
        *ROUTE, "price", "count", (F.col("day") == F.col("base_day")).alias("is_base"),
        (F.col("day") == F.col("latest_day")).alias("is_latest"), "cpi", "n_obs",
    )

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["is_base", "is_latest", "price"])  # the seed has to fix the draws
        first = pdf.iloc[0]
        rng = np.random.default_rng([seed, zlib.crc32(f"{first.origin}|{first.destination}".encode())])
        counts = pdf["count"].to_numpy(np.int64)
        is_base, is_latest = pdf["is_base"].to_numpy(bool), pdf["is_latest"].to_numpy(bool)
        n_other = int(first.n_obs - counts.sum())
        cpi, n = resampled_index(pdf["price"].to_numpy(float), counts, is_base, is_latest, n_other, resamples, rng)
        known = ~np.isnan(cpi)
        low, high = np.quantile(cpi[known], [LOW, HIGH]) if known.any() else (None, None)
        row = {c: first[c] for c in [*ROUTE, "cpi", "n_obs"]} | {"low": low, "high": high}
        return pd.DataFrame([row | {"sums": np.where(known, cpi * n, 0.0), "counts": np.where(known, n, 0.0)}])

    schema = "origin string, destination string, cpi double, n_obs long, low double, high double"
    schema += ", sums array<double>, counts array<double>"
    routes = fares.groupBy(*ROUTE).applyInPandas(resample, schema)
    # The national index of each resample: its routes weighted by their resampled rows.
    draws = routes.select(F.posexplode(F.arrays_zip("sums", "counts")).alias("draw", "route"))
    draws = draws.groupBy("draw").agg(F.try_divide(F.sum("route.sums"), F.sum("route.counts")).alias("cpi"))
    interval = draws.agg(F.percentile("cpi", F.lit(LOW)).alias("low"), F.percentile("cpi", F.lit(HIGH)).alias("high"))
    everywhere = index.agg(
        *[F.lit("ALL").alias(c) for c in ROUTE],
        F.try_divide(F.sum(F.col("cpi") * F.col("n_obs")), F.sum("n_obs")).alias("cpi"), F.sum("n_obs").alias("n_obs"),
    ).where("cpi is not null")
    return routes.drop("sums", "counts").unionByName(everywhere.join(F.broadcast(interval)))
