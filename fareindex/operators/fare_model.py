"""A stored model of each route's normal prices, and scores of new fares from it.

The model is an isolation forest on price (see :mod:`fareindex.operators.iforest`), kept as intervals. Between two
neighbouring training prices a new price shares its leaf with one or the other, depending on a cut drawn uniformly
between them. So its expected path length is a straight line from one to the other, and an interval needs only its
start, its first value and its slope.

New fares find their interval by a range join. Each route's price range is cut into as many buckets as it has training
prices, and an interval is listed in the buckets it touches, about two on average. The join then runs on route and
bucket, and compares a price only with the few intervals of its bucket.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareindex.operators.iforest import score_histogram
from fareindex.schema import ROUTE

MODEL_SCHEMA = (
    "origin string, destination string, low double, high double, width double, threshold double, "
    "bucket long, start double, end double, log_score double, slope double"
)
DIGITS = 9  # of a score; prices with equal scores compare as equal
BROADCAST_ROUTES = 100_000  # rows of five numbers


def price_intervals(prices: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    """Intervals of one route from its sorted distinct training prices and their scores, once for each bucket."""
    low, high = float(prices[0]), float(prices[-1])
    width = (high - low) / len(prices) or 1.0
    log_score = np.log2(scores)
    gaps = np.diff(prices)
    slope = np.append(np.divide(np.diff(log_score), gaps, where=gaps > 0, out=np.zeros(len(gaps))), 0.0)
    first = np.floor((prices - low) / width).astype(np.int64)
    last = np.append(first[1:], first[-1])
    rows = np.repeat(np.arange(len(prices)), last - first + 1)
    bucket = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)])
    end = np.append(prices[1:], np.inf)
    return pd.DataFrame({"low": low, "high": high, "width": width, "bucket": bucket, "start": prices[rows], "end": end[rows],
                         "log_score": log_score[rows], "slope": slope[rows]})


def learn_prices(training_rows: DataFrame, n_trees: int = 200, sample_size: int = 256, contamination: float = 0.05,
                 min_rows: int = 10, seed: int = 42) -> DataFrame:
    """Model of every route with at least ``min_rows`` priced training rows, as a table of intervals.

    A route reaches its task as a histogram of distinct prices, whatever its number of rows. ``threshold`` is the score
    that the ``contamination`` most unusual of its training rows exceed. The seed fixes the result.
    """
    price = F.col("price").cast("double")
    hist = training_rows.where(price.isNotNull()).groupBy(*ROUTE, price.alias("price")).agg(F.count(F.lit(1)).alias("c"))
    hist = hist.withColumn("n", F.sum("c").over(Window.partitionBy(*ROUTE))).where(F.col("n") >= min_rows).drop("n")

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("price")
        route = [pdf[c].iat[0] for c in ROUTE]
        rng = np.random.default_rng([seed, zlib.crc32("|".join(route).encode())])
        prices = pdf["price"].to_numpy(float)
        scores, threshold = score_histogram(prices, pdf["c"].to_numpy(np.int64), n_trees, sample_size, contamination, rng)
        found = price_intervals(prices, scores)
        return found.assign(origin=route[0], destination=route[1], threshold=threshold)[_MODEL_COLUMNS]

    return hist.groupBy(*ROUTE).applyInPandas(learn, MODEL_SCHEMA)


_MODEL_COLUMNS = [c.split()[0] for c in MODEL_SCHEMA.split(", ")]


def score_fares(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Score and flag of every priced row from a stored model; both are null for routes it does not know.

    Prices beyond a route's training prices score as the nearest of them. Returns ``id``, the route, ``price``,
    ``score`` (0 to 1, higher is more unusual) and ``is_anomaly``.
    """
    routes = model.select(*ROUTE, "low", "high", "width", "threshold").distinct()
    if routes.count() <= BROADCAST_ROUTES:
        routes = F.broadcast(routes)
    fares = rows.select("id", *ROUTE, F.col("price").cast("double").alias("price")).where("price is not null")
    within = F.least(F.greatest("price", "low"), "high")
    fares = fares.join(routes, ROUTE, "left").withColumn("within", within)
    fares = fares.withColumn("bucket", F.floor((F.col("within") - F.col("low")) / F.col("width")))
    intervals = model.select(*[F.col(c).alias(f"of_{c}") for c in [*ROUTE, "bucket"]], "start", "end", "log_score", "slope")
    equal = [F.col(c) == F.col(f"of_{c}") for c in [*ROUTE, "bucket"]]
    inside = (F.col("start") <= F.col("within")) & (F.col("within") < F.col("end"))
    found = fares.join(intervals, [*equal, inside], "left")
    score = F.round(F.pow(F.lit(2.0), F.col("log_score") + F.col("slope") * (F.col("within") - F.col("start"))), DIGITS)
    unusual = score > F.col("threshold") + 10.0**-DIGITS
    return found.select("id", *ROUTE, "price", score.alias("score"), unusual.alias("is_anomaly"))
