"""Isolation-forest price anomaly flags per route.

The model is one-dimensional (price only), so each isolation tree is a step
function of price. Training and scoring therefore depend only on each route's
distinct prices and how often they occur:

* Rows are first counted per (route, price), combined map-side.
* One grouped pandas function per route receives that histogram, whose size
  is bounded by the route's distinct prices, not by its rows. It samples up
  to ``sample_size`` prices per tree from the row multiset (without
  replacement), grows ``n_trees`` random trees, scores every distinct price,
  and sets the threshold at the ``1 - contamination`` quantile of the row
  scores.
* Scores are joined back to the rows on (route, price).

Routes with fewer than ``min_rows`` rows are skipped.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareindex.schema import ROUTE

HIST_SCHEMA = "origin string, destination string, price_d double, score double, threshold double"
EULER_GAMMA = 0.5772156649015329


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_forest(samples: np.ndarray, limit: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Grow one 1-D isolation tree per row of ``samples`` (each row sorted, values in [0, 1]).

    Trees grow level by level for all trees at once: every open node is an
    index range of its tree's sorted sample; a cut is drawn uniformly between
    the node's smallest and largest value, and the sample splits at it. A node
    closes at the depth limit, with one value left, or when all its values are
    equal; its path length is its depth plus the expected depth of the points
    it still holds.

    Returns leaves as ``(tree, lower bound, path length)``: within a tree the
    leaves partition the line, each covering ``[lower, next lower)``.
    """
    n_trees, psi = samples.shape
    stride = 4.0  # values and cuts lie in [0, 1]; tree t is shifted by t * stride
    flat = (samples + np.arange(n_trees)[:, None] * stride).ravel()
    tree = np.arange(n_trees)
    lo_i = np.zeros(n_trees, dtype=np.int64)
    hi_i = np.full(n_trees, psi, dtype=np.int64)
    lower = np.full(n_trees, -1.0)
    out_tree, out_lower, out_len = [], [], []
    for depth in range(limit + 1):
        size = hi_i - lo_i
        lo_v = samples[tree, np.minimum(lo_i, psi - 1)]
        hi_v = samples[tree, np.maximum(hi_i - 1, 0)]
        leaf = (depth >= limit) | (size <= 1) | (lo_v == hi_v)
        out_tree.append(tree[leaf])
        out_lower.append(lower[leaf])
        out_len.append(depth + average_path_length(size[leaf]))
        keep = ~leaf
        if not keep.any():
            break
        tree, lo_i, hi_i, lower, lo_v, hi_v = tree[keep], lo_i[keep], hi_i[keep], lower[keep], lo_v[keep], hi_v[keep]
        cut = lo_v + rng.random(tree.size) * (hi_v - lo_v)
        split = np.searchsorted(flat, cut + tree * stride, side="left") - tree * psi
        split = np.clip(split, lo_i, hi_i)
        tree = np.concatenate([tree, tree])
        lo_i, hi_i = np.concatenate([lo_i, split]), np.concatenate([split, hi_i])
        lower = np.concatenate([lower, cut])
    t, lw, ln = np.concatenate(out_tree), np.concatenate(out_lower), np.concatenate(out_len)
    order = np.lexsort((lw, t))
    return t[order], lw[order], ln[order]


def mean_path_length(values: np.ndarray, leaves: tuple[np.ndarray, ...], n_trees: int,
                     chunk: int = 20_000) -> np.ndarray:
    """Mean path length of each value (in [0, 1]) over all trees."""
    t, lower, length = leaves
    stride = 4.0
    keys = lower + t * stride
    out = np.empty(values.size)
    shifts = np.arange(n_trees)[:, None] * stride
    for a in range(0, values.size, chunk):
        v = values[a:a + chunk]
        idx = np.searchsorted(keys, v[None, :] + shifts, side="right") - 1
        out[a:a + chunk] = length[idx].mean(axis=0)
    return out


def _weighted_quantile(values: np.ndarray, weights: np.ndarray, q: float) -> float:
    """Linear-interpolated quantile of the multiset where each value repeats ``weight`` times."""
    order = np.argsort(values, kind="stable")
    v, w = values[order], weights[order]
    ends = np.cumsum(w)
    pos = q * (ends[-1] - 1)
    lo_i = int(np.searchsorted(ends, np.floor(pos), side="right"))
    hi_i = int(np.searchsorted(ends, np.ceil(pos), side="right"))
    frac = pos - np.floor(pos)
    return float(v[lo_i] + (v[hi_i] - v[lo_i]) * frac)


def score_histogram(prices: np.ndarray, counts: np.ndarray, n_trees: int, sample_size: int,
                    contamination: float, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Anomaly score per distinct price and the flag threshold for one route.

    Each tree's sample is drawn without replacement from the route's rows
    (the multiset the histogram describes); prices are scaled to [0, 1],
    which leaves uniform cuts, and so the trees, unchanged.
    """
    total = int(counts.sum())
    psi = min(sample_size, total)
    limit = int(np.ceil(np.log2(max(psi, 2))))
    lo, hi = prices.min(), prices.max()
    scaled = (prices - lo) / (hi - lo) if hi > lo else np.zeros_like(prices)
    ends = np.cumsum(counts)
    samples = np.empty((n_trees, psi))
    for k in range(n_trees):
        picks = rng.choice(total, size=psi, replace=False)
        samples[k] = np.sort(scaled[np.searchsorted(ends, picks, side="right")])
    leaves = grow_forest(samples, limit, rng)
    depth = mean_path_length(scaled, leaves, n_trees)
    score = np.power(2.0, -depth / float(average_path_length(np.array([psi]))[0] or 1.0))
    threshold = _weighted_quantile(score, counts.astype(float), 1.0 - contamination)
    return score, threshold


def iforest_flags(usable_rows: DataFrame, n_trees: int = 100, sample_size: int = 256,
                  contamination: float = 0.05, min_rows: int = 10, seed: int = 42) -> DataFrame:
    """One row per usable row of routes with at least ``min_rows`` rows: score and flag.

    ``is_anomaly`` is true when the row's score is above its route's
    threshold, so about ``contamination`` of each route's rows are flagged.
    """
    price = F.col("price").cast("double")
    hist = usable_rows.groupBy(*ROUTE, price.alias("price_d")).agg(F.count(F.lit(1)).alias("c"))
    # Routes under min_rows are dropped before the Python step; the window
    # shares the route partitioning of the grouped call, so it adds no shuffle.
    route_rows = F.sum("c").over(Window.partitionBy(*ROUTE))
    hist = hist.withColumn("route_rows", route_rows).where(F.col("route_rows") >= min_rows).drop("route_rows")

    def per_route(pdf: pd.DataFrame) -> pd.DataFrame:
        """Scores and threshold of one route from its (price, count) histogram."""
        pdf = pdf.sort_values("price_d")  # rows arrive in any order, and the seed has to fix the sample
        origin, destination = pdf["origin"].iat[0], pdf["destination"].iat[0]
        counts = pdf["c"].to_numpy(dtype=np.int64)
        if counts.sum() < min_rows:
            return pd.DataFrame(columns=["origin", "destination", "price_d", "score", "threshold"])
        rng = np.random.default_rng([seed, zlib.crc32(f"{origin}|{destination}".encode())])
        prices = pdf["price_d"].to_numpy(dtype=float)
        score, threshold = score_histogram(prices, counts, n_trees, sample_size, contamination, rng)
        return pd.DataFrame(
            {"origin": origin, "destination": destination, "price_d": prices, "score": score,
             "threshold": threshold}
        )

    scored = hist.groupBy(*ROUTE).applyInPandas(per_route, HIST_SCHEMA)
    rows = usable_rows.select("id", *ROUTE, price.alias("price_d"))
    return rows.join(scored, [*ROUTE, "price_d"]).select(
        "id", *ROUTE, F.col("price_d").alias("price"), "score", (F.col("score") > F.col("threshold")).alias(
            "is_anomaly")
    )
