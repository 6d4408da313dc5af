"""Skewed input: one route holds a third of all rows and one of its departure days is hot.

Flags and the rolling scan (with tiny blocks, so the hot route is split many
times) are compared with a plain pandas brute force over the same rows. The
rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from fareindex.operators.anomaly import rolling_z_alerts
from fareindex.operators.clean import flag_observations, usable
from fareindex.schema import RAW_SCHEMA


def _rows(seed: int = 3, n: int = 1500):
    rng = np.random.default_rng(seed)
    t0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    routes = [("KVR", "TPZ")] * 10 + [("NLM", "BXA"), ("TPZ", "RDG"), ("RDG", "KVR")] * 6 + [("kvr", "TPZ")]
    out = []
    for i in range(1, n + 1):
        o, d = routes[rng.integers(len(routes))]
        hot = o == "KVR" and rng.random() < 0.5
        dep = dt.date(2025, 5, 20) if hot else dt.date(2025, 5, 1) + dt.timedelta(days=int(rng.integers(5, 60)))
        ts = t0 + dt.timedelta(minutes=int(rng.integers(0, 60 * 24 * 20)))
        price = None if rng.random() < 0.03 else Decimal(str(round(float(rng.normal(5000, 400)) * (
            4 if rng.random() < 0.02 else 1), 2)))
        airline = [None, "", "Coral Wings", "Coral Wings ", "Heron Air"][int(rng.integers(5))]
        out.append((i, ts, "tier1_google_flights", "s", o, d, dep, 9, airline, "economy", price, "INR", False, "r"))
    # Exact repeats with new ids, arriving later.
    out += [(n + k + 1, *out[k * 7][1:]) for k in range(60)]
    return out


def _brute_flags(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    pdf["hb"] = pdf["observed_at_utc"].dt.floor("h")
    key = ["source_tier", "origin", "destination", "departure_date", "airline", "hb"]
    order = pdf.sort_values(["observed_at_utc", "id"])
    first = order.groupby(key, dropna=False).head(1)["id"]
    pdf["is_duplicate"] = ~pdf["id"].isin(first)
    pdf["p"] = pdf["price"].astype(float)
    pdf["is_outlier"] = False
    grp = pdf[pdf["departure_date"].notna() & pdf["p"].notna()].groupby(["origin", "destination", "departure_date"])
    for _, g in grp:
        if len(g) < 4:
            continue
        q1, q3 = g["p"].quantile(0.25), g["p"].quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        pdf.loc[g.index, "is_outlier"] = (g["p"] < lo) | (g["p"] > hi)
    return pdf


def _brute_rolling(u: pd.DataFrame) -> dict:
    out = {}
    for _, g in u.sort_values(["observed_at_utc", "id"]).groupby(["origin", "destination"]):
        p = g["p"].to_numpy()
        for i in range(len(p)):
            w = p[max(0, i - 9): i + 1]
            if len(w) >= 3:
                s = w.std(ddof=1)
                if s > 0 and abs((p[i] - w.mean()) / s) > 2.5:
                    out[int(g["id"].iloc[i])] = (p[i] - w.mean()) / s
    return out


def test_flags_and_rolling_scan_under_skew(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    pdf = pd.DataFrame(rows, columns=[f.name for f in RAW_SCHEMA.fields])
    pdf["observed_at_utc"] = pd.to_datetime(pdf["observed_at_utc"], utc=True)
    want = _brute_flags(pdf).set_index("id")[["is_duplicate", "is_outlier"]]
    got = {r["id"]: (r["is_duplicate"], r["is_outlier"]) for r in flag_observations(df).collect()}
    assert got == {i: (bool(a), bool(b)) for i, (a, b) in want.iterrows()}
    assert want["is_duplicate"].sum() >= 60 and want["is_outlier"].sum() > 0
    hot_share = (pdf["origin"] == "KVR").mean()
    assert hot_share > 0.3
    brute = _brute_flags(pdf)
    u = brute[~brute["is_duplicate"] & ~brute["is_outlier"] & brute["p"].notna()]
    expected = _brute_rolling(u)
    assert len(expected) > 0
    alerts = {r["id"]: r["z"] for r in rolling_z_alerts(usable(flag_observations(df)), block_rows=13).collect()}
    assert alerts.keys() == expected.keys()
    assert all(abs(alerts[k] - expected[k]) < 1e-9 for k in alerts)
