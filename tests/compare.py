"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "fare_observations",
    "route_index_history",
    "tariff_pages",
    "carrier_payloads",
    "offer_results",
    "cities",
    "carrier_aliases",
    "tracked_routes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}") for v in row)


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_result: list[tuple], reference: list[tuple], ordered: bool = False, rel=1e-6) -> str | None:
    """None when equal (floats within tolerance), else a short description."""
    if len(spark_result) != len(reference):
        return f"row count {len(spark_result)} != {len(reference)}"
    a = spark_result if ordered else sorted(spark_result, key=_key)
    b = reference if ordered else sorted(reference, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(close(p, q, rel=rel) for p, q in zip(x, y)):
            return f"row {i}: {x} != {y}"
    return None
