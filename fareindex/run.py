"""Run one fareindex query from the command line and write its result.

    python -m fareindex.run --list
    python -m fareindex.run route_cpi_latest /data/fares --output /data/out/route_cpi_latest
    python -m fareindex.run airline_stats /data/fares --show 20

The tables folder holds one Parquet table per name (``fare_observations.parquet``
and the others). Results are written as Parquet (or ``--format csv|json``);
``--show`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from pyspark.sql import SparkSession

from fareindex.plans import (
    anomalies,
    cleaning,
    collection,
    feeds,
    forecasts,
    indices,
    publish,
    reports,
    serving,
    steps,
    streams,
)
from fareindex.session import local_session

PLAN_MODULES = (reports, indices, serving, anomalies, forecasts, cleaning, feeds, collection, streams, steps,
                publish)


def available_queries() -> dict:
    """Query name -> plan function taking ``(spark, tables_dir)``."""
    out = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named query and print or write its result."""
    parser = argparse.ArgumentParser(description="Run a fareindex query")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list query names")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="local master, e.g. local[8], when not on a cluster")
    instant = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    parser.add_argument("--batch-time", type=instant, help="run instant in UTC, e.g. 2025-07-01T06:00:00")
    parser.add_argument("--since", type=instant, help="earliest observation in UTC, for queries that take one")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing tables folder")
    if args.master:
        cores = args.master.strip().removeprefix("local").strip("[]")
        spark = local_session(cores=os.cpu_count() if cores in ("", "*") else int(cores))
    else:
        spark = SparkSession.builder.appName(f"fareindex-{args.query}").getOrCreate()
    given = {k: v for k, v in (("batch_time", args.batch_time), ("since", args.since)) if v}
    if unknown := set(given) - set(inspect.signature(queries[args.query]).parameters):
        parser.error(f"{args.query} takes no {' or '.join(sorted(unknown))}")
    result = queries[args.query](spark, args.tables_dir, **given)
    if args.show:
        result.show(args.show, truncate=False)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
