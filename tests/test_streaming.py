"""Streams equal their batch definitions, also when stopped and restarted between files."""

from __future__ import annotations

import os

import duckdb

from fareindex.streaming import jobs as J
from tests.compare import diff, duck_rows, spark_rows


def _stage(src_file: str, folder: str, parts: int) -> list[str]:
    """Split the observation file by id into ``parts`` files (arrival order), written in ``folder``."""
    con = duckdb.connect()
    n = con.execute(f"select count(*) from read_parquet('{src_file}')").fetchone()[0]
    paths = []
    step = -(-n // parts)
    for k in range(parts):
        p = os.path.join(folder, f"part-{k:03d}.parquet")
        con.execute(f"copy (select * from read_parquet('{src_file}') order by id limit {step} offset {k * step}) "
                    f"to '{p}' (format parquet)")
        paths.append(p)
    return paths


def _oracle(tables_dir, sql):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    con.execute(f"create view fare_observations as select * from read_parquet('{tables_dir}/fare_observations.parquet')")
    return duck_rows(con, sql)


def _run_in_two_stops(spark, tmp_path, tables_odd, start, read):
    """Files arrive in two groups; the stream is stopped after the first group and restarted."""
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = _stage(f"{tables_odd}/fare_observations.parquet", str(staged), 4)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for group in (files[:2], files[2:]):
        for f in group:
            os.replace(f, landing / os.path.basename(f))
        start(J.observation_stream(spark, str(landing), max_files_per_trigger=1), sink, ck).awaitTermination()
    return read(sink)


def test_stream_dedup_keeps_smallest_id_per_key(spark, tmp_path, tables_odd):
    from fareindex.plans.streams import STREAM_DEDUP_SQL

    got = _run_in_two_stops(spark, tmp_path, tables_odd, J.start_dedup, lambda s: J.read_dedup(spark, s))
    assert diff(spark_rows(got), _oracle(tables_odd, STREAM_DEDUP_SQL)) is None


def test_stream_daily_fare(spark, tmp_path, tables_odd):
    from fareindex.plans.streams import STREAM_DAILY_FARE_SQL

    got = _run_in_two_stops(spark, tmp_path, tables_odd, J.start_daily_fare, lambda s: J.read_daily_fare(spark, s))
    assert diff(spark_rows(got), _oracle(tables_odd, STREAM_DAILY_FARE_SQL)) is None


def test_stream_z_alerts(spark, tmp_path, tables_odd):
    from fareindex.plans.streams import STREAM_Z_ALERTS_SQL

    got = _run_in_two_stops(spark, tmp_path, tables_odd, J.start_z_alerts, lambda s: J.read_z_alerts(spark, s))
    assert diff(spark_rows(got), _oracle(tables_odd, STREAM_Z_ALERTS_SQL)) is None


def test_stream_ingest_once(spark, tmp_path, tables_odd):
    got = _run_in_two_stops(spark, tmp_path, tables_odd, J.start_ingest, lambda s: spark.read.parquet(s))
    want = _oracle(tables_odd, "select * from fare_observations")
    assert diff(spark_rows(got.select(*[c for c in got.columns])), want) is None


def test_stream_clean_index(spark, tmp_path, tables_odd):
    import datetime as dt

    from fareindex.plans.streams import STREAM_CLEAN_INDEX_SQL

    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    raw, clean, index = (str(tmp_path / n) for n in ("raw", "clean", "index"))

    def start(stream, sink, ck):
        return J.start_clean_index(stream, raw, clean, index, ck, t)

    got = _run_in_two_stops(spark, tmp_path, tables_odd, start, lambda s: J.read_latest_index(spark, index))
    got = got.select("origin", "destination", "base_period", "index_value", "n_observations")
    assert diff(spark_rows(got), _oracle(tables_odd, STREAM_CLEAN_INDEX_SQL.replace(
        "with _b as", "with _b as").replace("from fare_observations", "from fare_observations"))) is None


def test_stream_index_drops_a_route_whose_only_usable_row_turns_duplicate(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from fareindex.schema import RAW_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    raw, clean, index, ck = (str(tmp_path / n) for n in ("raw", "clean", "index", "ck"))

    # Made-up observations for the test.
    def row(i, minute, price):
        return (i, dt.datetime(2025, 3, 1, 10, minute, tzinfo=dt.timezone.utc), "tier1_google_flights", "s", "KVR",
                "TPZ", dt.date(2025, 3, 10), 9, "A", "economy", price, "INR", False, "r")

    def run(rows, name):
        staging = tmp_path / f"staging-{name}"
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(str(staging))
        part = next(p for p in os.listdir(staging) if p.startswith("part-") and p.endswith(".parquet"))
        os.replace(staging / part, landing / name)
        J.start_clean_index(J.observation_stream(spark, str(landing), max_files_per_trigger=1), raw, clean, index, ck, t).awaitTermination()
        return J.read_latest_index(spark, index).collect()

    first = run([row(1, 30, Decimal("100.00"))], "a.parquet")
    assert [(r["origin"], r["index_value"], r["n_observations"]) for r in first] == [("KVR", 100.0, 1)]
    # A later-arriving row observed earlier in the same hour takes over the key; its price is missing.
    assert run([row(2, 5, None)], "b.parquet") == []


def test_table_stream_reads_a_single_file_or_a_folder(spark, tmp_path, tables_small):
    single = J.table_stream(spark, f"{tables_small}/fare_observations.parquet")
    folder = tmp_path / "fare_observations.parquet"
    spark.read.parquet(f"{tables_small}/fare_observations.parquet").repartition(3).write.parquet(str(folder))
    many = J.table_stream(spark, str(folder))
    counts = []
    for k, stream in enumerate((single, many)):
        sink, ck = str(tmp_path / f"s{k}"), str(tmp_path / f"c{k}")
        J.start_ingest(stream, sink, ck).awaitTermination()
        counts.append(spark.read.parquet(sink).count())
    n = spark.read.parquet(f"{tables_small}/fare_observations.parquet").count()
    assert counts == [n, n]


def test_stream_dedup_state_is_evicted(spark, tmp_path, tables_odd):
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    for f in _stage(f"{tables_odd}/fare_observations.parquet", str(staged), 4):
        os.replace(f, landing / os.path.basename(f))
    query = J.start_dedup(J.observation_stream(spark, str(landing), max_files_per_trigger=1), str(tmp_path / "sink"), str(tmp_path / "ck"))
    query.awaitTermination()
    held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    keys = J.read_dedup(spark, str(tmp_path / "sink")).count()
    # A year of keys went through; only those within the lateness bound of the newest hour stay in state.
    assert 0 < held < keys / 5


def test_z_alerts_of_a_busy_route_over_replayed_batches(spark, tmp_path):
    import datetime as dt
    import random
    import statistics

    # Made-up observations: one route holds half of the rows, and some rows repeat an earlier key.
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 30)
    rows = []
    for i in range(1, 601):
        route = ("KVR", "TPZ") if i % 2 else ("KVR", f"D{i % 6}")
        price = None if i % 41 == 0 else 900.0 if i % 17 == 0 else rng.choice([100.0, 101.0, 102.0, 103.0])
        rows.append((i, start + dt.timedelta(minutes=17 * i), "t", *route, None, rng.choice(["A", "B", None]), price))
    names = ("id long, observed_at_utc timestamp, source_tier string, origin string, destination string, "
             "departure_date date, airline string, price double")

    seen, history, want = set(), {}, {}
    for i, at, _, origin, destination, _, airline, price in rows:
        key = (origin, destination, airline, at.replace(minute=0))
        if key in seen:
            continue
        seen.add(key)
        if price is None:
            continue
        last = history.setdefault((origin, destination), [])
        last.append(price)
        window = last[-10:]
        if len(window) >= 3 and statistics.stdev(window) > 0:
            z = (price - statistics.mean(window)) / statistics.stdev(window)
            if abs(z) > 2.5:
                want[i] = round(z, 9)

    sink, state = str(tmp_path / "sink"), str(tmp_path / "state")
    step = J.z_alerts_batch(sink, state, block_rows=13)
    for batch_id, (low, high) in enumerate([(0, 250), (250, 260), (260, 260), (260, 600)]):
        batch = spark.createDataFrame(rows[low:high], names)
        step(batch, batch_id)
        if batch_id in (1, 3):
            step(batch, batch_id)
    got = J.read_z_alerts(spark, sink).collect()
    assert len(want) > 5 and {r["id"]: round(r["z"], 9) for r in got} == want and len(got) == len(want)
    tails = spark.read.parquet(f"{state}/last_prices").groupBy("batch_id", "origin", "destination").count().collect()
    assert max(r["count"] for r in tails) == 9


def test_closed_days_are_published_once_whatever_the_batches(spark, tmp_path, tables_odd):
    from fareindex.plans.streams import STREAM_CLOSED_DAYS_SQL, stream_closed_days
    from fareindex.streaming.closed_days import read_closed_days, start_closed_days

    expected = _oracle(tables_odd, STREAM_CLOSED_DAYS_SQL)
    sink = str(tmp_path / "sink")
    got = _run_in_two_stops(spark, tmp_path, tables_odd, start_closed_days, lambda s: read_closed_days(spark, s))
    assert diff(spark_rows(got), expected) is None
    published = spark.read.parquet(f"{sink}/published")
    assert published.count() == published.select("origin", "destination", "ist_day").distinct().count()
    assert published.select("batch").distinct().count() > 1
    # Only open days are remembered: the last two and the clock's own.
    assert spark.read.parquet(f"{sink}/open").where("slot = 1").select("ist_day").distinct().count() <= 5
    assert diff(spark_rows(stream_closed_days(spark, tables_odd)), expected) is None


def test_a_repeated_batch_replaces_its_rows(spark, tmp_path):
    """The stream stops after writing a batch but before recording it, so the batch runs again."""
    from fareindex.streaming.closed_days import read_closed_days, start_closed_days

    landing, sink, ck = tmp_path / "landing", str(tmp_path / "sink"), tmp_path / "ck"
    landing.mkdir()
    # Made-up fares of one route: the third closes the first day, the fourth comes too late for it.
    rows = [(1, "2025-01-01 10:00:00", 100), (2, "2025-01-01 11:00:00", 200), (3, "2025-01-05 00:00:00", 300), (4, "2025-01-01 12:00:00", 999)]
    for part in (rows[:2], rows[2:]):
        con = duckdb.connect()
        con.execute("set TimeZone = 'UTC'")
        values = ", ".join(f"({i}::bigint, timestamptz '{t}+00', 'AAA', 'BBB', {p}::decimal(10,2))" for i, t, p in part)
        con.execute(f"copy (select * from (values {values}) t(id, observed_at_utc, origin, destination, price)) to '{landing}/{part[0][0]}.parquet'")
        start_closed_days(J.observation_stream(spark, str(landing)), sink, str(ck)).awaitTermination()
    first = [tuple(r)[3:] for r in read_closed_days(spark, sink).collect()]
    assert first == [(150.0, 2, 1)]
    for name in ("1", ".1.crc"):
        (ck / "commits" / name).unlink()
    start_closed_days(J.observation_stream(spark, str(landing)), sink, str(ck)).awaitTermination()
    assert [tuple(r)[3:] for r in read_closed_days(spark, sink).collect()] == first
