"""Streaming jobs over arriving fare observation files.

Sinks that receive updates per micro-batch are Parquet tables partitioned by
``batch_id``; a replayed batch overwrites its own partition, and readers
consolidate the batches (latest or smallest-id version per key), so results
are the same however the stream was stopped and restarted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareindex.functions.columns import hour_bucket, utc_day
from fareindex.operators import anomaly as A
from fareindex.operators import clean as C
from fareindex.operators import index as I
from fareindex.schema import DUPLICATE_KEY, IST_OFFSET_MINUTES, RAW_COLUMNS, RAW_SCHEMA, ROUTE, TABLE_SCHEMAS
from fareindex.sources.ingest import append_new_rows
from fareindex.sources.tables import empty_frame, path_exists, write_partition

# Observations may arrive up to this late and still count. The watermark
# trails the newest event by one more hour because duplicate keys use the
# hour the observation falls in.
LATENESS = "21 days"
LATENESS_WITH_BUCKET = "505 hours"


def observation_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Observation files arriving in ``folder`` as a stream, with the declared raw schema.

    Files may be ``parquet``, ``csv`` (with a header line) or ``json`` lines.
    Without ``max_files_per_trigger`` every file present when a micro-batch
    starts goes into it, so files already there when the stream starts form
    one batch whatever order they were written in.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(folder)


def table_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a stored table, whether it is a folder of Parquet files or one Parquet file.

    A file stream reads folders, so a single-file table is streamed from its
    folder with a filter on its name. Which case applies is read from a
    listing of file metadata (no file content is read).
    """
    paths = [r[0] for r in spark.read.format("binaryFile").load(location).select("path").limit(2).collect()]
    name = location.rstrip("/").rsplit("/", 1)[-1]
    if len(paths) == 1 and paths[0].rstrip("/").endswith("/" + name):
        folder = location.rstrip("/")[: -len(name)] or "."
        return observation_stream(spark, folder, name, max_files_per_trigger)
    return observation_stream(spark, location, "*.parquet", max_files_per_trigger)


def run_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _per_batch_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch under its id, replacing it when the batch is replayed."""
        write_partition(batch.withColumn("batch_id", F.lit(batch_id)), path, "batch_id")

    return write


# --- ingest -----------------------------------------------------------------

def start_ingest(stream: DataFrame, raw_sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving rows to the raw table; the file sink's log makes each file land exactly once."""
    writer = stream.writeStream.format("parquet").option("path", raw_sink).outputMode("append")
    return run_stream(writer, checkpoint, available_now)


# --- dedup ------------------------------------------------------------------

DEDUP_COLUMNS = ["id", "observed_at_utc", "source_tier", "origin", "destination", "departure_date", "airline",
                 "price"]


def start_dedup(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first-arrived (smallest id) row per duplicate key, with state bounded by the watermark.

    The aggregate keeps, per key, the smallest-id row seen so far; update mode
    emits a key whenever it changes, and its state is dropped once the
    watermark passes the key's hour.
    """
    keyed = stream.withColumn("hour_bucket", hour_bucket()).withWatermark("hour_bucket", LATENESS_WITH_BUCKET)
    firsts = keyed.groupBy(*DUPLICATE_KEY).agg(F.min_by(F.struct(*DEDUP_COLUMNS), F.col("id")).alias("row"))
    out = firsts.select("row.*", "hour_bucket")
    writer = out.writeStream.outputMode("update").foreachBatch(_per_batch_sink(sink))
    return run_stream(writer, checkpoint, available_now)


def read_dedup(spark: SparkSession, sink: str) -> DataFrame:
    """One row per duplicate key: the smallest-id version written to the sink."""
    if not path_exists(spark, sink):
        return empty_frame(spark, T.StructType([RAW_SCHEMA[c] for c in DEDUP_COLUMNS]))
    rows = spark.read.parquet(sink)
    key = ["source_tier", "origin", "destination", "departure_date", "airline", "hour_bucket"]
    g = rows.groupBy(*key).agg(F.min_by(F.struct(*DEDUP_COLUMNS), F.col("id")).alias("row"))
    return g.select("row.*")


# --- daily fare ---------------------------------------------------------------

def start_daily_fare(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Mean fare and row count per route and IST day, updated as rows (up to 21 days late) arrive.

    Day windows start at 18:30 UTC, which is midnight in India.
    """
    priced = stream.where(F.col("price").isNotNull()).withWatermark("observed_at_utc", LATENESS)
    day = F.window("observed_at_utc", "1 day", "1 day", "18 hours 30 minutes")
    agg = priced.groupBy(*ROUTE, day.alias("w")).agg(
        F.avg(F.col("price").cast("double")).alias("mean_price"), F.count(F.lit(1)).alias("n")
    )
    ist_start = F.col("w.start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(IST_OFFSET_MINUTES))
    out = agg.select(*ROUTE, F.to_date(ist_start.cast("timestamp_ntz")).alias("ist_day"), "mean_price", "n")
    writer = out.writeStream.outputMode("update").foreachBatch(_per_batch_sink(sink))
    return run_stream(writer, checkpoint, available_now)


def read_daily_fare(spark: SparkSession, sink: str) -> DataFrame:
    """Latest version of every (route, IST day) row written to the sink."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "origin string, destination string, ist_day date, mean_price double, n long")
    rows = spark.read.parquet(sink)
    g = rows.groupBy(*ROUTE, "ist_day").agg(F.max_by(F.struct("mean_price", "n"), F.col("batch_id")).alias("v"))
    return g.select(*ROUTE, "ist_day", "v.mean_price", "v.n")


# --- clean + index ------------------------------------------------------------

def _dep_partition():
    """Partition value of a row: its departure date, or for bands without one the UTC day of observation.

    Duplicates of an undated row are observed in the same hour, so they share its partition.
    """
    day = F.coalesce(utc_day().cast("string"), F.lit("unknown"))
    return F.coalesce(F.col("departure_date").cast("string"), F.concat(F.lit("undated-"), day))


def clean_index_batch(raw_table: str, clean_table: str, index_table: str, batch_time: dt.datetime):
    """foreachBatch step: store new rows, re-clean their departure dates, refresh the route index.

    Duplicate keys and outlier groups both lie within one (route, departure
    date), so only the departure-date partitions that received rows are
    re-flagged and overwritten. The distinct departure dates of a micro-batch
    (bounded by the calendar) select the partitions to read. Daily price sums
    of the usable rows are kept per departure-date partition next to the
    clean table and replaced for the same partitions; the route index is
    re-summed from them (one row per route, day and departure date) and
    written under this batch's id.
    """
    sums_table = clean_table.rstrip("/") + "_daily_sums"

    def process(batch: DataFrame, batch_id: int) -> None:
        """Store, re-clean and re-index one micro-batch."""
        spark = batch.sparkSession
        # Every departure date is a file of its own, so small batches too are written by several tasks. The
        # setting holds for this stream only, which has a session of its own.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
        new = batch.select(*RAW_COLUMNS)
        append_new_rows(new.withColumn("dep", _dep_partition()), raw_table, partition_by="dep")
        deps = sorted(r[0] for r in new.select(_dep_partition()).distinct().collect())
        if not deps:
            return
        touched = F.col("dep").isin(deps)
        raw = spark.read.parquet(raw_table)
        clean = C.clean_observations(raw.where(touched).select(*RAW_COLUMNS), batch_time)
        write_partition(clean.withColumn("dep", _dep_partition()), clean_table, "dep")
        touched_clean = spark.read.parquet(clean_table).where(touched)
        sums = I.daily_sums(C.usable(touched_clean), [*ROUTE, "dep"], utc_day())
        # One empty row per touched partition, so a partition left without
        # usable rows is still replaced rather than keeping its old sums.
        markers = new.select(_dep_partition().alias("dep")).distinct().select(
            F.lit(None).cast("string").alias("origin"), F.lit(None).cast("string").alias("destination"),
            "dep", F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("s"), F.lit(0).cast("bigint").alias("n"))
        write_partition(sums.unionByName(markers), sums_table, "dep")
        daily = (
            spark.read.parquet(sums_table).where(F.col("n") > 0)
            .groupBy(*ROUTE, "day").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        )
        index_rows = I.stamp_run(I.index_from_daily(daily, ROUTE), batch_time)
        # A marker row records that this batch ran even when it leaves no route indexed.
        marker = index_rows.limit(0).unionByName(
            spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in index_rows.schema.fields]))
        write_partition(index_rows.unionByName(marker).withColumn("batch_id", F.lit(batch_id)), index_table,
                        "batch_id")

    return process


def start_clean_index(stream: DataFrame, raw_table: str, clean_table: str, index_table: str, checkpoint: str,
                      batch_time: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """Run :func:`clean_index_batch` on every micro-batch of ``stream``, checkpointed at ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(clean_index_batch(raw_table, clean_table, index_table, batch_time))
    return run_stream(writer, checkpoint, available_now)


def read_latest_index(spark: SparkSession, index_table: str) -> DataFrame:
    """Index rows written by the latest micro-batch (its marker row left out)."""
    if not path_exists(spark, index_table):
        return empty_frame(spark, TABLE_SCHEMAS["route_index_history"]).select(
            *ROUTE, "computed_at_utc", F.col("base_period").cast("date"), "index_value", "n_observations")
    rows = spark.read.parquet(index_table)
    last = rows.select(F.max("batch_id")).scalar()
    return rows.where((F.col("batch_id") == last) & F.col("origin").isNotNull()).drop("batch_id")


# --- rolling z alerts -----------------------------------------------------------

Z_OUTPUT_SCHEMA = "id bigint, origin string, destination string, price double, z double"
# Ids are numbered within runs of this many, which bounds what one task sorts of a busy route.
ID_RUN = 100_000


def z_alerts_batch(sink: str, state: str, block_rows: int = A.DEFAULT_BLOCK_ROWS):
    """foreachBatch step: rolling z alerts of the arriving rows, per route in id order.

    Two tables under ``state`` carry over from one micro-batch to the next:

    * ``first_rows``: the first-arrived row of each duplicate key. A batch reads only the months it has rows for;
    * ``last_prices``: per route, the last nine prices that took part.

    Both, and the alerts, are written under the batch's id and computed from earlier batches only, so a replayed
    batch replaces its own results. The window runs over blocks of a route, so a busy one is spread over tasks.
    """
    firsts_path, tails_path = f"{state.rstrip('/')}/first_rows", f"{state.rstrip('/')}/last_prices"
    carry = A.ROLLING_ROWS - 1

    def process(batch: DataFrame, batch_id: int) -> None:
        """Find the rows of one micro-batch that take part, and their alerts."""
        spark = batch.sparkSession

        def earlier(path: str) -> DataFrame | None:
            return spark.read.parquet(path).where(F.col("batch_id") < batch_id) if path_exists(spark, path) else None

        row = F.struct("id", F.col("price").cast("double").alias("price"))
        firsts = (
            batch.withColumn("hour_bucket", hour_bucket()).groupBy(*DUPLICATE_KEY)
            .agg(F.min_by(row, F.col("id")).alias("row")).select(*DUPLICATE_KEY, "row.*")
            .withColumn("month", F.coalesce(F.date_format("hour_bucket", "yyyy-MM"), F.lit("unknown")))
        )
        seen = earlier(firsts_path)
        if seen is not None:
            month = F.coalesce(F.date_format("observed_at_utc", "yyyy-MM"), F.lit("unknown"))
            months = [r[0] for r in batch.select(month).distinct().collect()]
            seen = seen.where(F.col("month").isin(months)).select(*[F.col(c).alias(f"seen_{c}") for c in DUPLICATE_KEY])
            same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in DUPLICATE_KEY]
            firsts = firsts.join(seen, reduce(and_, same), "left_anti")
        write_partition(firsts.withColumn("batch_id", F.lit(batch_id)), firsts_path, "batch_id", "month")
        if not path_exists(spark, firsts_path):
            return

        new = spark.read.parquet(firsts_path).where((F.col("batch_id") == batch_id) & F.col("price").isNotNull())
        rows = new.select("id", *ROUTE, "price", F.lit(True).alias("is_new"))
        tails = earlier(tails_path)
        if tails is not None:
            last = tails.select(F.max("batch_id")).scalar()
            rows = rows.unionByName(tails.where(F.col("batch_id") == last).select("id", *ROUTE, "price", F.lit(False).alias("is_new")))
        bucket = F.struct("is_new", F.floor(F.col("id") / ID_RUN).alias("run"))
        z = A.rolling_z(rows, block_rows, bucket, ("id",))
        alerts = z.where(F.col("is_new") & (F.abs("z") > A.ROLLING_Z_THRESHOLD))
        write_partition(alerts.select("id", *ROUTE, "price", "z", F.lit(batch_id).alias("batch_id")), sink, "batch_id")
        latest = F.row_number().over(Window.partitionBy(*ROUTE).orderBy(F.desc("is_new"), F.desc("id")))
        tail = rows.withColumn("back", latest).where(F.col("back") <= carry)
        write_partition(tail.select("id", *ROUTE, "price", F.lit(batch_id).alias("batch_id")), tails_path, "batch_id")

    return process


def start_z_alerts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   block_rows: int = A.DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Rolling z alerts per route in arrival (id) order; the carried rows are kept next to ``sink``."""
    step = z_alerts_batch(sink, sink.rstrip("/") + "_state", block_rows)
    return run_stream(stream.writeStream.foreachBatch(step), checkpoint, available_now)


def read_z_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts written to the sink."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], Z_OUTPUT_SCHEMA)
    return spark.read.parquet(sink).drop("batch_id")
