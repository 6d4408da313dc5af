"""Stored duplicate and outlier flags: one table, partitioned by departure month.

Duplicates and outlier groups lie within one departure date, so files added to the raw table can only change the flags
of the departure months they hold rows for. Those partitions are overwritten, all others stay as they are. The files
that the flags cover are listed last, so an update that was stopped is done again. Two jobs should not update the flags
of one raw table at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareindex.functions.columns import hour_bucket, utc_day
from fareindex.operators.clean import flag_observations, outlier_fences
from fareindex.schema import OUTLIER_GROUP, RAW_SCHEMA
from fareindex.sources.tables import gather, path_exists, small_scans

FLAGGED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("is_duplicate", T.BooleanType()), T.StructField("is_outlier", T.BooleanType())]
)

# Outlier fences, one for each route and departure day, that every task may hold: some 100 MB.
MOST_BROADCAST_FENCES = 1_000_000


def flag_month() -> Column:
    """Departure month of a row; a row without departure date goes by the month it was observed in."""
    observed = F.coalesce(F.date_format(utc_day(), "yyyy-MM"), F.lit("unknown"))
    return F.coalesce(F.date_format("departure_date", "yyyy-MM"), F.concat(F.lit("undated-"), observed))


def stored_flags(spark: SparkSession, raw_path: str, store: str) -> DataFrame:
    """Flagged rows of the raw table at ``raw_path``, kept in the folder ``store`` and brought up to date first."""
    flags, covered = f"{store}/flags", f"{store}/files"
    files = spark.read.format("binaryFile").load(raw_path).select("path", "length", "modificationTime")
    months = None
    if path_exists(spark, covered):
        listed = files.withColumn("n", F.lit(1)).union(spark.read.parquet(covered).withColumn("n", F.lit(-1)))
        changed = listed.groupBy(*files.columns).agg(F.sum("n").alias("n")).where("n <> 0").select("path", "n").collect()
        if not changed:
            return _read(spark, flags)
        if all(r["n"] > 0 for r in changed):  # files were only added
            added = spark.read.schema(RAW_SCHEMA).parquet(*[r["path"] for r in changed])
            months = [r[0] for r in added.select(flag_month()).distinct().collect()]
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path).withColumn("month", flag_month())
    if months is not None:
        raw = raw.where(F.col("month").isin(months))
    outlier_fences(raw).write.mode("overwrite").parquet(f"{store}/fences")
    fences = spark.read.parquet(f"{store}/fences")
    if fences.count() <= MOST_BROADCAST_FENCES:
        fences = F.broadcast(fences)
    # Month and hour follow from the duplicate key, so its rows stay together in the one shuffle before the write.
    rows = gather(raw, "month", F.xxhash64(*OUTLIER_GROUP, hour_bucket()))
    flagged = flag_observations(rows, fences, gathered_by=["month", "split"]).drop("split")
    replaced = "static" if months is None else "dynamic"
    with small_scans(spark):
        flagged.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("month").parquet(flags)
    files.write.mode("overwrite").parquet(covered)
    return _read(spark, flags)


def _read(spark: SparkSession, flags: str) -> DataFrame:
    return spark.read.schema(FLAGGED_SCHEMA).parquet(flags).select(*FLAGGED_SCHEMA.fieldNames())
