"""Reading and writing the stored tables.

Tables are Parquet folders or files read with their declared schema, so a
missing column reads as NULL and nothing is inferred. Writes are idempotent:
a run replaces its own batch instead of appending it twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fareindex.schema import TABLE_SCHEMAS


def table_location(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table with its declared schema; columns it is partitioned by besides are left out."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_location(base_dir, name)).select(*schema.fieldNames())


def read_table_or_empty(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as an empty result with the declared schema."""
    if not path_exists(spark, table_location(base_dir, name)):
        return empty_frame(spark, TABLE_SCHEMAS[name])
    return read_table(spark, base_dir, name)


def read_source(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read a table stored as ``parquet``, ``csv`` (with header), ``json`` or ``jdbc``, with a declared schema.

    For ``jdbc`` the location is the table name and ``options`` carry ``url``
    and credentials; the declared schema's columns are selected and cast.
    """
    options = dict(options or {})
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=location, **options).load()
        return conform(df, schema)
    reader = spark.read.schema(schema).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(location)


def write_table(df: DataFrame, location: str, fmt: str = "parquet", mode: str = "append",
                options: dict[str, str] | None = None) -> None:
    """Write to ``parquet``, ``csv`` (header written once per file), ``json`` or ``jdbc`` (location = table)."""
    options = dict(options or {})
    if fmt == "jdbc":
        df.write.format("jdbc").options(dbtable=location, **options).mode(mode).save()
        return
    writer = df.write.mode(mode).options(**options)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(location)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty result with a declared schema (a missing table is not an error)."""
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, casting, and add absent ones as NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Rows that a task sorts and writes at once, some 100 MB in memory. Sizes on disk do not tell: fares compress twentyfold.
TASK_ROWS = 250_000


def gather(df: DataFrame, column: str, spread: Column, like: DataFrame | None = None) -> DataFrame:
    """Rows with equal ``column`` brought together in as few tasks as hold about ``TASK_ROWS`` rows each.

    Adds ``split``, which parts large groups by the number ``spread``. ``like`` has about as many rows of each group and
    is counted instead, if that is cheaper.
    """
    sizes = (df if like is None else like).groupBy(column).count()
    total, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + total // TASK_ROWS)
    return df.withColumn("split", F.pmod(spread, F.lit(1 + largest // TASK_ROWS))).repartition(tasks, column, "split")


# File bytes that a task reads before whole rows are shuffled: about a million fares.
SCAN_SIZE = "16m"


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Reads files in pieces of ``SCAN_SIZE``, so that a shuffle into many tasks can sort each piece in memory."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, SCAN_SIZE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_partition(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions of ``partition_cols`` it holds.

    Re-running a batch therefore replaces that batch instead of appending it twice.
    Rows are gathered by these columns first, which keeps the files few.
    """
    (
        df.hint("rebalance", *map(F.col, partition_cols)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_batch(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Write ``df`` as the partition ``column=value`` of the table at ``path``; returns the stored rows.

    The batch replaces what it held before, also when it has no rows now.
    """
    folder = f"{path.rstrip('/')}/{column}={value}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker is present)."""
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS").schema
    except AnalysisException:
        return False
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
