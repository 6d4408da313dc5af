"""Shared steps of the corpus operators: reading tables, cutting lineage, counting words natively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.session import shared_dir

# White space that separates words: blank and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of the tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later steps neither repeat the work nor need its executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def n_words(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread_join(rows: DataFrame, lookup: DataFrame, keys: list[str], share: int = 1000) -> DataFrame:
    """Inner join that no frequent key can slow down; ``lookup`` holds few rows for each key.

    Keys with more than one in ``share`` of the rows number less than ``share``. Their lookup rows are broadcast, so
    their rows stay spread over the tasks; all other rows are joined as usual. ``rows`` should be stored.
    """
    sizes = rows.groupBy(*keys).count()
    limit = rows.count() // share
    frequent = stored(sizes.filter(F.col("count") > max(limit, 1000)).select(*keys))
    if frequent.isEmpty():
        return rows.join(lookup, keys)
    hot = F.broadcast(stored(lookup.join(F.broadcast(frequent), keys)))
    rest = rows.join(F.broadcast(frequent), keys, "left_anti")
    return rest.join(lookup, keys).unionByName(rows.join(hot, keys))
