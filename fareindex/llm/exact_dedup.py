"""Exact deduplication of whole texts, safe for groups of copies of any size.

Texts are equal when they agree after every run of ASCII white space is replaced by one blank; a null text
counts as empty. Copies are combined in three steps, and each compares the full text beside its digest:

1. within a task, equal texts become one row (Spark's map-side combine);
2. the tasks' rows meet under (digest, salt), so a text found by every task spreads over ``salts`` tasks;
3. the winners of the salts are combined into one row for each text.

So no task ever holds the copies of one text, only one row for each task or salt that saw it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareindex.llm.tables import BLANKS, stored


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(documents: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group of equal texts of every document.

    Returns a row for each input row: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size`` (rows,
    repeated ones included), ``kept`` (``doc_id`` is ``keep_id``) and ``text_sha256``, the digest of the normalised
    text. A document without id is kept only if its whole group has none. Rows that repeat an id and its text are
    one document: all of them are kept, or none. An empty table gives an empty result; other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")
    rows = documents.select("doc_id", text.alias("text")).withColumn("text_sha256", digest(F.col("text")))
    merge = [F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    salted = (
        rows.select("text_sha256", "text", (F.spark_partition_id() % salts).alias("salt"), "doc_id")
        .groupBy("text_sha256", "text", "salt")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = salted.groupBy("text_sha256", "text").agg(*merge)
    winners = stored(groups.select("text_sha256", "keep_id", "group_size"))
    distinct = winners.groupBy("text_sha256").count().filter("count > 1").isEmpty()
    if distinct:  # every digest stands for one text, so the digest alone leads to the group
        found = rows.drop("text").join(winners, "text_sha256")
    else:
        found = rows.join(groups, ["text_sha256", "text"])
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    It has the smallest id of the group. Where several rows have that, or none has an id, a hash of the row decides.
    """
    digest = sha256(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    kept = exact_groups(documents).filter("kept").groupBy("text_sha256", F.col("doc_id").alias("keep_id"))
    keep = stored(kept.agg(F.count(F.lit(1)).alias("n_rows")))
    rows = documents.select(F.struct(*documents.columns).alias("row"), digest.alias("digest"))
    same = (F.col("digest") == F.col("text_sha256")) & F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    tied = keep.filter("n_rows > 1")
    if tied.isEmpty():
        return rows.join(keep, same, "left_semi").select("row.*")
    single = rows.join(keep.filter("n_rows = 1"), same, "left_semi").select("row")
    # Combined within each task first, so rows repeated without end don't meet in one.
    chosen = rows.join(tied, same, "left_semi").groupBy("digest").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
    return single.unionByName(chosen.select("row")).select("row.*")
