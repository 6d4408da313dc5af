"""Prepares a text corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet and read again as the
next stage's ``docs``. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareindex.llm.exact_dedup import drop_copies
from fareindex.llm.mixing import mixed_documents
from fareindex.llm.near_dedup import drop_near_duplicates
from fareindex.llm.packing import pack_documents
from fareindex.llm.quality import keep_good
from fareindex.llm.queries import tokenizer_file
from fareindex.llm.tables import table
from fareindex.session import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with enough words and little repetition."""
    return keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, whole=True)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and their place in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written to a new folder in the shared one."""
    docs = table(spark, tables_dir, "documents")
    folder = table_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
