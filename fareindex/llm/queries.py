"""The corpus operators over the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareindex.llm.collocations import collocations
from fareindex.llm.exact_dedup import exact_groups
from fareindex.llm.language import fit_languages, identify_languages
from fareindex.llm.mixing import mix_sources
from fareindex.llm.near_dedup import near_duplicates
from fareindex.llm.packing import pack_documents
from fareindex.llm.quality import quality_report
from fareindex.llm.repeated_passages import without_repeated_passages
from fareindex.llm.surrogates import replace_personal_data
from fareindex.llm.tables import table
from fareindex.llm.token_counts import count_tokens
from fareindex.llm.url_filter import judge_urls

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    documents = table(spark, tables_dir, "documents")
    third = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    model = fit_languages(documents.filter(third != 1))
    # The split depends on the id alone, so it rides along with it.
    keyed = documents.select(F.struct("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out")).alias("doc_id"), "text")
    return identify_languages(keyed, model).select("doc_id.doc_id", "doc_id.held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_groups(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return judge_urls(table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half epochs takes of every document."""
    return mix_sources(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced.

    The key comes from SURROGATE_KEY. Without one each run draws its own, so nobody can look up the surrogate of a
    guessed value, and surrogates of different runs don't match.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_personal_data(table(spark, tables_dir, "documents"), key)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of four-word shingle sets that agree to 80 percent."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=80)


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return quality_report(table(spark, tables_dir, "documents"))


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages of 50 words that an earlier document holds are removed."""
    return without_repeated_passages(table(spark, tables_dir, "documents")).drop("kept_text")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return collocations(table(spark, tables_dir, "documents"))
