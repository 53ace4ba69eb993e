"""Runnable training-data jobs: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the tables ``documents``, ``labels`` and ``pages`` as
``<name>.parquet``. Each job applies one operator to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encoding_summary
from strata.llm.collocations import mine_phrases
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.mixing import mix_summary
from strata.llm.quality_ranking import rank_quality
from strata.llm.repetition import apply_quality_rules
from strata.llm.secret_scan import secret_summary
from strata.llm.simhash import near_duplicates
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity import find_toxic
from strata.llm.web_archive import read_archives, write_archives
from strata.session import scratch_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    return vocabulary_file("byte_bpe_50k.tiktoken")


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds credentials, by kind."""
    return secret_summary(table(spark, source_dir, "documents"))


def group_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document, learned from labelled ones."""
    return rank_quality(*(table(spark, source_dir, t) for t in ("documents", "labels")))


def plan_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents by source weights along the curriculum: what the mix holds of each, and where."""
    return mix_summary(table(spark, source_dir, "documents"))


def check_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions of each document, and whether it is kept."""
    return apply_quality_rules(table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all pages in web archives, and list the records that the archives hold."""
    archives = write_archives(table(spark, source_dir, "pages"), scratch_folder(spark, "web-archives"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of what they decode to."""
    return encoding_summary(table(spark, source_dir, "documents"), rank_file())


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labelled ones."""
    return find_toxic(*(table(spark, source_dir, t) for t in ("documents", "labels"))).withColumn(
        "passages", F.size("passages"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, source_dir, "documents"))


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over the limit."""
    return count_tokens(table(spark, source_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))


def find_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often beyond chance."""
    return mine_phrases(table(spark, source_dir, "documents"))
