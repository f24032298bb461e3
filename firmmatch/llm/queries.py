"""Corpus jobs over a folder of Parquet tables: each takes (spark, tables_dir), returns a DataFrame.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmmatch.llm import (
    decontamination, jaccard_join, licenses, line_dedup, packing, quality_classifier, quality_rules, secrets, sharding, token_counts, warc,
)
from firmmatch.plans.materialize import shared_folder

SHARDS = sharding.ShardTree.regular(regions=5, racks=2, shards=4)
LINK_WORDS, LINK_THRESHOLD = 4, (85, 100)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_tokenizer_path() -> str:
    """The byte-level tokenizer of 50,257 tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report the records read back from them."""
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to_id")).alias("refers_to"), F.col("target_uri").alias("url"),
    )


def documents_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, now and with one more shard."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), byte_tokenizer_path())


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in windows of benchmark items."""
    return decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_classifier.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def tokens_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token counts of every document."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def quality_ruled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def documents_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"), LINK_WORDS, LINK_THRESHOLD)


def licenses_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.license_report(read_table(spark, tables_dir, "documents"))
