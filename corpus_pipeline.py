"""Turn a table of raw documents into packed training sequences.

Stages run in order. Each takes (spark, docs, tables_dir); its result is written as Parquet, read
again and passed to the next one as ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmmatch.llm import decontamination, jaccard_join, line_dedup, packing, quality_classifier
from firmmatch.llm.queries import byte_tokenizer_path, read_table
from firmmatch.plans.materialize import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    length = {"n_chars": F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return cut.where(~changed | F.col("text").rlike(r"\S")).withColumns(length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_similar(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, byte_tokenizer_path())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{i + 1}")
    return docs
