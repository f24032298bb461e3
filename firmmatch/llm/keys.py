"""A key for documents whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DOC_KEY = ["doc_a", "doc_b"]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add a 128-bit key that only rows with the same ``doc_id`` and ``text`` share."""
    return docs.withColumns({
        "doc_a": F.xxhash64(F.col("doc_id").cast("string"), F.lit(0), F.col("text")),
        "doc_b": F.xxhash64(F.lit(1), F.col("text"), F.col("doc_id").cast("string")),
    })
