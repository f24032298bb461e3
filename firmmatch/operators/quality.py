"""Data-quality checks. Each returns its offending rows; no row means the check passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from firmmatch.config import STATUSES
from firmmatch.schemas import LIST_COLUMNS


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their occurrences."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str] = STATUSES) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive), with their row counts."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("records"))


def check_match_keys(stg_master: DataFrame, stg_records: DataFrame) -> DataFrame:
    """Master rows and records whose matching name is NULL or blank: they can never be matched."""
    blank = F.coalesce(F.col("name_match"), F.lit("")) == ""
    master = stg_master.where(blank).select(F.lit("crm").alias("side"), F.col("company_id").cast("string").alias("offender"))
    records = stg_records.where(blank).select(F.lit("purchased").alias("side"), F.col("record_key").alias("offender"))
    return master.unionByName(records)


def check_unique_pairs(scored: DataFrame) -> DataFrame:
    """(record_key, matched_side, matched_id) scored more than once."""
    keys = ["record_key", "matched_side", "matched_id"]
    counts = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_issued_ids(snapshot: DataFrame, master: DataFrame) -> DataFrame:
    """Imported snapshot rows whose company_id master has since given to another company."""
    imported = snapshot.where(F.col("source") != "crm_company").select(
        "company_id", "source_record_key", F.col("company_name").alias("snapshot_name")
    )
    return imported.join(
        master.select("company_id", F.col("company_name").alias("master_name")), "company_id", "inner"
    )


def check_list_headers(list_files: DataFrame, declared: Sequence[str] = LIST_COLUMNS) -> DataFrame:
    """Files whose header lacks, adds or reorders the declared list columns."""
    names = F.transform(F.split(F.col("header"), ","), lambda x: F.trim(x))
    declared_arr = F.array(*[F.lit(c) for c in declared])
    missing = F.filter(declared_arr, lambda d: ~F.array_contains(names, d))
    extra = F.filter(names, lambda n: ~F.array_contains(declared_arr, n))
    present = F.filter(names, lambda n: F.array_contains(declared_arr, n))
    in_order = F.filter(declared_arr, lambda d: F.array_contains(names, d))
    out = list_files.select(
        "source_file",
        F.array_join(missing, ",").alias("missing"),
        F.array_join(extra, ",").alias("extra"),
        (present != in_order).alias("reordered"),
        (names != declared_arr).alias("_differs"),
    )
    return out.where("_differs").drop("_differs")
