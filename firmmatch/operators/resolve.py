"""Resolution: duplicate report, best match, verdicts, dense ids, insert set and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmmatch.config import DEFAULT_CONFIG, SIDE_RANK, MatchConfig
from firmmatch.functions import standardize as N
from firmmatch.schemas import DIMENSION_COLUMNS


def round3(c):
    """Round to 3 places half away from zero, as (x * 1000) rounded / 1000 in doubles."""
    return F.round(c * F.lit(1000.0), 0) / F.lit(1000.0)


def duplicate_report(scored: DataFrame) -> DataFrame:
    """One row per duplicate pair, similarities rounded."""
    return (
        scored.where(F.col("match_class") == "duplicate")
        .select(
            "record_key",
            "source_file",
            "company_name",
            "address_1",
            "city",
            "state",
            "zip",
            "matched_id",
            "matched_name",
            "matched_address",
            round3(F.col("name_sim")).alias("name_similarity"),
            round3(F.col("addr_sim")).alias("address_similarity"),
            "phone_match",
            "domain_match",
            "match_class",
        )
    )


#: What :func:`best_match` reads of a scored pair.
DECIDING_COLUMNS = ("record_key", "matched_side", "matched_id", "matched_name", "name_sim", "match_class")


def _side_rank() -> Column:
    rank = F.lit(None).cast("int")
    for side, r in reversed(SIDE_RANK):
        rank = F.when(F.col("matched_side") == side, F.lit(r)).otherwise(rank)
    return rank


def deciding_side(scored: DataFrame) -> DataFrame:
    """The ``matched_side`` of each record's :func:`best_match`, for callers that need the status alone."""
    best = scored.where(F.col("match_class") == "duplicate").groupBy("record_key").agg(F.min(_side_rank()).alias("rank"))
    side = F.coalesce(*[F.when(F.col("rank") == r, F.lit(s)) for s, r in SIDE_RANK])
    return best.select("record_key", side.alias("matched_side"))


def best_match(scored: DataFrame) -> DataFrame:
    """The duplicate pair that decides each record's verdict.

    Master first, then other files, then the same file; then highest name_sim; then smallest
    matched_id as a binary string. A min over a struct is a map-side-combined aggregate, so a
    record with very many duplicates never needs its pairs in one sorted group.
    """
    best = (
        scored.where(F.col("match_class") == "duplicate")
        .groupBy("record_key")
        .agg(
            F.min(
                F.struct(
                    _side_rank().alias("rank"),
                    (-F.col("name_sim")).alias("neg_sim"),
                    F.col("matched_id").alias("matched_id"),
                    F.col("matched_side").alias("matched_side"),
                    F.col("matched_name").alias("matched_name"),
                    F.col("name_sim").alias("name_sim"),
                )
            ).alias("b")
        )
    )
    return best.select("record_key", "b.matched_side", "b.matched_id", "b.matched_name", "b.name_sim")


STATUS_OF_SIDE = {"crm": "duplicate_of_crm", "cross_file": "duplicate_cross_file", "within_file": "duplicate_within_file"}


def record_status(stg_records: DataFrame, best: DataFrame) -> DataFrame:
    """Every record with its verdict and the company or record it duplicates (unordered)."""
    status = F.lit("new")
    for side, value in STATUS_OF_SIDE.items():
        status = F.when(F.col("matched_side") == side, F.lit(value)).otherwise(status)
    joined = stg_records.join(best, "record_key", "left")
    return joined.withColumn("status", status)


RECORD_STATUS_COLUMNS = (
    "record_key",
    "source_file",
    "company_name",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state",
    "zip",
    "website",
    "primary_phone_number",
    "phone10",
    "status",
    "matched_id",
    "matched_name",
)


def master_max_id(master: DataFrame) -> int:
    """Largest master company_id, 0 for an empty master (a one-value aggregate)."""
    value = master.agg(F.max("company_id")).collect()[0][0]
    return int(value) if value is not None else 0


def dense_ids(rows: DataFrame, order_cols: tuple[str, str], start: int, bucket_rows: int, out: str = "company_id"):
    """``start + rank`` by ``order_cols`` (major, row_num), dense and partitioning-independent.

    A global row_number would sort everything in one task. Instead rows are ranked inside
    (major, row_num div bucket_rows) buckets, and each bucket's offset is a running sum over the
    bucket counts, a table with one row per bucket.
    """
    major, minor = order_cols
    bucketed = rows.withColumn("_bucket", F.floor(F.col(minor) / F.lit(bucket_rows)))
    counts = bucketed.groupBy(major, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(major, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(major, "_bucket").orderBy(minor))
    )
    return (
        ranked.join(offsets, [major, "_bucket"], "inner")
        .withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_offset", "_rank")
    )


def assign_ids(status: DataFrame, start: int, config: MatchConfig = DEFAULT_CONFIG, major: str = "source_file"):
    """New records with ``company_id`` = start + rank by (major, row_num)."""
    new = status.where(F.col("status") == "new")
    return dense_ids(new, (major, "row_num"), start, config.id_bucket_rows)


def insert_set(new_with_ids: DataFrame) -> DataFrame:
    """New records mapped to the master schema, with provenance."""
    return new_with_ids.select(
        "company_id",
        "company_name",
        N.joined_address("address_1", "address_2", "address_3").alias("address"),
        "city",
        "state",
        "zip",
        F.col("primary_phone_number").alias("phone_number"),
        "website",
        F.lit(None).cast("string").alias("primary_contact"),
        "source_file",
        F.col("record_key").alias("source_record_key"),
    )


def master_dimension(master: DataFrame) -> DataFrame:
    """Master rows in the dimension's shape: phones formatted, source 'crm_company'."""
    return master.select(
        "company_id",
        "company_name",
        "address",
        "city",
        "state",
        "zip",
        N.display_phone("phone_number").alias("phone_number"),
        "website",
        "primary_contact",
        F.lit("crm_company").alias("source"),
        F.lit(None).cast("string").alias("source_record_key"),
    )


def company_dimension(master: DataFrame, inserts: DataFrame) -> DataFrame:
    """All master rows plus the insert set, phones in one display format."""
    imported = inserts.select(
        "company_id",
        "company_name",
        "address",
        "city",
        "state",
        "zip",
        N.display_phone("phone_number").alias("phone_number"),
        "website",
        "primary_contact",
        F.concat(F.col("source_file"), F.lit(".csv")).alias("source"),
        "source_record_key",
    )
    return master_dimension(master).unionByName(imported).select(*DIMENSION_COLUMNS)


def naive_import(stg_master: DataFrame, stg_records: DataFrame) -> DataFrame:
    """Master and purchased rows side by side with no matching; name collisions flagged."""
    rows = stg_master.select(
        "company_name",
        "address",
        "city",
        "state",
        "zip",
        "phone_number",
        F.lit("crm_company").alias("source"),
        F.col("name_match").alias("cluster_key"),
    ).unionByName(
        stg_records.select(
            "company_name",
            F.col("address_1").alias("address"),
            "city",
            "state",
            "zip",
            F.col("primary_phone_number").alias("phone_number"),
            F.concat(F.col("source_file"), F.lit(".csv")).alias("source"),
            F.col("name_match").alias("cluster_key"),
        )
    )
    return flag_in_cluster(rows, "cluster_key")


def flag_in_cluster(rows: DataFrame, key: str) -> DataFrame:
    """``in_cluster``: more than one row shares ``key``.

    Counted with an aggregate joined back rather than a window, so one very common key is
    combined map-side instead of landing in one window partition.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    joined = rows.join(counts, rows[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    return joined.withColumn("in_cluster", F.col("_rows") > 1).drop("_rows")


def name_collisions(stg_master: DataFrame, stg_records: DataFrame) -> DataFrame:
    """Per alias-resolved name: master rows, records, and whether a blind import collides."""
    rows = stg_master.select(F.col("name_match").alias("cluster_key"), F.lit(1).alias("m"), F.lit(0).alias("r"))
    rows = rows.unionByName(
        stg_records.select(F.col("name_match").alias("cluster_key"), F.lit(0).alias("m"), F.lit(1).alias("r"))
    )
    agg = rows.groupBy("cluster_key").agg(
        F.sum("m").cast("long").alias("master_rows"), F.sum("r").cast("long").alias("record_rows")
    )
    return agg.withColumn("in_cluster", (F.col("master_rows") + F.col("record_rows")) > 1)
