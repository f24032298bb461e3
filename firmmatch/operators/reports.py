"""Reports for stewards and the operator console: summaries, queues, history, samples, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.functions import standardize as N
from firmmatch.operators import blocking


def tidy_master(master: DataFrame) -> DataFrame:
    """Master rows with spaces tidied in name, address, city, state and zip."""
    return master.select(
        "company_id",
        N.tidy_text("company_name").alias("company_name"),
        N.tidy_text("address").alias("address"),
        F.trim("city").alias("city"),
        F.upper(F.trim("state")).alias("state"),
        F.trim("zip").alias("zip"),
        "phone_number",
        "website",
        "primary_contact",
    )


def duplicate_totals(duplicates: DataFrame) -> DataFrame:
    """Duplicate pairs and the distinct records among them."""
    return duplicates.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("record_key").cast("long").alias("records")
    )


def status_counts(status: DataFrame) -> DataFrame:
    """Records per verdict; absent verdicts have no row."""
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def import_summary(dimension: DataFrame, status: DataFrame) -> DataFrame:
    """One row: companies in the dimension, imported ones, records processed, duplicates blocked."""
    dim = dimension.agg(
        F.count(F.lit(1)).alias("companies_total"),
        F.count_if(F.col("source") != "crm_company").alias("companies_imported"),
    )
    st = status.agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(F.col("status").startswith("duplicate")).alias("duplicates_blocked"),
    )
    return dim.crossJoin(st)


def added_per_file(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Per ledger file: new companies it added and its distinct records (0 for none)."""
    per_file = status.groupBy("source_file").agg(
        F.count_if(F.col("status") == "new").alias("added"), F.count(F.lit(1)).alias("records")
    )
    joined = ledger.select("source_file", "load_seq").join(per_file, "source_file", "left")
    return joined.select(
        "source_file",
        "load_seq",
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )


def pending_files(list_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files not in the ledger with their queue position (binary name order); 1 is next.

    The queue is one row per delivered file, so its ranking window is small.
    """
    pending = list_files.join(ledger.select("source_file"), "source_file", "left_anti")
    return pending.select(
        "source_file",
        "file_name",
        "arrived_at",
        F.row_number().over(Window.orderBy("source_file")).cast("long").alias("queue_pos"),
    )


def next_list_rows(incoming: DataFrame, pending: DataFrame) -> DataFrame:
    """Rows of the file that is next in the queue."""
    return incoming.join(pending.where(F.col("queue_pos") == 1).select("source_file"), "source_file", "left_semi")


def late_file_report(ledger: DataFrame, list_files: DataFrame) -> DataFrame:
    """Loaded files overtaken by a file with a greater name and a smaller load_seq.

    Such pairs are the inversions between name order and load order, counted as merging sorted halves
    would: at each level files are grouped into ranges of names, and a file in a range's first half counts
    those of the second half that were loaded before it. No file is compared with every other.
    """
    ranked = ledger.select("source_file", "load_seq", (F.row_number().over(Window.orderBy("source_file")) - 1).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("files"))
    levels = ranked.select("*", F.explode(F.sequence(F.lit(0), F.length(F.bin("files")))).alias("level"))
    half = F.expr("shiftright(place, level)").alias("half")
    second = F.expr("half % 2")
    loaded_before = Window.partitionBy("level", F.expr("half div 2")).orderBy("load_seq").rowsBetween(Window.unboundedPreceding, -1)
    counted = levels.select("source_file", "load_seq", "level", half).withColumn("overtaken", F.when(second == 0, F.sum(second).over(loaded_before)))
    counts = counted.groupBy("source_file", "load_seq").agg(F.sum("overtaken").cast("long").alias("overtaken_by")).where("overtaken_by > 0")
    return counts.join(list_files.select("source_file", "arrived_at"), "source_file", "left").select(
        "source_file", "load_seq", "arrived_at", "overtaken_by"
    )


def _runs_in_order() -> Window:
    return Window.orderBy("run_at", "run_id")


def load_history(runs: DataFrame, limit: int = 12) -> DataFrame:
    """The newest ``limit`` runs from the latest reset on, newest first."""
    last_reset = runs.where(F.col("action") == "reset").agg(
        F.max(F.struct("run_at", "run_id")).alias("r")
    )
    kept = runs.crossJoin(last_reset).where(
        F.col("r").isNull() | (F.struct("run_at", "run_id") >= F.col("r"))
    ).drop("r")
    return kept.orderBy(F.desc("run_at"), F.desc("run_id")).limit(limit)


def load_deltas(runs: DataFrame) -> DataFrame:
    """Each run's change in companies_total since the run before it."""
    prev = F.lag("companies_total").over(_runs_in_order())
    return runs.select(
        "run_id", "run_at", "action", "companies_total", (F.col("companies_total") - prev).alias("total_delta")
    )


def recent_audit(audit: DataFrame, limit: int = 200) -> DataFrame:
    """Newest audit rows first; repeats kept."""
    return audit.orderBy(F.desc("loaded_at"), "model_name", "invocation_id", "row_count").limit(limit)


def sample_rows(df: DataFrame, limit: int = 120) -> DataFrame:
    """Repeatable sample: the first rows when sorted by every column, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in df.columns]).limit(limit)


def sample_cells(tables: dict[str, DataFrame], limit: int = 120) -> DataFrame:
    """The sample of each table, one row per cell, so that tables with different columns fit one result.

    Doubles are in ``number``, all other values as text in ``value``; a missing one has neither.
    """
    out = None
    for name, df in tables.items():
        place = F.row_number().over(Window.orderBy(*[F.asc_nulls_last(c) for c in df.columns]))
        cells = F.array(*[
            F.struct(
                F.lit(column).alias("column_name"),
                (F.lit(None) if kind == "double" else F.col(column)).cast("string").alias("value"),
                (F.col(column) if kind == "double" else F.lit(None)).cast("double").alias("number"),
            )
            for column, kind in df.dtypes
        ])
        numbered = sample_rows(df, limit).select(place.cast("long").alias("position"), cells.alias("cells"))
        part = numbered.select(F.lit(name).alias("table_name"), "position", F.inline("cells"))
        out = part if out is None else out.unionByName(part)
    return out


def search_companies(dimension: DataFrame, text: str) -> DataFrame:
    """Case-insensitive substring search over name, address, city and website, by company_id.

    NULL fields are skipped with their separator, so a NULL never matches as the word 'null'.
    """
    q = text.strip().lower()
    hay = F.lower(F.concat_ws(" ", "company_name", "address", "city", "website"))
    rows = dimension if not q else dimension.where(F.instr(hay, F.lit(q)) > 0)
    return rows.select("company_id", "company_name", "address", "city", "website").orderBy("company_id")


def collision_listing(naive: DataFrame) -> DataFrame:
    """The naive import by cluster key, master rows first, then by source."""
    return naive.orderBy("cluster_key", F.col("source") != "crm_company", "source")


def new_since(current: DataFrame, previous: DataFrame, key: str = "company_id") -> DataFrame:
    """Current rows whose key the previous snapshot did not have."""
    return current.join(previous.select(key), key, "left_anti")


def hot_block_report(targets: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pass and key value held by a record: master rows, records and the pairs they form."""
    sizes = blocking.block_sizes(targets, config.passes).where(F.col("record_rows") > 0)
    r, m = F.col("record_rows"), F.col("master_rows")
    return sizes.select(
        "pass",
        F.array_join("key", "|").alias("block_key"),
        m.cast("long").alias("master_rows"),
        r.cast("long").alias("record_rows"),
        (r * m + F.expr("record_rows * (record_rows - 1) div 2")).cast("long").alias("candidate_pairs"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def console_entries(
    summary: DataFrame,
    status_counts_df: DataFrame,
    runs: DataFrame,
    queue: DataFrame,
    row_counts: DataFrame,
    audit: DataFrame,
    next_rows: DataFrame,
    samples: dict[str, DataFrame],
) -> DataFrame:
    """Everything the operator console shows after a run, as (section, position, item, value).

    One long table keeps the console a single read: the summary metrics, verdict counts, the
    run log, the pending queue and the rows of its next file, table row counts, the newest audit
    rows, and sample rows of each table in ``samples`` as JSON.
    """

    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    parts = [
        summary.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in summary.columns]), F.array(*[F.col(c).cast("string") for c in summary.columns])
        )).alias("item", "value")).select(F.lit("summary").alias("section"), F.lit(0).cast("long").alias("position"), "item", "value"),
        status_counts_df.select(F.lit("status").alias("section"), F.lit(0).cast("long").alias("position"), F.col("status").alias("item"), text("records").alias("value")),
        runs.select(F.lit("history").alias("section"), F.col("run_id").alias("position"), F.col("action").alias("item"),
                    F.concat_ws(" ", text("run_at"), text("source_file"), text("companies_added"), text("companies_total")).alias("value")),
        queue.select(F.lit("queue").alias("section"), F.col("queue_pos").alias("position"), F.col("source_file").alias("item"), text("arrived_at").alias("value")),
        row_counts.select(F.lit("row_counts").alias("section"), F.lit(0).cast("long").alias("position"), F.col("table_name").alias("item"), text("row_count").alias("value")),
        audit.select(F.lit("audit").alias("section"), F.lit(0).cast("long").alias("position"), F.col("model_name").alias("item"),
                     F.concat_ws(" ", text("row_count"), text("loaded_at")).alias("value")),
        next_rows.select(F.lit("next_list").alias("section"), F.col("row_num").alias("position"), F.col("source_file").alias("item"),
                         F.to_json(F.struct(*next_rows.columns[2:])).alias("value")),
        *[df.select(F.lit("sample").alias("section"), F.lit(0).cast("long").alias("position"), F.lit(name).alias("item"),
                    F.to_json(F.struct("*")).alias("value")) for name, df in samples.items()],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

