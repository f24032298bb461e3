"""The import pipeline: match, resolve, check, publish, upsert and audit.

``import_lists`` is the whole batch build over the loaded files. ``load_file`` lands one file and
imports it against master and every stored record, ``load_next`` does so with the next pending file;
``reset_import`` starts over from master alone. All write through a :class:`~firmmatch.plans.store.Store`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.operators import blocking, quality, reports, resolve, scoring
from firmmatch.plans import matching
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import BUILD_AUDIT, DIMENSION_COLUMNS, INCOMING_LIST, LOAD_LEDGER, RUN_HISTORY
from firmmatch.sources.tables import distinct_records, loaded_records

PUBLISHED_MODELS = ("dim_company_duplicates", "dim_record_status", "dim_purchased_company", "dim_company", "dm_naive_import")

# What is kept of a duplicate pair; the match keys of both sides are in the staged tables.
STORED_PAIRS = (*scoring.SCORED_COLUMNS, "t_target_file")

# Which tables each checked table feeds; a failed check withholds all of them.
DOWNSTREAM = {
    "company_alias": ("stg_company", "stg_purchased_company"),
    "stg_company": ("duplicate_pairs", "dim_purchased_company", "dim_company", "dm_naive_import"),
    "stg_purchased_company": ("duplicate_pairs", "dim_record_status", "dm_naive_import"),
    "duplicate_pairs": ("dim_company_duplicates", "dim_record_status"),
    "dim_record_status": ("dim_purchased_company",),
    "dim_purchased_company": ("dim_company",),
    "dim_company": (),
    "dm_naive_import": (),
}

# Checks on the content of delivered data (names that clean to blank, missing names) report
# their rows but do not withhold tables: a purchased list always holds a few such rows.
WARN_ONLY = ("match_keys_present", "dim_purchased_company.company_name.not_null", "dm_naive_import.company_name.not_null")


@dataclass
class Check:
    name: str
    table: str
    offenders: DataFrame


@dataclass
class ImportResult:
    """What one build produced: verdicts, built tables, check outcomes and published names."""

    verdicts: DataFrame
    tables: dict[str, DataFrame]
    checks: DataFrame
    published: list[str] = field(default_factory=list)
    audit: DataFrame | None = None
    run: Run | None = None


def _unique(df: DataFrame, col: str) -> DataFrame:
    return quality.check_unique(df, col)


def _not_null(df: DataFrame, col: str) -> DataFrame:
    return quality.check_not_null(df, col)


def _repeated_pairs(staged: matching.Staged, duplicates: DataFrame) -> DataFrame:
    """Candidate pairs that occur more than once, among all candidates and among the duplicates found."""
    found = quality.check_unique_pairs(matching.repeated_candidates(staged)).unionByName(quality.check_unique_pairs(duplicates))
    return found.groupBy("record_key", "matched_side", "matched_id").agg(F.max("occurrences").alias("occurrences"))


def data_checks(aliases: DataFrame, staged: matching.Staged, tables: dict[str, DataFrame]) -> list[Check]:
    """The nineteen checks of a build, each as its offending rows."""
    status, inserts, dim, naive = (
        tables["dim_record_status"],
        tables["dim_purchased_company"],
        tables["dim_company"],
        tables["dm_naive_import"],
    )
    return [
        Check("company_alias.alias.unique", "company_alias", _unique(aliases, "alias")),
        Check("company_alias.alias.not_null", "company_alias", _not_null(aliases, "alias")),
        Check("stg_company.company_id.unique", "stg_company", _unique(staged.master, "company_id")),
        Check("stg_company.company_id.not_null", "stg_company", _not_null(staged.master, "company_id")),
        Check("stg_purchased_company.record_key.unique", "stg_purchased_company", _unique(staged.records, "record_key")),
        Check("stg_purchased_company.record_key.not_null", "stg_purchased_company", _not_null(staged.records, "record_key")),
        Check("match_keys_present", "stg_purchased_company", quality.check_match_keys(staged.master, staged.records)),
        Check("unique_candidate_pairs", "duplicate_pairs", _repeated_pairs(staged, tables["duplicate_pairs"])),
        Check("dim_record_status.record_key.unique", "dim_record_status", _unique(status, "record_key")),
        Check("dim_record_status.record_key.not_null", "dim_record_status", _not_null(status, "record_key")),
        Check("dim_record_status.status.not_null", "dim_record_status", _not_null(status, "status")),
        Check("dim_record_status.status.accepted_values", "dim_record_status", quality.check_accepted_values(status, "status")),
        Check("dim_purchased_company.company_id.unique", "dim_purchased_company", _unique(inserts, "company_id")),
        Check("dim_purchased_company.company_id.not_null", "dim_purchased_company", _not_null(inserts, "company_id")),
        Check("dim_purchased_company.company_name.not_null", "dim_purchased_company", quality.check_not_null(inserts, "company_name")),
        Check("dim_company.company_id.unique", "dim_company", _unique(dim, "company_id")),
        Check("dim_company.company_id.not_null", "dim_company", _not_null(dim, "company_id")),
        Check("dm_naive_import.company_name.not_null", "dm_naive_import", quality.check_not_null(naive, "company_name")),
        Check("dm_naive_import.source.not_null", "dm_naive_import", quality.check_not_null(naive, "source")),
    ]


def check_results(checks: list[Check]) -> DataFrame:
    """check_name, failures, passed for every check, computed in one Spark job.

    A uniqueness check counts offending values; the others count offending rows.
    """
    parts = [
        c.offenders.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(c.name).alias("check_name"), "failures")
        for c in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def store_checks(store: Store, checks: list[Check], run: Run) -> tuple[DataFrame, dict[str, bool]]:
    """Write the outcome of every check and the offending rows of each failed one (not yet visible)."""
    results = store.write("check_results", check_results(checks), run)
    outcomes = {r["check_name"]: r["passed"] for r in results.collect()}
    for c in checks:
        if not outcomes[c.name]:
            store.write(f"check_failures/{c.name}", c.offenders, run)
    return results, outcomes


COLUMN_TESTS = {"unique": quality.check_unique, "not_null": quality.check_not_null, "accepted_values": quality.check_accepted_values}


def publish_checked(
    store: Store, tables: dict[str, DataFrame], tests: Sequence[str] = (), more: Sequence[Check] = (), write: bool = True
) -> dict[str, DataFrame]:
    """Publish ``tables`` in one commit with the outcome of their checks, and return the written copies.

    ``tests`` are named table.column.test, with a test of ``COLUMN_TESTS``; ``more`` are further checks.
    Offending rows are stored and stay in their table. Without ``write`` the tables are checked as given.
    """
    run = Run.start()
    if write:
        tables = {name: store.write(name, df, run) for name, df in tables.items()}
    checks = list(more)
    for name in tests:
        table, column, test = name.split(".")
        checks.append(Check(name, table, COLUMN_TESTS[test](tables[table], column)))
    names = list(tables) if write else []
    if checks:
        _, outcomes = store_checks(store, checks, run)
        names += ["check_results", *(f"check_failures/{name}" for name, passed in outcomes.items() if not passed)]
    store.commit(names, run)
    return tables


def withheld(failed: list[str], checks: list[Check]) -> set[str]:
    """Tables that must not be published because a check on an upstream table failed."""
    table_of = {c.name: c.table for c in checks}
    blocked: set[str] = set()
    todo = [table_of[name] for name in failed if name not in WARN_ONLY]
    if "match_keys_present" in failed and "match_keys_present" not in WARN_ONLY:
        todo.append("stg_company")
    while todo:
        t = todo.pop()
        for child in DOWNSTREAM.get(t, ()):
            if child not in blocked:
                blocked.add(child)
                todo.append(child)
    return blocked


def upsert_dimension(existing: DataFrame | None, updates: DataFrame, key: str = "company_id") -> DataFrame:
    """Rows of ``existing`` whose key is not updated, plus all updates; nothing is deleted."""
    if existing is None:
        return updates
    kept = existing.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


VERDICT_COLUMNS = ("record_key", "source_file", "row_num", "status", "matched_id", "matched_name")


def build_tables(
    staged: matching.Staged,
    duplicates: DataFrame,
    inserts: DataFrame,
    master: DataFrame,
    existing_dimension: DataFrame | None,
    run: Run,
) -> dict[str, DataFrame]:
    """The published models that follow from pairs and insert set, each stamped with the run time (not yet written)."""
    ts = run.stamp()
    updates = resolve.company_dimension(master, inserts).withColumn("run_timestamp", ts)
    return {
        "dim_company_duplicates": resolve.duplicate_report(duplicates).withColumn("run_timestamp", ts),
        "dim_company": upsert_dimension(existing_dimension, updates),
        "dm_naive_import": resolve.naive_import(staged.master, staged.records).withColumn("run_timestamp", ts),
    }


def publish_build(
    spark: SparkSession,
    store: Store,
    aliases: DataFrame,
    staged: matching.Staged,
    duplicates: DataFrame,
    decided: dict[str, DataFrame],
    tables: dict[str, DataFrame],
    run: Run,
    action: str,
    source_file: str | None = None,
    with_tables: list[str] = (),
    with_parts: list[str] = (),
) -> tuple[dict[str, DataFrame], DataFrame, list[str], DataFrame]:
    """Write every table, run the checks on the written copies, store offending rows, and commit.

    ``decided`` are the tables of :func:`write_decisions`, which are written already.

    One commit makes all of it visible: the tables no failed check withholds, their audit rows, the
    run's history row, and the tables and file parts the caller has written in the same run.
    """
    written = {**decided, **{name: store.write(name, df, run) for name, df in tables.items()}}
    checks = data_checks(aliases, staged, {**written, "duplicate_pairs": duplicates})
    results, outcomes = store_checks(store, checks, run)
    failed = [name for name, passed in outcomes.items() if not passed]
    blocked = withheld(failed, checks)
    published = [n for n in PUBLISHED_MODELS if n not in blocked]
    counts = store.rows_written
    now = datetime.now(timezone.utc)
    audit_rows = spark.createDataFrame([(n, counts[n], run.invocation_id, now) for n in published], BUILD_AUDIT)
    store.write("audit", audit_rows, run)
    inserts = written["dim_purchased_company"]
    added = counts["dim_purchased_company"] if source_file is None else inserts.where(F.col("source_file") == source_file).count()
    history = (run.number, run.started_at, action, source_file, len(outcomes) - len(failed), len(failed), added, counts["dim_company"])
    store.write("run_history", spark.createDataFrame([history], RUN_HISTORY), run)
    visible = [n for n in written if n not in blocked]
    store.commit(["check_results", "audit", "run_history", *visible, *with_tables], run, with_parts, source_file or "")
    return written, results, published, audit_rows


def issue_ids(
    status: DataFrame, master: DataFrame, dimension: DataFrame | None, config: MatchConfig, order_major: str
) -> DataFrame:
    """The insert set of all new records.

    Records that ``dimension`` holds keep their company id, unless master has issued it since; the
    others get ids above every id in master and dimension.
    """
    start = resolve.master_max_id(master)
    if dimension is None:
        return resolve.insert_set(resolve.assign_ids(status, start, config, order_major))
    start = max(start, resolve.master_max_id(dimension))
    issued = (
        dimension.where("source_record_key is not null").groupBy(F.col("source_record_key").alias("record_key"))
        .agg(F.max("company_id").alias("company_id")).join(master.select("company_id"), "company_id", "left_anti")
    )
    known = status.where(F.col("status") == "new").join(issued, "record_key")
    fresh = resolve.assign_ids(status.join(issued, "record_key", "left_anti"), start, config, order_major)
    return resolve.insert_set(known).unionByName(resolve.insert_set(fresh))


def write_decisions(
    store: Store,
    staged: matching.Staged,
    duplicates: DataFrame,
    ledger: DataFrame,
    master: DataFrame,
    dimension: DataFrame | None,
    config: MatchConfig,
    order_major: str,
    run: Run,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the verdict table and the insert set as they are published, since the other models are built from them.

    Returns every record's verdict with its file's load_seq, and the two tables.
    """
    verdicts = matching.verdicts(staged, duplicates).select(*resolve.RECORD_STATUS_COLUMNS, "row_num")
    status = store.write("dim_record_status", verdicts.withColumn("run_timestamp", run.stamp()), run)
    loaded = status.join(ledger.select("source_file", "load_seq").dropDuplicates(["source_file"]), "source_file")
    inserts = issue_ids(loaded, master, dimension, config, order_major).withColumn("run_timestamp", run.stamp())
    tables = {"dim_record_status": status, "dim_purchased_company": store.write("dim_purchased_company", inserts, run)}
    return loaded.select(*VERDICT_COLUMNS, "load_seq"), tables


def import_lists(
    spark: SparkSession,
    master: DataFrame,
    incoming: DataFrame,
    aliases: DataFrame,
    ledger: DataFrame,
    store: Store,
    config: MatchConfig = DEFAULT_CONFIG,
    existing_dimension: DataFrame | None = None,
    full_refresh: bool = False,
) -> ImportResult:
    """Whole batch import of the ledger's files: verdicts for every record, all tables published.

    Records are ordered by file name, then row. The companies are upserted into the store's own
    dimension, whose ids stay, or into ``existing_dimension``; ``full_refresh`` starts from neither.
    """
    run = Run.start()
    records = distinct_records(incoming.join(ledger.select("source_file", "load_seq"), "source_file", "inner"))
    staged = matching.stage(master, records, aliases, config)
    duplicates = store.write("duplicate_pairs", matching.scored_pairs(staged, duplicates_only=True).select(*STORED_PAIRS), run)
    own = store.read("dim_company") if existing_dimension is None and not full_refresh else None
    verdicts, decided = write_decisions(store, staged, duplicates, ledger, master, own, config, "source_file", run)
    existing = own if own is not None else existing_dimension
    tables = build_tables(staged, duplicates, decided["dim_purchased_company"], master, existing, run)
    written, results, published, audit_rows = publish_build(spark, store, aliases, staged, duplicates, decided, tables, run, "import", with_tables=["duplicate_pairs"])
    return ImportResult(verdicts, written, results, published, audit_rows, run)


def next_pending(list_files: DataFrame, ledger: DataFrame) -> str | None:
    """The first delivered file not in the ledger, in binary name order (one small row)."""
    row = reports.pending_files(list_files, ledger).where(F.col("queue_pos") == 1).select("source_file").collect()
    return row[0][0] if row else None


def _fingerprint(*tables: DataFrame) -> str:
    """A value that changes when any row of ``tables`` does, whatever the row order."""
    sums = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return " ".join(f"{n}:{total}" for n, total in sums)


def load_next(
    spark: SparkSession,
    master: DataFrame,
    incoming: DataFrame,
    list_files: DataFrame,
    aliases: DataFrame,
    store: Store,
    config: MatchConfig = DEFAULT_CONFIG,
) -> ImportResult | None:
    """Import the next pending file with :func:`load_file`.

    Returns None when nothing is pending (and writes nothing).
    """
    nxt = next_pending(list_files, store.ledger())
    if nxt is None:
        return None
    return load_file(spark, master, incoming.where(F.col("source_file") == nxt), nxt, aliases, store, config)


def load_file(
    spark: SparkSession,
    master: DataFrame,
    rows: DataFrame,
    source_file: str,
    aliases: DataFrame,
    store: Store,
    config: MatchConfig = DEFAULT_CONFIG,
) -> ImportResult:
    """Import one file, given by its ``rows``, against master and every stored record.

    Records are matched in load order (load_seq, row_num). The landed rows, staged records, duplicate
    pairs, verdicts, published tables, audit rows and ledger become visible in one commit, so after a
    stop at any point the next call imports the file as if nothing had happened.

    A verdict depends only on master, aliases and earlier records. While master and aliases are
    unchanged, only the new file is staged and matched; once they differ from the last load, all
    landed files are. So they are when a file comes again: its rows replace the earlier ones under
    its old load_seq. Issued company ids stay, and new ones lie above every id in the dimension.
    """
    run = Run.start()
    ledger = store.ledger()
    again = not ledger.where(F.col("source_file") == source_file).isEmpty()
    if not again:
        seq = (ledger.agg(F.max("load_seq")).collect()[0][0] or 0) + 1
        ledger = ledger.unionByName(spark.createDataFrame([(source_file, seq, run.started_at)], LOAD_LEDGER))
    ledger = store.write("load_ledger", ledger.coalesce(1), run)
    rows = store.write("landing", distinct_records(rows).select(*INCOMING_LIST.fieldNames()), run)

    inputs = _fingerprint(master, aliases)
    known = store.read("load_inputs")
    grown = not again and known is not None and known.first()["fingerprint"] == inputs
    if not grown:
        store.write("load_inputs", spark.createDataFrame([(inputs,)], "fingerprint string"), run)
        rows = store.landing(INCOMING_LIST).where(F.col("source_file") != source_file).unionByName(rows)
    new = matching.stage(master, loaded_records(rows, ledger), aliases, config, "load_seq")
    new_records = store.write("staged_records", new.records, run)
    stored = store.read_parts("staged_records", since="load_inputs") if grown else None
    records = new_records if stored is None else stored.unionByName(new_records)
    staged = matching.Staged(new.master, records, blocking.match_targets(new.master, records), config)
    # Where all records are matched anew, they are the targets too, and both sides travel together.
    probe = new.probe() if grown else None
    found = store.write("loaded_pairs", matching.scored_pairs(staged, duplicates_only=True, probe=probe).select(*STORED_PAIRS), run)
    earlier = store.read_parts("loaded_pairs", since="load_inputs") if grown else None
    duplicates = found if earlier is None else earlier.unionByName(found)

    previous = store.read("dim_company")
    verdicts, decided = write_decisions(store, staged, duplicates, ledger, master, previous, config, "load_seq", run)
    verdicts = store.write("work/record_status", verdicts, run)
    tables = build_tables(staged, duplicates, decided["dim_purchased_company"], master, previous, run)
    written, results, published, audit_rows = publish_build(
        spark, store, aliases, staged, duplicates, decided, tables, run, "load_next", source_file,
        ["load_ledger", "work/record_status", *([] if grown else ["load_inputs"])], ["landing", "staged_records", "loaded_pairs"],
    )
    return ImportResult(verdicts, written, results, published, audit_rows, run)


def reset_import(spark: SparkSession, master: DataFrame, store: Store) -> DataFrame:
    """Empty the ledger, the landing table, what loads keep and all results, and replace the
    dimension with master alone (full refresh), in one commit.

    The audit log is kept; one run_history row with action 'reset' is appended.
    """
    run = Run.start()
    emptied = [n for n in ("load_ledger", "work/record_status", *PUBLISHED_MODELS) if n != "dim_company" and store.read(n) is not None]
    for name in emptied:
        store.write(name, store.read(name).limit(0), run)
    dimension = store.write("dim_company", resolve.master_dimension(master).withColumn("run_timestamp", run.stamp()), run)
    store.write("load_inputs", spark.createDataFrame([("",)], "fingerprint string"), run)
    store.write("reset", spark.createDataFrame([(run.run_id,)], "run_id string"), run)
    row = (run.number, run.started_at, "reset", None, 0, 0, 0, dimension.count())
    store.write("run_history", spark.createDataFrame([row], RUN_HISTORY), run)
    store.commit([*emptied, "dim_company", "load_inputs", "reset", "run_history"], run)
    return dimension.select(*DIMENSION_COLUMNS)


EXPORTED = ("dim_company", "dim_record_status", "dim_company_duplicates", "dm_naive_import")


def export_results(spark: SparkSession, store: Store, folder: str) -> DataFrame:
    """Write the four result tables as gzipped JSON records (nulls explicit, ISO-8601 UTC times).

    Returns table_name and the number of JSON records read back from each folder.
    """
    counts = []
    for name in EXPORTED:
        df = store.read(name)
        if df is None:
            continue
        path = f"{folder.rstrip('/')}/{name}"
        (
            df.write.mode("overwrite")
            .option("ignoreNullFields", False)
            .option("compression", "gzip")
            .option("timeZone", "UTC")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .json(path)
        )
        counts.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
