"""Import one list at a time and write nothing but its own rows.

A store keeps verdicts, match keys and new companies by list. The next list is matched against master
and all stored records; its verdicts, keys and companies are added beside those of earlier lists,
whose files stay as they are. Earlier verdicts are kept even where they would differ today
(:func:`firmmatch.plans.pipeline.load_next` renews them instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.operators import blocking, resolve, staging
from firmmatch.plans import matching, pipeline
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import LOAD_LEDGER
from firmmatch.sources.tables import distinct_records, loaded_records

VERDICTS = "list_verdicts"
RECORDS = "list_records"
COMPANIES = "list_companies"
VERDICT_COLUMNS = ("record_key", "source_file", "status", "matched_id", "matched_name")


def start_store(store: Store, incoming: DataFrame, ledger: DataFrame, verdicts: DataFrame, dimension: DataFrame, aliases: DataFrame) -> None:
    """Fill an empty store with the state of earlier imports: loaded lists, their verdicts, and the dimension."""
    run = Run.start()
    records = staging.stage_records(loaded_records(incoming, ledger), aliases)
    store.put_lists(RECORDS, blocking.with_order(records, "load_seq"), ledger)
    store.put_lists(VERDICTS, verdicts.select(*VERDICT_COLUMNS))
    store.write("load_ledger", ledger, run)
    store.write("dim_company", dimension, run)
    store.commit(["load_ledger", "dim_company"], run)


def companies(store: Store) -> DataFrame | None:
    """The company dimension with the companies that single lists have added since it was published."""
    base, added = store.read("dim_company"), store.read_parts(COMPANIES, since="dim_company")
    if base is None or added is None:
        return added if base is None else base
    return base.unionByName(added, allowMissingColumns=True)


def import_next(
    spark: SparkSession, master: DataFrame, incoming: DataFrame, list_files: DataFrame, aliases: DataFrame, store: Store,
    config: MatchConfig = DEFAULT_CONFIG,
) -> str | None:
    """Import the next pending list and return its name, or None (and write nothing) if none is pending.

    Its records may duplicate master rows, records of loaded lists and earlier records of the list. New
    companies get ids above every id in master and the dimension. All of it becomes visible in one commit,
    so a load that stopped is simply done again; verdicts that it left behind are replaced.
    """
    ledger = store.ledger()
    name = pipeline.next_pending(list_files, ledger)
    if name is None:
        return None
    run = Run.start()
    seq = (ledger.agg(F.max("load_seq")).first()[0] or 0) + 1
    rows = distinct_records(incoming.where(F.col("source_file") == name)).withColumn("load_seq", F.lit(seq).cast("long"))
    new = matching.stage(master, rows, aliases, config, "load_seq")
    own = store.write(RECORDS, new.records, run)

    stored = store.lists(RECORDS)
    records = own
    if stored is not None:
        # aliases may have changed since the list was stored
        renamed = staging.resolve_aliases(stored.where(F.col("source_file") != name).drop("name_match"), aliases, config)
        records = renamed.unionByName(own, allowMissingColumns=True)
    staged = matching.Staged(new.master, own, blocking.match_targets(new.master, records), config)
    found = store.write("work/list_pairs", matching.scored_pairs(staged, duplicates_only=True, probe=staged.probe()), run)
    status = store.write(VERDICTS, matching.verdicts(staged, found).select(*VERDICT_COLUMNS), run)

    dimension = companies(store)
    top = max(resolve.master_max_id(master), 0 if dimension is None else resolve.master_max_id(dimension))
    fresh = own.join(status.select("record_key", "status"), "record_key")
    inserts = resolve.insert_set(resolve.assign_ids(fresh, top, config))
    store.write(COMPANIES, resolve.company_dimension(master.limit(0), inserts).withColumn("run_timestamp", run.stamp()), run)

    _drop_keys_of(store, name, status)
    store.write("load_ledger", ledger.unionByName(spark.createDataFrame([(name, seq, run.started_at)], LOAD_LEDGER)).coalesce(1), run)
    store.commit(["load_ledger"], run, [RECORDS, VERDICTS, COMPANIES], name)
    return name


def _drop_keys_of(store: Store, name: str, status: DataFrame) -> None:
    """Take record keys of the new list out of other lists' verdicts, rewriting only lists that hold some."""
    stored = store.lists(VERDICTS)
    if stored is None:
        return
    others, keys = stored.where(F.col("source_file") != name), status.select("record_key")
    wrong = others.join(keys, "record_key", "left_semi").select("source_file").distinct()
    if not wrong.isEmpty():
        store.put_lists(VERDICTS, others.join(wrong, "source_file", "left_semi").join(keys, "record_key", "left_anti"), wrong)


def verdicts(store: Store) -> DataFrame | None:
    """Every stored verdict, those of the newest list included."""
    rows = store.lists(VERDICTS)
    return None if rows is None else rows.select(*VERDICT_COLUMNS)
