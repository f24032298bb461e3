"""Query jobs: each takes (spark, tables_dir) and returns a DataFrame over the tables in that folder.

``tables_dir`` holds the import's tables as ``<name>.parquet``. Jobs that publish or load write
into a fresh store under the session's checkpoint folder (see :mod:`firmmatch.plans.store`).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmmatch.config import DEFAULT_CONFIG
from firmmatch.functions import standardize as N
from firmmatch.operators import blocking, clusters, quality, reports, resolve, scoring, staging
from firmmatch.plans import incremental, matching, pipeline, upkeep
from firmmatch.plans.materialize import materialize
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import INCOMING_LIST
from firmmatch.sources.quoted_lines import parse_lists
from firmmatch.sources.tables import TableSet, distinct_records, loaded_records

# Raw list lines that one task takes together.
LINES_PER_BLOCK = 100_000


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def _distinct_values(*cols: DataFrame) -> DataFrame:
    out = cols[0]
    for c in cols[1:]:
        out = out.unionByName(c)
    return out.distinct()


def _checked(spark: SparkSession, name: str, df: DataFrame, *tests: str, write: bool = True) -> DataFrame:
    """``df`` published as table ``name`` of a fresh store, with the outcome of its column.test checks."""
    return pipeline.publish_checked(Store.fresh(spark, name), {name: df}, [f"{name}.{test}" for test in tests], write=write)[name]


def _staged(spark: SparkSession, tables_dir: str) -> matching.Staged:
    t = _tables(spark, tables_dir)
    return matching.stage(t.master(), distinct_records(t.incoming()), t.aliases(), DEFAULT_CONFIG)


# ---- standardization -------------------------------------------------------------------------


def normalize_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized matching name of every distinct company name on both sides."""
    t = _tables(spark, tables_dir)
    names = _distinct_values(t.master().select("company_name"), t.incoming().select("company_name"))
    return names.withColumn("name_norm", N.name_key("company_name"))


def normalize_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized street address of every distinct master address and list address line 1."""
    t = _tables(spark, tables_dir)
    values = _distinct_values(
        t.master().select("address"), t.incoming().select(F.col("address_1").alias("address"))
    )
    return values.withColumn("address_norm", N.address_key("address"))


def normalize_zips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-digit zip key of every distinct zip value on both sides."""
    t = _tables(spark, tables_dir)
    values = _distinct_values(t.master().select("zip"), t.incoming().select("zip"))
    return values.withColumn("zip5", N.zip_key("zip"))


def normalize_phones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-digit phone key of every distinct phone value on both sides."""
    t = _tables(spark, tables_dir)
    values = _distinct_values(
        t.master().select(F.col("phone_number").alias("phone")),
        t.incoming().select(F.col("primary_phone_number").alias("phone")),
    )
    return values.withColumn("phone10", N.phone_key("phone"))


def extract_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching domain of every distinct website value on both sides."""
    t = _tables(spark, tables_dir)
    values = _distinct_values(t.master().select("website"), t.incoming().select("website"))
    return values.withColumn("web_domain", N.domain_key("website"))


def normalize_locality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and state keys of every distinct (city, state) pair on both sides."""
    t = _tables(spark, tables_dir)
    values = _distinct_values(t.master().select("city", "state"), t.incoming().select("city", "state"))
    return values.withColumns({"city_norm": N.city_key("city"), "state_norm": N.state_key("state")})


def extract_street_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading street number of every distinct address value's normalized form."""
    values = normalize_addresses_job(spark, tables_dir)
    return values.select("address", N.street_number("address_norm").alias("street_num"))


def format_phones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display format of every distinct master phone."""
    phones = _tables(spark, tables_dir).master().select("phone_number").distinct()
    return phones.withColumn("phone_display", N.display_phone("phone_number"))


def join_address_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's three address lines joined into one address."""
    records = distinct_records(_tables(spark, tables_dir).incoming())
    return records.select(
        N.record_key("source_file", "row_num").alias("record_key"),
        N.joined_address("address_1", "address_2", "address_3").alias("address"),
    )


def tidy_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows with whitespace tidied: the dimension as it was before matching."""
    return reports.tidy_master(_tables(spark, tables_dir).master())


def add_record_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable record key of every distinct (source_file, row_num)."""
    records = _tables(spark, tables_dir).incoming().select("source_file", "row_num").distinct()
    return records.withColumn("record_key", N.record_key("source_file", "row_num"))


def resolve_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical brand name of every distinct normalized name on both sides."""
    t = _tables(spark, tables_dir)
    names = _distinct_values(
        t.master().select(N.name_key("company_name").alias("name_norm")),
        t.incoming().select(N.name_key("company_name").alias("name_norm")),
    )
    amap = staging.alias_map(t.aliases())
    joined = names.join(amap, names["name_norm"] == amap["alias_norm"], "left")
    return joined.select(
        "name_norm",
        F.coalesce(F.col("target"), F.col("name_norm")).alias("name_match"),
        F.coalesce(F.col("alias_conflict"), F.lit(False)).alias("alias_conflict"),
    )


def check_alias_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized aliases whose canonical names disagree."""
    amap = staging.alias_map(_tables(spark, tables_dir).aliases())
    return amap.where(F.col("alias_conflict")).select(
        "alias_norm", F.col("alias_rows").cast("long"), F.col("targets").cast("long")
    )


# ---- staging and matching --------------------------------------------------------------------


def stage_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows with their nine match keys."""
    t = _tables(spark, tables_dir)
    return staging.stage_master(t.master(), t.aliases()).select("company_id", *staging.MATCH_KEYS)


def stage_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with record key and the nine match keys."""
    t = _tables(spark, tables_dir)
    records = staging.stage_records(distinct_records(t.incoming()), t.aliases())
    return records.select("record_key", "source_file", "row_num", *staging.MATCH_KEYS)


def match_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows and records in one target shape."""
    return _staged(spark, tables_dir).targets.drop("ord")


def earlier_targets_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's position in the (source_file, row_num) order that defines 'earlier'."""
    records = _tables(spark, tables_dir).incoming().select("source_file", "row_num").distinct()
    ranked = resolve.dense_ids(records, ("source_file", "row_num"), 0, DEFAULT_CONFIG.id_bucket_rows, "record_seq")
    return ranked.select(
        N.record_key("source_file", "row_num").alias("record_key"), "source_file", "row_num", "record_seq"
    )


def _one_pass(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    keys = dict(DEFAULT_CONFIG.passes)[name]
    sizes = blocking.block_sizes(staged.targets, [(name, keys)])
    hot = materialize(blocking.hot_blocks(sizes, DEFAULT_CONFIG.pairs_per_task), "hot-blocks")
    pairs = blocking.pair_pass(staged.probe(), staged.targets, keys, hot)
    return pairs.select("record_key", F.col("t_target_id").alias("target_id"), F.col("t_target_kind").alias("target_kind"))


def block_by_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing a five-digit zip."""
    return _one_pass(spark, tables_dir, "zip")


def block_by_locality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs in the same city and state."""
    return _one_pass(spark, tables_dir, "locality")


def block_by_phone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing a ten-digit phone key."""
    return _one_pass(spark, tables_dir, "phone")


def block_by_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing a website domain."""
    return _one_pass(spark, tables_dir, "domain")


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return blocking.candidate_pairs(staged.probe(), staged.targets, DEFAULT_CONFIG)


def candidate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidate pairs of the four passes, each once, with how many passes found it."""
    return _candidates(spark, tables_dir).select(
        "record_key", F.col("t_target_id").alias("target_id"), F.col("t_target_kind").alias("target_kind"), "passes"
    )


def attach_pair_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' display columns on every candidate pair."""
    return _candidates(spark, tables_dir).select(
        "record_key",
        "source_file",
        "company_name",
        "address_1",
        "city",
        "state",
        "zip",
        F.col("t_target_kind").alias("matched_kind"),
        F.col("t_target_id").alias("matched_id"),
        F.col("t_target_name").alias("matched_name"),
        F.col("t_target_address").alias("matched_address"),
    )


def label_pair_side_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side label of every candidate pair."""
    return _candidates(spark, tables_dir).select(
        "record_key", F.col("t_target_id").alias("matched_id"), scoring.side_label().alias("matched_side")
    )


def exact_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-match signals of every candidate pair."""
    signals = scoring.exact_signals()
    return _candidates(spark, tables_dir).select(
        "record_key",
        F.col("t_target_id").alias("target_id"),
        F.col("t_target_kind").alias("target_kind"),
        *[c.alias(n) for n, c in signals.items()],
    )


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.scored_pairs(_staged(spark, tables_dir))


def score_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and address similarity of every candidate pair."""
    return _scored(spark, tables_dir).select(
        "record_key", F.col("matched_id").alias("target_id"), F.col("matched_kind").alias("target_kind"), "name_sim", "addr_sim"
    )


def classify_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate class of every candidate pair.

    Only pairs with equal street numbers can be duplicates, so the texts of all others are not compared.
    """
    same_street = F.col("street_num") == F.col("t_street_num")
    compared = {c: F.when(same_street, F.col(c)) for c in ("name_match", "address_norm")}
    return scoring.score_pairs(_candidates(spark, tables_dir).withColumns(compared)).select(
        "record_key", F.col("matched_id").alias("target_id"), F.col("matched_kind").alias("target_kind"), "match_class"
    )


def scored_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuzzy join: every candidate pair scored and classified."""
    return _checked(spark, "trn_scored_pairs", _scored(spark, tables_dir).select(*scoring.SCORED_COLUMNS))


def _deciding_duplicates(staged: matching.Staged) -> DataFrame:
    """What verdicts need of the duplicate pairs, for a single reader.

    They are not written: copies of one company form far more pairs than there are records, and a reader
    that adds them up by record does so where they are formed.
    """
    return matching.scored_pairs(staged, duplicates_only=True, shown=("company_name",)).select(*resolve.DECIDING_COLUMNS)


def _duplicates(spark: SparkSession, tables_dir: str) -> tuple[matching.Staged, DataFrame]:
    """Staged tables and their duplicate pairs, written once: a sort or a second reader would otherwise score them again."""
    staged = _staged(spark, tables_dir)
    return staged, materialize(matching.scored_pairs(staged, duplicates_only=True), "duplicates")


def scored_pairs_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate pairs alone, scores unrounded; pairs that are no match are never formed."""
    return _duplicates(spark, tables_dir)[1].select(*scoring.SCORED_COLUMNS)


def duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per duplicate pair, similarities rounded, for stewards."""
    report = resolve.duplicate_report(matching.scored_pairs(_staged(spark, tables_dir), duplicates_only=True))
    return _checked(spark, "dim_company_duplicates", report).orderBy("record_key", "matched_id")


def duplicate_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate pairs and the distinct records among them."""
    return reports.duplicate_totals(_deciding_duplicates(_staged(spark, tables_dir)))


def best_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair that decides each duplicate record's verdict."""
    return resolve.best_match(_deciding_duplicates(_staged(spark, tables_dir)))


def record_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record's verdict, ordered by record key."""
    staged = _staged(spark, tables_dir)
    status = matching.verdicts(staged, _deciding_duplicates(staged)).select(*resolve.RECORD_STATUS_COLUMNS)
    tests = ("status.not_null", "status.accepted_values", "record_key.not_null", "record_key.unique")
    return _checked(spark, "dim_record_status", status, *tests).orderBy("record_key")


def _insert_set(staged: matching.Staged, statuses: DataFrame) -> DataFrame:
    """The insert set: new records are numbered by their keys alone, and their values join them once."""
    ids = resolve.assign_ids(statuses, resolve.master_max_id(staged.master), DEFAULT_CONFIG).select("record_key", "company_id")
    return resolve.insert_set(staged.records.join(ids, "record_key"))


def _inserts(spark: SparkSession, tables_dir: str) -> tuple[matching.Staged, DataFrame]:
    staged = _staged(spark, tables_dir)
    return staged, _insert_set(staged, materialize(matching.statuses(staged), "status"))


def assign_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense new company ids continuing the master sequence."""
    return _inserts(spark, tables_dir)[1].select(F.col("source_record_key").alias("record_key"), "company_id")


def insert_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New records in the master schema with ids and provenance."""
    tests = ("company_id.not_null", "company_id.unique", "company_name.not_null")
    return _checked(spark, "dim_purchased_company", _inserts(spark, tables_dir)[1], *tests)


def company_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master plus imported companies, phones formatted."""
    staged, inserts = _inserts(spark, tables_dir)
    return resolve.company_dimension(staged.master, inserts)


def naive_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master and purchased rows side by side, collisions flagged."""
    staged = _staged(spark, tables_dir)
    naive = resolve.naive_import(staged.master, staged.records)
    return _checked(spark, "dm_naive_import", naive, "company_name.not_null", "source.not_null")


def collision_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive import ordered so one company's rows sit together."""
    return reports.collision_listing(naive_import_job(spark, tables_dir))


def flag_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by more than one master or purchased row."""
    staged = _staged(spark, tables_dir)
    return resolve.name_collisions(staged.master, staged.records)


def duplicate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of master companies and records linked by duplicate pairs, transitively."""
    return clusters.duplicate_clusters(_duplicates(spark, tables_dir)[1])


def hot_block_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block sizes per pass and key, and the pairs each block forms."""
    return reports.hot_block_report(_staged(spark, tables_dir).targets, DEFAULT_CONFIG)


# ---- checks over the matching ---------------------------------------------------------------


def check_unique_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs scored more than once; only rows that share an id are paired, as no others can repeat."""
    return quality.check_unique_pairs(matching.repeated_candidates(_staged(spark, tables_dir)))


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts outside the four accepted statuses."""
    return quality.check_accepted_values(matching.statuses(_staged(spark, tables_dir)), "status")


def check_match_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows and records with a blank matching name."""
    staged = _staged(spark, tables_dir)
    return quality.check_match_keys(staged.master, staged.records)


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys delivered more than once, repeats not removed."""
    keyed = _tables(spark, tables_dir).incoming().select(N.record_key("source_file", "row_num").alias("record_key"))
    return quality.check_unique(keyed, "record_key")


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records without a company name."""
    records = distinct_records(_tables(spark, tables_dir).incoming())
    keyed = records.withColumn("record_key", N.record_key("source_file", "row_num"))
    return quality.check_not_null(keyed, "company_name").select("record_key", "source_file", "row_num")


def check_issued_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported companies whose id master has since issued to another company."""
    t = _tables(spark, tables_dir)
    return quality.check_issued_ids(t.snapshot(), t.master())


def check_list_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered list headers that differ from the declared columns."""
    return quality.check_list_headers(_tables(spark, tables_dir).list_files())


# ---- sources and reports ---------------------------------------------------------------------


def load_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows with pinned types, their key checked."""
    return _checked(spark, "crm_company", _tables(spark, tables_dir).master(), "company_id.not_null", "company_id.unique", write=False)


def load_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias rows with pinned types, their key checked."""
    return _checked(spark, "company_alias", _tables(spark, tables_dir).aliases(), "alias.not_null", "alias.unique", write=False)


def pending_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files not yet loaded, in queue order."""
    t = _tables(spark, tables_dir)
    return reports.pending_files(t.list_files(), t.ledger())


def late_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded files that were overtaken by a file whose name sorts after theirs."""
    t = _tables(spark, tables_dir)
    return reports.late_file_report(t.ledger(), t.list_files())


def load_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest twelve runs since the latest reset."""
    return reports.load_history(_tables(spark, tables_dir).run_history())


def load_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's change in the company total."""
    return reports.load_deltas(_tables(spark, tables_dir).run_history())


def recent_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 200 audit rows."""
    return reports.recent_audit(_tables(spark, tables_dir).audit())


def sample_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 120 master rows sorted by every column."""
    return reports.sample_rows(_tables(spark, tables_dir).master(), 120)


def search_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the dimension snapshot whose text contains 'twelve oaks'."""
    return reports.search_companies(_tables(spark, tables_dir).snapshot(), "  Twelve OAKS ")


# ---- the import pipeline and its reports ----------------------------------------------------



class _Build:
    """The tables of a build over the ledger's files, as DataFrames (nothing written).

    Where only statuses and companies are needed (``deciding``), the duplicate pairs are not written.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, order_major: str = "source_file", deciding: bool = False):
        t = _tables(spark, tables_dir)
        self.t = t
        self.master = t.master()
        self.records = loaded_records(t.incoming(), t.ledger())
        self.staged = matching.stage(self.master, self.records, t.aliases(), DEFAULT_CONFIG, order_major)
        if deciding:
            self.status = materialize(matching.statuses(self.staged), "status")
            self.inserts = _insert_set(self.staged, self.status)
        else:
            self.duplicates = materialize(matching.scored_pairs(self.staged, duplicates_only=True), "duplicates")
            self.status = materialize(matching.verdicts(self.staged, self.duplicates), "status")
            start = resolve.master_max_id(self.staged.master)
            self.inserts = resolve.insert_set(resolve.assign_ids(self.status, start, DEFAULT_CONFIG, order_major))
        self.dimension = resolve.company_dimension(self.master, self.inserts)


def _import(spark: SparkSession, tables_dir: str, existing: bool = False):
    t = _tables(spark, tables_dir)
    store = Store.fresh(spark, "import")
    store.append("audit", t.audit())
    result = pipeline.import_lists(
        spark, t.master(), t.incoming(), t.aliases(), t.ledger(), store, DEFAULT_CONFIG,
        existing_dimension=t.snapshot() if existing else None,
    )
    return store, result


def import_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch import of the loaded files: one verdict per record, all tables published."""
    _, result = _import(spark, tables_dir)
    return result.verdicts.select(*pipeline.VERDICT_COLUMNS)


def publish_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record verdicts published for a run, then published again: one copy remains."""
    store, result = _import(spark, tables_dir)
    again = Run.start()
    store.publish("dim_record_status", result.verdicts.select(*pipeline.VERDICT_COLUMNS).withColumn("run_timestamp", again.stamp()), again)
    return store.read("dim_record_status")


def upsert_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous dimension snapshot upserted with this build's dimension."""
    store, _ = _import(spark, tables_dir, existing=True)
    return store.read("dim_company")


def audit_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows one build appends: one per published model.

    The build upserts the previous dimension snapshot, so dim_company counts the upserted rows.
    """
    return _import(spark, tables_dir, existing=True)[1].audit


def run_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of the build's nineteen data-quality checks."""
    return _import(spark, tables_dir)[1].checks


def export_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON export of the four result tables, with the records written for each."""
    store, _ = _import(spark, tables_dir)
    return pipeline.export_results(spark, store, f"{store.root}/export")


def import_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the import over the loaded files."""
    b = _Build(spark, tables_dir, deciding=True)
    return reports.import_summary(b.dimension, b.status)


def status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded records per verdict."""
    t = _tables(spark, tables_dir)
    staged = matching.stage(t.master(), loaded_records(t.incoming(), t.ledger()), t.aliases(), DEFAULT_CONFIG)
    return reports.status_counts(matching.statuses(staged))


def added_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New companies and records per loaded file."""
    b = _Build(spark, tables_dir, deciding=True)
    return reports.added_per_file(b.t.ledger(), b.status)


def _built_tables(b: _Build) -> dict[str, DataFrame]:
    """Every table the import builds but the full pair table, whose rows are too many to form for a report."""
    return {
        "stg_company": b.staged.master,
        "stg_purchased_company": b.staged.records,
        "dim_company_duplicates": b.duplicates,
        "dim_record_status": b.status,
        "dim_purchased_company": b.inserts,
        "dim_company": b.dimension,
        "dm_naive_import": resolve.naive_import(b.staged.master, b.staged.records),
    }


def _row_counts(b: _Build) -> DataFrame:
    candidates = blocking.count_candidates(b.staged.targets)
    counts = reports.table_row_counts(_built_tables(b))
    return counts.unionByName(candidates.select(F.lit("trn_scored_pairs").alias("table_name"), "row_count"))


def table_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table the import builds over the loaded files."""
    return _row_counts(_Build(spark, tables_dir))


def _first_scored_pairs(staged: matching.Staged, limit: int = 120) -> DataFrame:
    """Scored pairs of the first records that have any: they hold the first ``limit`` pairs by record key.

    Only targets that share a key with these few records are matched, so the others are never moved.
    """
    keys = materialize(blocking.records_with_candidates(staged.targets).orderBy("record_key").limit(limit), "first-keys")
    probe = materialize(staged.probe().join(keys, "record_key", "left_semi"), "first-records")
    shared = [columns[0] for _, columns in staged.config.passes]
    values = probe.agg(*[F.collect_set(c).alias(c) for c in shared]).first()
    near = staged.targets.where(reduce(or_, [F.col(c).isin(values[c]) for c in shared]))
    return matching.scored_pairs(replace(staged, targets=near), probe=probe).select(*scoring.SCORED_COLUMNS)


def refresh_console_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console data after a build: summary, verdicts, run log, queue, next list, row counts, audit, samples."""
    b = _Build(spark, tables_dir)
    sampled = {"crm_company": b.master, **_built_tables(b), "trn_scored_pairs": _first_scored_pairs(b.staged)}
    pending = reports.pending_files(b.t.list_files(), b.t.ledger())
    return reports.console_entries(
        reports.import_summary(b.dimension, b.status),
        reports.status_counts(b.status),
        reports.load_history(b.t.run_history()),
        pending,
        _row_counts(b),
        reports.recent_audit(b.t.audit()),
        reports.next_list_rows(b.t.incoming(), pending),
        {name: reports.sample_rows(df) for name, df in sampled.items()},
    )


def sample_built_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 120 rows of every table the import builds over the loaded files, cell by cell."""
    b = _Build(spark, tables_dir)
    return reports.sample_cells({
        **_built_tables(b),
        "stg_company": b.staged.master.select("company_id", *staging.MATCH_KEYS),
        "stg_purchased_company": b.staged.records.select("record_key", "source_file", "row_num", *staging.MATCH_KEYS),
        "trn_scored_pairs": _first_scored_pairs(b.staged),
        "dim_company_duplicates": resolve.duplicate_report(b.duplicates),
        "dim_record_status": b.status.select(*resolve.RECORD_STATUS_COLUMNS),
    })


def new_since_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the fresh dimension whose id the previous snapshot lacks."""
    b = _Build(spark, tables_dir, deciding=True)
    return reports.new_since(b.dimension, b.t.snapshot())


def _seeded_store(spark: SparkSession, t: TableSet, label: str) -> Store:
    """A fresh store holding the ledger's files as already landed and loaded."""
    store = Store.fresh(spark, label)
    run = Run.start()
    ledger = t.ledger()
    store.land(distinct_records(t.incoming().join(ledger.select("source_file"), "source_file", "left_semi")).select(*INCOMING_LIST.fieldNames()), ledger)
    store.publish("load_ledger", ledger, run)
    store.publish("dim_company", t.snapshot(), run)
    store.append("audit", t.audit())
    store.append("run_history", t.run_history())
    return store


def load_next_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and import the next pending file; verdicts of all loaded files in load order."""
    t = _tables(spark, tables_dir)
    store = _seeded_store(spark, t, "load-next")
    result = pipeline.load_next(spark, t.master(), t.incoming(), t.list_files(), t.aliases(), store)
    if result is None:
        b = _Build(spark, tables_dir, "load_seq")
        return b.status.select("record_key", "source_file", "row_num", "load_seq", "status", "matched_id", "matched_name")
    return result.verdicts.select("record_key", "source_file", "row_num", "load_seq", "status", "matched_id", "matched_name")


def assign_ids_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for the next file's new records, above every id in the snapshot and master.

    The new companies are upserted into the snapshot; ids that master has issued again are reported.
    """
    t = _tables(spark, tables_dir)
    nxt = pipeline.next_pending(t.list_files(), t.ledger())
    if nxt is None:
        return spark.createDataFrame([], "record_key string, company_id bigint")
    seq = (t.ledger().agg(F.max("load_seq")).collect()[0][0] or 0) + 1
    ledger = t.ledger().select("source_file", "load_seq").unionByName(
        spark.createDataFrame([(nxt, seq)], "source_file string, load_seq bigint")
    )
    records = loaded_records(t.incoming(), ledger)
    staged = matching.stage(t.master(), records, t.aliases(), DEFAULT_CONFIG, "load_seq")
    probe = staged.probe().where(F.col("source_file") == nxt)
    dups = matching.scored_pairs(staged, duplicates_only=True, probe=probe)
    status = matching.verdicts(staged, dups).where(F.col("source_file") == nxt)
    top = max(resolve.master_max_id(t.master()), resolve.master_max_id(t.snapshot()))
    inserts = materialize(resolve.insert_set(resolve.assign_ids(status, top, DEFAULT_CONFIG)), "inserts")
    companies = resolve.company_dimension(t.master().limit(0), inserts).withColumn("run_timestamp", Run.start().stamp())
    reissued = pipeline.Check("dim_company.company_id.reissued", "dim_company", quality.check_issued_ids(t.snapshot(), t.master()))
    dimension = pipeline.upsert_dimension(t.snapshot(), companies)
    pipeline.publish_checked(Store.fresh(spark, "assign-ids"), {"dim_company": dimension}, more=[reissued])
    return inserts.select(F.col("source_record_key").alias("record_key"), "company_id")


def reset_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start over: ledger and landing emptied, dimension rebuilt from master alone."""
    t = _tables(spark, tables_dir)
    store = _seeded_store(spark, t, "reset")
    return pipeline.reset_import(spark, t.master(), store)


def land_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered rows of listed files by file, repeats removed, and read them back."""
    t = _tables(spark, tables_dir)
    rows = distinct_records(t.incoming().join(t.list_files().select("source_file"), "source_file", "left_semi"))
    store = Store.fresh(spark, "landing")
    store.land(rows.select(*INCOMING_LIST.fieldNames()), t.list_files())
    landed = store.landing(INCOMING_LIST)
    keyed = landed.select(N.record_key("source_file", "row_num").alias("record_key"), *INCOMING_LIST.fieldNames())
    tests = ("landing.record_key.not_null", "landing.record_key.unique")
    return pipeline.publish_checked(store, {"landing": keyed}, tests, write=False)["landing"]


def read_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows of listed files, repeats kept, in the nine declared columns."""
    t = _tables(spark, tables_dir)
    return t.incoming().join(t.list_files().select("source_file"), "source_file", "left_semi").select(*INCOMING_LIST.fieldNames())


def stamp_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of newly delivered lists, parsed from their raw lines and stamped with file and number."""
    lines = _tables(spark, tables_dir).delivered_lines()
    return parse_lists(lines.select("source_file", F.expr(f"line_id div {LINES_PER_BLOCK}").alias("block"), F.col("line_id").alias("seq"), "line"))


def import_lists_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the next pending list alone and return all stored verdicts, earlier ones as they were."""
    t = _tables(spark, tables_dir)
    store = Store.fresh(spark, "lists")
    incremental.start_store(store, t.incoming(), t.ledger(), t.stored_verdicts(), t.snapshot(), t.aliases())
    incremental.import_next(spark, t.master(), t.incoming(), t.list_files(), t.aliases(), store)
    return incremental.verdicts(store)


def preview_next_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct row of the next pending list, before it is loaded."""
    t = _tables(spark, tables_dir)
    rows = reports.next_list_rows(t.incoming(), reports.pending_files(t.list_files(), t.ledger()))
    return distinct_records(rows).select(*INCOMING_LIST.fieldNames()).orderBy("row_num")


# ---- upkeep of master, dimension and aliases ------------------------------------------------


def calibrate_match_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each pattern of evidence is a true match, beside what the thresholds decide."""
    return upkeep.calibrate_match_rule(_staged(spark, tables_dir))


def suggest_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing names found at one street number with the same phone or website."""
    return upkeep.suggest_aliases(_staged(spark, tables_dir))


def alias_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate pairs that the import finds or loses because of each alias."""
    return upkeep.alias_effect(_staged(spark, tables_dir), _tables(spark, tables_dir).aliases())


def propose_master_fills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values for fields that master companies lack, taken from their duplicate records."""
    return upkeep.propose_master_fills(matching.scored_pairs(_staged(spark, tables_dir), duplicates_only=True))


def merge_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company id of the previous dimension with the id that survives; the merged dimension is published."""
    t = _tables(spark, tables_dir)
    merged = materialize(upkeep.merge_companies(t.snapshot(), t.aliases()), "merged")
    survivors = merged.where("company_id = survivor_id").select("company_id")
    _checked(spark, "dim_company", t.snapshot().join(survivors, "company_id", "left_semi"), "company_id.not_null", "company_id.unique")
    return merged


def resolve_new_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One company per cluster of records that master doesn't know, added to the dimension."""
    staged = _staged(spark, tables_dir)
    links = materialize(_deciding_duplicates(staged).select("record_key", "matched_side", "matched_id"), "links")
    new = materialize(upkeep.resolve_new_companies(staged, links), "new-companies")
    imported = new.select(
        *[c for c in new.columns if c != "records"], F.lit(None).cast("string").alias("primary_contact"),
        F.regexp_extract("source_record_key", "^(.*)-", 1).alias("source_file"),
    )
    _checked(spark, "dim_company", resolve.company_dimension(staged.master, imported), "company_id.not_null", "company_id.unique")
    return new


def missed_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely duplicates that no blocking pass compares, as zip and town are missing."""
    return upkeep.missed_duplicates(_staged(spark, tables_dir))


def withdraw_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take back the first loaded list with rows, and decide anew the records that duplicated its rows."""
    t = _tables(spark, tables_dir)
    first = t.ledger().join(t.incoming(), "source_file", "left_semi").agg(F.min("source_file")).first()[0]
    if first is None:
        return spark.createDataFrame([], "record_key string, old_matched_id string, status string, matched_id string, matched_name string")
    store, _ = _import(spark, tables_dir)
    store.land(t.incoming().join(t.ledger(), "source_file", "left_semi"))
    store.publish("load_ledger", t.ledger(), Run.start())
    return upkeep.withdraw_list(store, first)


def company_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each master company: those of the previous dimension and today's."""
    t = _tables(spark, tables_dir)
    stored = t.snapshot().where("source = 'crm_company'").select(
        "company_id", *upkeep.HISTORY_VALUES, F.lit(True).alias("is_current"), F.col("run_timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    return _checked(spark, "company_history", upkeep.update_history(stored, t.master(), Run.start().stamp()))
