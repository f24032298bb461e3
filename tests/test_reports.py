"""Console and steward reports on small tables with their expected rows written out."""

import json
from collections import Counter
from datetime import datetime, timezone

from firmmatch.operators import reports
from firmmatch.plans import jobs, matching
from firmmatch.schemas import BUILD_AUDIT, COMPANY_SNAPSHOT, INCOMING_LIST, LIST_FILES, LOAD_LEDGER, RUN_HISTORY


def day(n, hour=0):
    return datetime(2024, 1, n, hour, tzinfo=timezone.utc)


def run(run_id, at, action="load", total=10):
    return (run_id, at, action, None, 19, 0, 1, total)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def statuses(spark):
    rows = [("a-001", "a", "new"), ("a-002", "a", "duplicate_of_crm"), ("b-001", "b", "duplicate_within_file"), ("b-002", "b", "new"), ("b-003", "b", "new")]
    return spark.createDataFrame(rows, "record_key string, source_file string, status string")


def test_summary_and_counts(spark):
    dimension = spark.createDataFrame([(1, "crm_company"), (2, "crm_company"), (3, "a")], "company_id long, source string")
    assert tuples(reports.import_summary(dimension, statuses(spark))) == [(3, 1, 5, 2)]
    assert tuples(reports.import_summary(dimension.limit(0), statuses(spark).limit(0))) == [(0, 0, 0, 0)]
    assert set(tuples(reports.status_counts(statuses(spark)))) == {("new", 3), ("duplicate_of_crm", 1), ("duplicate_within_file", 1)}
    ledger = spark.createDataFrame([("a", 2, day(2)), ("b", 1, day(1)), ("empty", 3, day(3))], LOAD_LEDGER)
    assert set(tuples(reports.added_per_file(ledger, statuses(spark)))) == {("a", 2, 1, 2), ("b", 1, 2, 3), ("empty", 3, 0, 0)}
    assert set(tuples(reports.table_row_counts({"x": ledger, "y": ledger.limit(0)}))) == {("x", 3), ("y", 0)}


def test_run_log_starts_at_the_latest_reset(spark):
    runs = [run(1, day(1), "reset"), run(2, day(2)), run(4, day(3), "reset", 5), run(3, day(3)), run(5, day(3), total=8), run(6, day(4), total=9)]
    log = spark.createDataFrame(runs, RUN_HISTORY)
    assert [r.run_id for r in reports.load_history(log).collect()] == [6, 5, 4]
    assert [r.run_id for r in reports.load_history(log, 2).collect()] == [6, 5]
    assert [r.run_id for r in reports.load_history(log.where("action = 'load'")).collect()] == [6, 5, 3, 2]
    deltas = {r.run_id: r.total_delta for r in reports.load_deltas(log).collect()}
    assert deltas == {1: None, 2: 0, 3: 0, 4: -5, 5: 3, 6: 1}


def test_recent_audit_keeps_repeats(spark):
    rows = [("m", 2, "x", day(1)), ("m", 1, "x", day(1)), ("k", 9, "y", day(1)), ("z", 1, "z", day(2)), ("z", 1, "z", day(2))]
    got = reports.recent_audit(spark.createDataFrame(rows, BUILD_AUDIT), 4).collect()
    assert [(r.model_name, r.row_count) for r in got] == [("z", 1), ("z", 1), ("k", 9), ("m", 1)]


def test_samples_sort_nulls_last(spark):
    df = spark.createDataFrame([(None, "a"), (2, None), (2, "b"), (1, "c")], "x long, y string")
    assert tuples(reports.sample_rows(df, 3)) == [(1, "c"), (2, "b"), (2, None)]


def test_sampled_cells(spark):
    mixed = spark.createDataFrame([(None, 0.5, True), ("b", None, False), ("a", 1.5, None)], "x string, y double, z boolean")
    counts = spark.createDataFrame([(7,)], "n long")
    got = tuples(reports.sample_cells({"mixed": mixed, "counts": counts, "none": counts.limit(0)}, 2))
    assert sorted(got, key=repr) == sorted([
        ("mixed", 1, "x", "a", None), ("mixed", 1, "y", None, 1.5), ("mixed", 1, "z", None, None),
        ("mixed", 2, "x", "b", None), ("mixed", 2, "y", None, None), ("mixed", 2, "z", "false", None), ("counts", 1, "n", "7", None),
    ], key=repr)


def test_built_tables_are_sampled(spark, data_dir):
    folder = data_dir + "/sf0.001"
    cells = jobs.sample_built_tables_job(spark, folder).collect()
    b = jobs._Build(spark, folder)
    pairs = matching.scored_pairs(b.staged).select(*jobs.scoring.SCORED_COLUMNS)
    for name, whole in (("trn_scored_pairs", pairs), ("dim_company", b.dimension)):
        at = {(r["position"], r["column_name"]): r["value"] if r["number"] is None else r["number"] for r in cells if r["table_name"] == name}
        text = lambda v: v if v is None or isinstance(v, float) else str(v).lower() if isinstance(v, bool) else str(v)
        everything = sorted(whole.collect(), key=lambda r: [(v is None, v.encode() if isinstance(v, str) else v or 0) for v in r])
        assert at == {(i, c): text(r[c]) for i, r in enumerate(everything[:120], 1) for c in whole.columns}
    assert len({r["table_name"] for r in cells}) == 8


def test_search_spans_fields_and_skips_missing_ones(spark):
    company = lambda i, name, address, city, site: (i, name, address, city, None, None, None, site, None, "crm_company", None, day(1))
    rows = [company(3, "The Twelve", "Oaks Road 1", "X", None), company(1, "TWELVE OAKS", None, None, None), company(2, "Twelve", None, "Oaks", "n.example"), company(4, None, None, None, None)]
    dimension = spark.createDataFrame(rows, COMPANY_SNAPSHOT)
    assert [r.company_id for r in reports.search_companies(dimension, "  Twelve OAKS ").collect()] == [1, 2, 3]
    assert reports.search_companies(dimension, "null").count() == 0
    assert reports.search_companies(dimension, " ").count() == 4
    fresh = dimension.unionByName(spark.createDataFrame([company(9, "New", None, None, None)], COMPANY_SNAPSHOT))
    assert [r.company_id for r in reports.new_since(fresh, dimension).collect()] == [9]


def test_collisions_list_master_first(spark):
    naive = spark.createDataFrame([("k2", "a"), ("k1", "b"), ("k1", "a"), ("k1", "crm_company")], "cluster_key string, source string")
    assert tuples(reports.collision_listing(naive)) == [("k1", "crm_company"), ("k1", "a"), ("k1", "b"), ("k2", "a")]


def test_console_shows_the_next_list_and_samples(spark):
    files = spark.createDataFrame([(n, f"{n}.csv", "", 1, day(1)) for n in ("c", "b", "a")], LIST_FILES)
    ledger = spark.createDataFrame([("a", 1, day(1))], LOAD_LEDGER)
    incoming = spark.createDataFrame([(f, 1, f"{f} ltd", *[None] * 8) for f in "abc"], INCOMING_LIST)
    pending = reports.pending_files(files, ledger)
    assert [(r.source_file, r.queue_pos) for r in pending.orderBy("queue_pos").collect()] == [("b", 1), ("c", 2)]
    dimension = spark.createDataFrame([(1, "crm_company")], "company_id long, source string")
    entries = reports.console_entries(
        reports.import_summary(dimension, statuses(spark)), reports.status_counts(statuses(spark)), spark.createDataFrame([run(1, day(1))], RUN_HISTORY),
        pending, reports.table_row_counts({"x": ledger}), spark.createDataFrame([("m", 2, "x", day(1))], BUILD_AUDIT),
        reports.next_list_rows(incoming, pending), {"dim_company": dimension},
    ).collect()
    shown = {(r.section, r.position, r.item): r.value for r in entries}
    assert len(entries) == 4 + 3 + 1 + 2 + 1 + 1 + 1 + 1
    assert json.loads(shown["next_list", 1, "b"]) == {"company_name": "b ltd"}
    assert json.loads(shown["sample", 0, "dim_company"]) == {"company_id": 1, "source": "crm_company"}
    assert shown["summary", 0, "duplicates_blocked"] == "2" and shown["row_counts", 0, "x"] == "1"


def test_console_samples_and_counts_every_built_table(spark, data_dir):
    folder = data_dir + "/sf0.001"
    entries = jobs.refresh_console_job(spark, folder).collect()
    counts = {r["item"]: int(r["value"]) for r in entries if r["section"] == "row_counts"}
    samples = Counter(r["item"] for r in entries if r["section"] == "sample")
    assert counts.keys() == {
        "stg_company", "stg_purchased_company", "trn_scored_pairs", "dim_company_duplicates",
        "dim_record_status", "dim_purchased_company", "dim_company", "dm_naive_import",
    }
    assert {name: samples[name] for name in counts} == {name: min(120, n) for name, n in counts.items()}
    assert samples["crm_company"] > 0
    # the sampled pairs are the first of the whole pair table
    shown = sorted((p["record_key"], p["matched_side"], p["matched_id"]) for p in (json.loads(r["value"]) for r in entries if r["item"] == "trn_scored_pairs" and r["section"] == "sample"))
    pairs = matching.scored_pairs(jobs._Build(spark, folder).staged).select(*jobs.scoring.SCORED_COLUMNS)
    first = reports.sample_rows(pairs).collect()
    assert shown == sorted((r["record_key"], r["matched_side"], r["matched_id"]) for r in first)
