import pytest
from pyspark.sql import functions as F

from firmmatch.operators import blocking, quality
from firmmatch.plans import jobs, matching, pipeline
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import INCOMING_LIST, LIST_FILES, LOAD_LEDGER

from scenario import EXPECTED_STATUS, frames


def _ledger(spark, files):
    return spark.createDataFrame([(f, i + 1, Run.start().started_at) for i, f in enumerate(files)], LOAD_LEDGER)


def test_import_publishes_tables_checks_and_audit(spark):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "test")
    result = pipeline.import_lists(spark, master, incoming, aliases, _ledger(spark, ["list_a", "list_b", "list_c"]), store)
    verdicts = {r["record_key"]: (r["status"], r["matched_id"]) for r in result.verdicts.collect()}
    assert verdicts == EXPECTED_STATUS
    checks = {r["check_name"]: r["failures"] for r in result.checks.collect()}
    assert len(checks) == 19
    assert checks["match_keys_present"] == 1  # the Greek-script name cleans to blank
    assert sum(v for k, v in checks.items() if k != "match_keys_present") == 0
    assert sorted(result.published) == sorted(pipeline.PUBLISHED_MODELS)
    audit = {r["model_name"]: r["row_count"] for r in store.audit().collect()}
    assert audit["dim_record_status"] == len(EXPECTED_STATUS)
    assert audit["dim_company"] == 5 + sum(1 for s, _ in EXPECTED_STATUS.values() if s == "new")
    stamps = store.read("dim_company").select("run_timestamp").distinct().collect()
    assert len(stamps) == 1


def test_repeated_candidates_are_counted_among_all_pairs(spark):
    master, incoming, aliases = frames(spark)
    # made-up row that repeats a company id in a town whose records are no duplicates of it
    twin = spark.createDataFrame([(2, "Pine Bakery", "99 Pine Street", "Springfield", "IL", "62701", None, None, None)], master.schema)
    master = master.unionByName(twin)
    result = pipeline.import_lists(spark, master, incoming, aliases, _ledger(spark, ["list_a"]), Store.fresh(spark, "test"))
    staged = matching.stage(master, incoming.where("source_file = 'list_a'").distinct(), aliases)
    expected = {tuple(r) for r in quality.check_unique_pairs(matching.scored_pairs(staged)).collect()}
    assert {r[0] for r in expected} == {f"list_a-00{i}" for i in range(1, 9)}
    assert {r["check_name"]: r["failures"] for r in result.checks.collect()}["unique_candidate_pairs"] == len(expected)
    # records under one key, and master rows without an id
    keyless = master.withColumn("company_id", F.when(F.col("company_id") > 3, F.col("company_id")))
    staged = matching.stage(keyless, incoming.distinct(), aliases)
    records = staged.records.withColumn("record_key", F.when(F.col("row_num") < 4, F.lit("same")).otherwise(F.col("record_key")))
    staged = matching.Staged(staged.master, records, blocking.match_targets(staged.master, records), staged.config)
    counted = lambda pairs: sorted(map(str, quality.check_unique_pairs(pairs).collect()))
    assert counted(matching.repeated_candidates(staged)) == counted(matching.scored_pairs(staged)) != []


def test_publishing_again_leaves_one_copy_and_upsert_is_idempotent(spark):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "test")
    ledger = _ledger(spark, ["list_a", "list_b"])
    first = pipeline.import_lists(spark, master, incoming, aliases, ledger, store)
    dim1 = store.read("dim_company").drop("run_timestamp").collect()
    second = pipeline.import_lists(spark, master, incoming, aliases, ledger, store, existing_dimension=store.read("dim_company"))
    dim2 = store.read("dim_company").drop("run_timestamp").collect()
    assert sorted(dim1) == sorted(dim2)
    assert store.read("dim_record_status").count() == first.verdicts.count() == second.verdicts.count()


def test_upsert_replaces_and_keeps(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "company_id long, company_name string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "company_id long, company_name string")
    got = sorted(tuple(r) for r in pipeline.upsert_dimension(old, new).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]


def test_file_by_file_equals_one_shot_in_name_order(spark):
    master, incoming, aliases = frames(spark)
    now = Run.start().started_at
    files = spark.createDataFrame(
        [(f, f + ".csv", "h", 1, now) for f in ("list_a", "list_b", "list_c", "list_d")], LIST_FILES
    )
    store = Store.fresh(spark, "test")
    for _ in range(4):
        result = pipeline.load_next(spark, master, incoming, files, aliases, store)
        assert result is not None
    # list_d is header-only: recorded in the ledger, no rows
    assert pipeline.load_next(spark, master, incoming, files, aliases, store) is None
    assert sorted(r[0] for r in store.ledger().select("source_file").collect()) == ["list_a", "list_b", "list_c", "list_d"]
    got = {r["record_key"]: (r["status"], r["matched_id"]) for r in result.verdicts.collect()}
    assert got == EXPECTED_STATUS
    history = store.run_history().collect()
    assert len(history) == 4
    new_in = lambda f: sum(1 for k, (s, _) in EXPECTED_STATUS.items() if s == "new" and k.startswith(f))
    assert {r["source_file"]: r["companies_added"] for r in history} == {f: new_in(f) for f in ("list_a", "list_b", "list_c", "list_d")}
    dim = store.read("dim_company")
    new = sum(1 for s, _ in EXPECTED_STATUS.values() if s == "new")
    assert dim.count() == 5 + new
    # later files were matched on their own against the stored records
    assert store.read_parts("staged_records", since="load_inputs").select("source_file").distinct().count() == 3
    # ids issued file by file equal the one-shot ids when files load in name order
    ids = {r["source_record_key"]: r["company_id"] for r in store.read("dim_purchased_company").collect()}
    one_shot = pipeline.import_lists(spark, master, incoming, aliases, _ledger(spark, ["list_a", "list_b", "list_c"]), Store.fresh(spark, "test"))
    assert ids == {r["source_record_key"]: r["company_id"] for r in one_shot.tables["dim_purchased_company"].collect()}


def test_reset_keeps_audit_and_rebuilds_from_master(spark):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "test")
    pipeline.import_lists(spark, master, incoming, aliases, _ledger(spark, ["list_a"]), store)
    audit_before = store.audit().count()
    dim = pipeline.reset_import(spark, master, store)
    assert dim.count() == 5
    assert dim.where(F.col("source") != "crm_company").count() == 0
    assert store.ledger().count() == 0
    assert store.audit().count() == audit_before
    assert [r["action"] for r in store.run_history().orderBy("run_id").collect()][-1] == "reset"


def _files(spark, *names):
    return spark.createDataFrame([(f, f + ".csv", "h", 1, Run.start().started_at) for f in names], LIST_FILES)


def _state(store):
    """Every published table of a store, without times."""
    names = [*pipeline.PUBLISHED_MODELS, "load_ledger"]
    return {n: sorted(map(str, store.read(n).drop("run_timestamp", "loaded_at").collect())) for n in names}


def test_a_stopped_load_leaves_no_trace(spark, monkeypatch):
    master, incoming, aliases = frames(spark)
    files = _files(spark, "list_b")
    store, whole = Store.fresh(spark, "stopped"), Store.fresh(spark, "whole")
    pipeline.load_next(spark, master, incoming, files, aliases, whole)
    write = Store.write

    for stop_at in ("landing", "loaded_pairs", "run_history"):

        def stop_after_write(self, name, df, run, stop_at=stop_at):
            out = write(self, name, df, run)
            if name == stop_at:
                raise InterruptedError
            return out

        with monkeypatch.context() as m, pytest.raises(InterruptedError):
            m.setattr(Store, "write", stop_after_write)
            pipeline.load_next(spark, master, incoming, files, aliases, store)
    pipeline.load_next(spark, master, incoming, files, aliases, store)
    assert _state(store) == _state(whole)
    assert store.run_history().count() == 1


def test_landing_a_list_replaces_that_list_alone(spark):
    _, incoming, _ = frames(spark)
    store = Store.fresh(spark, "landing")
    part = lambda f: incoming.where(F.col("source_file") == f)
    landed = lambda: sorted((r["source_file"], r["row_num"]) for r in store.landing(INCOMING_LIST).collect())
    rows = lambda *fs: sorted((r["source_file"], r["row_num"]) for r in incoming.where(F.col("source_file").isin(*fs)).collect())
    store.land(part("list_a"))
    store.land(part("list_b"))
    assert landed() == rows("list_a", "list_b")
    store.land(incoming.where("source_file <> 'list_b'"))
    store.land(part("list_a").where("row_num = 2"))
    assert landed() == sorted([("list_a", 2), *rows("list_b", "list_c")])
    # a list that comes again without rows has none left
    store.land(part("list_b").limit(0), spark.createDataFrame([("list_b",)], "source_file string"))
    assert landed() == sorted([("list_a", 2), *rows("list_c")])


def test_a_list_delivered_again_leaves_no_old_rows(spark):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "again")
    store.land(incoming.where("source_file = 'list_a'"))
    store.publish("load_ledger", _ledger(spark, ["list_a"]), Run.start())
    store.land(incoming.where("source_file = 'list_a' and row_num = 1"))
    result = pipeline.load_next(spark, master, incoming, _files(spark, "list_a", "list_b"), aliases, store)
    assert sorted(r["record_key"] for r in result.verdicts.collect()) == ["list_a-001", "list_b-001", "list_b-002", "list_b-003"]


def test_after_a_reset_loads_start_afresh(spark):
    master, incoming, aliases = frames(spark)
    store, fresh = Store.fresh(spark, "reset"), Store.fresh(spark, "fresh")
    pipeline.load_next(spark, master, incoming, _files(spark, "list_a"), aliases, store)
    audit = store.audit().count()
    pipeline.reset_import(spark, master, store)
    assert store.landing(INCOMING_LIST).count() == 0 and store.read("dim_record_status").count() == 0
    for s in (store, fresh):
        pipeline.load_next(spark, master, incoming, _files(spark, "list_b"), aliases, s)
    assert _state(store) == _state(fresh)
    assert store.audit().count() == audit + fresh.audit().count()


def test_master_growing_between_loads_renews_verdicts_and_keeps_ids(spark):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "grown")
    files = _files(spark, "list_a", "list_b")
    pipeline.load_next(spark, master, incoming, files, aliases, store)
    issued = {r["source_record_key"]: r["company_id"] for r in store.read("dim_purchased_company").collect()}
    more = spark.createDataFrame([(12, "Hooli", "9 Elm Road", "Springfield", "IL", "62701", None, None, None)], master.schema)
    result = pipeline.load_next(spark, master.unionByName(more), incoming, files, aliases, store)
    verdicts = {r["record_key"]: (r["status"], r["matched_id"]) for r in result.verdicts.collect()}
    assert verdicts["list_a-007"] == verdicts["list_b-002"] == ("duplicate_of_crm", "12")
    dimension = {r["source_record_key"]: r["company_id"] for r in store.read("dim_company").where("source_record_key is not null").collect()}
    kept = {k: i for k, i in issued.items() if i != 12}
    assert kept.items() <= dimension.items()
    assert dimension["list_b-003"] > max(issued.values())


def test_importing_fewer_files_deletes_no_company(spark):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "fewer")
    pipeline.import_lists(spark, master, incoming, aliases, _ledger(spark, ["list_a", "list_b"]), store)
    before = {(r["company_id"], r["company_name"]) for r in store.read("dim_company").collect()}
    pipeline.import_lists(spark, master, incoming, aliases, _ledger(spark, ["list_b", "list_c"]), store)
    assert before < {(r["company_id"], r["company_name"]) for r in store.read("dim_company").collect()}


def test_exported_times_are_utc(spark, tmp_path):
    master, incoming, aliases = frames(spark)
    store = Store.fresh(spark, "export")
    pipeline.reset_import(spark, master, store)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        pipeline.export_results(spark, store, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    stamps = [r["run_timestamp"] for r in spark.read.json(str(tmp_path / "dim_company"), schema="run_timestamp string").collect()]
    assert len(stamps) == 5 and all(t.endswith(("Z", "+00:00")) for t in stamps)
    # field names repeat in every record, so plain text would take many times the space of the tables
    assert all(p.name.endswith(".json.gz") for p in (tmp_path / "dim_company").glob("part-*"))


def test_checks_fail_on_broken_input(spark):
    df = spark.createDataFrame([("a", "new"), ("a", "NEW"), (None, None)], "record_key string, status string")
    assert quality.check_unique(df, "record_key").count() == 1
    assert quality.check_not_null(df, "record_key").count() == 1
    assert [tuple(r) for r in quality.check_accepted_values(df, "status").collect()] == [("NEW", 1)]
    files = spark.createDataFrame(
        [
            ("ok", "company_name,address_1,address_2,address_3,city,state,zip,website,primary_phone_number"),
            ("odd", "address_1, company_name,address_2,city,state,zip,primary_phone_number,notes"),
        ],
        "source_file string, header string",
    )
    rows = [tuple(r) for r in quality.check_list_headers(files).collect()]
    assert rows == [("odd", "address_3,website", "notes", True)]


def test_single_table_jobs_publish_and_check(spark, data_dir, monkeypatch):
    folder, stores, fresh = data_dir + "/sf0.001", [], Store.fresh
    monkeypatch.setattr(Store, "fresh", lambda *args: stores.append(fresh(*args)) or stores[-1])
    checked = lambda: {r["check_name"]: r["failures"] for r in stores[-1].read("check_results").collect()}

    ids = {r["company_id"] for r in jobs.assign_ids_incremental_job(spark, folder).collect()}
    snapshot, master = jobs.TableSet(spark, folder).snapshot(), jobs.TableSet(spark, folder).master()
    before = {r[0] for r in snapshot.select("company_id").collect()}
    assert ids and not ids & before
    assert {r[0] for r in stores[-1].read("dim_company").select("company_id").collect()} == before | ids
    reissued = quality.check_issued_ids(snapshot, master).count()
    assert checked() == {"dim_company.company_id.reissued": reissued}
    if reissued:
        assert stores[-1].read("check_failures/dim_company.company_id.reissued").count() == reissued

    naive = jobs.naive_import_job(spark, folder)
    nameless = naive.where("company_name is null").count()
    assert checked() == {"dm_naive_import.company_name.not_null": nameless, "dm_naive_import.source.not_null": 0}
    assert stores[-1].read("dm_naive_import").count() == naive.count()
    for job, tests in ((jobs.load_master_job, 2), (jobs.load_aliases_job, 2), (jobs.land_lists_job, 2), (jobs.record_status_job, 4), (jobs.insert_set_job, 3)):
        assert job(spark, folder).count() > 0
        assert len(checked()) == tests
    report = jobs.duplicate_report_job(spark, folder)
    assert stores[-1].read("dim_company_duplicates").count() == report.count() > 0


def test_an_import_writes_each_published_table_once(spark):
    master, incoming, aliases = frames(spark)
    ledger = spark.createDataFrame([("list_a", 1, None), ("list_b", 2, None), ("list_c", 3, None)], "source_file string, load_seq long, loaded_at timestamp")
    store = Store.fresh(spark, "once")
    result = pipeline.import_lists(spark, master, incoming, aliases, ledger, store)
    assert not [name for name in store.rows_written if name.startswith("work/")]
    assert {(r["source_file"], r["load_seq"]) for r in result.verdicts.collect()} == {("list_a", 1), ("list_b", 2), ("list_c", 3)}
