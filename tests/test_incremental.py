"""Importing one list at a time leaves the files of all others alone."""

import os

from pyspark.sql import functions as F

from firmmatch.plans import incremental, jobs
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import LIST_FILES, LOAD_LEDGER

from scenario import EXPECTED_STATUS, frames


def test_lists_one_by_one(spark):
    master, incoming, aliases = frames(spark)
    now = Run.start().started_at
    files = spark.createDataFrame([(f, f + ".csv", "h", 1, now) for f in ("list_a", "list_b", "list_c", "list_d")], LIST_FILES)
    store = Store.fresh(spark, "lists")
    dimension = spark.createDataFrame([(40, "Kept", "list_0-001")], "company_id long, company_name string, source_record_key string")
    # made-up verdicts: one of an earlier list that matching would not give, one that a stopped load left behind
    stored = [("list_0-001", "list_0", "new", None, None), ("list_b-009", "list_b", "new", None, None), ("list_b-001", "list_0", "new", None, None)]
    verdicts = spark.createDataFrame(stored, "record_key string, source_file string, status string, matched_id string, matched_name string")
    incremental.start_store(store, incoming.limit(0), spark.createDataFrame([("list_0", 7, now)], LOAD_LEDGER), verdicts, dimension, aliases)

    def data_files():
        folder = store.root.removeprefix("file:") + "/tables"
        files = [os.path.join(d, f) for d, _, names in os.walk(folder) if "/list_" in d for f in names]
        return {f: os.stat(f).st_mtime_ns for f in files}

    for name in ("list_a", "list_b", "list_c", "list_d"):
        before = data_files()
        assert incremental.import_next(spark, master, incoming, files, aliases, store) == name
        after = data_files()
        assert before.items() <= after.items() and len(after) > len(before)
    assert incremental.import_next(spark, master, incoming, files, aliases, store) is None
    got = {r["record_key"]: (r["status"], r["matched_id"]) for r in incremental.verdicts(store).collect()}
    assert got == {**EXPECTED_STATUS, "list_0-001": ("new", None)}
    assert {r["source_file"]: r["load_seq"] for r in store.ledger().collect()} == {"list_0": 7, "list_a": 8, "list_b": 9, "list_c": 10, "list_d": 11}
    added = {r["source_record_key"]: r["company_id"] for r in incremental.companies(store).collect()}
    new = [k for k, (status, _) in EXPECTED_STATUS.items() if status == "new"]
    assert added == {"list_0-001": 40, **{k: 41 + i for i, k in enumerate(new)}}


def test_next_list_of_the_tables(spark, data_dir):
    folder = data_dir + "/sf0.001"
    t = jobs.TableSet(spark, folder)
    name = t.list_files().join(t.ledger(), "source_file", "left_anti").agg(F.min("source_file")).first()[0]
    got = {r["record_key"]: tuple(r)[1:] for r in jobs.import_lists_incremental_job(spark, folder).collect()}
    loaded = {r["record_key"]: (r["source_file"], r["status"], r["matched_id"], r["matched_name"]) for r in jobs.load_next_list_job(spark, folder).collect()}
    stored = {r["record_key"]: (r["source_file"], r["status"], r["matched_id"], r["matched_name"]) for r in t.stored_verdicts().collect()}
    assert got == {**{k: v for k, v in stored.items() if v[0] != name}, **{k: v for k, v in loaded.items() if v[0] == name}}
