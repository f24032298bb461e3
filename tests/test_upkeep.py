"""Upkeep of master, dimension and aliases, against plain Python over the full table of scored pairs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from firmmatch.functions.similarity import jaro_winkler_py
from firmmatch.operators import reports, staging
from firmmatch.plans import jobs, matching, upkeep
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import INCOMING_LIST

from scenario import frames


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir + "/sf0.001"


@pytest.fixture(scope="module")
def staged(spark, folder):
    return jobs._staged(spark, folder)


@pytest.fixture(scope="module")
def pairs(staged):
    """Every candidate pair at one street number, scored, with both sides' keys."""
    return matching.scored_pairs(staged).where("street_match").collect()


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_suggested_aliases(staged, pairs):
    found = defaultdict(lambda: [0, set(), set()])
    for r in pairs:
        if (r["phone_match"] or r["domain_match"]) and r["name_match"] and r["t_name_match"] and r["name_sim"] < 0.8:
            entry = found[tuple(sorted((r["name_match"], r["t_name_match"])))]
            entry[0] += 1
            entry[1].add(r["record_key"])
            entry[2].add(r["source_file"])
    assert rows(upkeep.suggest_aliases(staged)) == sorted((*names, n, len(r), len(f)) for names, (n, r, f) in found.items())


def test_alias_effect(spark, folder, staged, pairs):
    aliases = jobs.TableSet(spark, folder).aliases()
    canonical = {r["alias_norm"]: r["target"] for r in staging.alias_map(aliases).collect()}
    names = {("crm", str(r["company_id"])): r["name_norm"] for r in staged.master.collect()}
    names |= {("purchased", r["record_key"]): r["name_norm"] for r in staged.records.collect()}
    used = Counter((kind, name) for (kind, _), name in names.items())
    gained, lost = Counter(), Counter()
    for r in pairs:
        sides = names["purchased", r["record_key"]], names[r["matched_kind"], r["matched_id"]]
        for alias in {s for s in sides if canonical.get(s)}:
            name_sim = jaro_winkler_py(*[s if s == alias else canonical.get(s) or s for s in sides])
            near = (r["zip_match"] or r["city_match"]) and name_sim >= 0.85 and r["addr_sim"] >= 0.7
            without = near or ((r["phone_match"] or r["domain_match"]) and name_sim >= 0.8)
            gained[alias] += r["match_class"] == "duplicate" and not without
            lost[alias] += bool(r["match_class"] != "duplicate" and without)
    got = upkeep.alias_effect(staged, aliases)
    assert got.columns == ["alias_norm", "companies", "records", "gained", "lost"]
    assert rows(got) == sorted(((a, used["crm", a], used["purchased", a], gained[a], lost[a]) for a in canonical), key=repr)
    assert sum(gained.values()) > 0


def fill_rows(pairs):
    votes = defaultdict(Counter)
    for r in pairs:
        if r["match_class"] == "duplicate" and r["matched_side"] == "crm":
            for field, key in upkeep.FILLED.items():
                if r["t_" + key] is None and r[key] is not None:
                    votes[int(r["matched_id"]), field][r[key]] += 1
    best = {k: min(v, key=lambda value: (-v[value], value)) for k, v in votes.items()}
    return sorted(((*k, best[k], v[best[k]], sum(v.values()) - v[best[k]]) for k, v in votes.items()), key=repr)


def test_master_fills(spark, staged, pairs):
    assert rows(upkeep.propose_master_fills(matching.scored_pairs(staged, duplicates_only=True))) == fill_rows(pairs)
    # made-up records: two zips tie, one town outvotes another, and a phone that master has is left alone
    schema = "matched_side string, matched_id string, " + ", ".join(f"{k} string, t_{k} string" for k in upkeep.FILLED.values())
    dup = lambda zip5, city, side="crm": (side, "7", zip5, None, city, None, "1", "2", None, None)
    made = [dup("2", "b"), dup("1", "b"), dup(None, "a"), dup("2", "x", "within_file"), dup("1", None), dup("2", None)]
    assert rows(upkeep.propose_master_fills(spark.createDataFrame(made, schema))) == [(7, "city", "b", 2, 1), (7, "zip", "1", 2, 2)]


def groups_of(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return list(groups.values())


def test_merged_companies(spark):
    # made-up dimension: a chain of three whose ends differ, a pair that master lacks, and a company by itself
    company = lambda i, name, number, phone, source: (i, name, f"{number} Oak Street", "Springfield", "IL", "62701", phone, None, None, source, None)
    made = [
        company(50, "Harbor Street Bakery", 12, None, "list_a.csv"), company(9, "Harbor Street Bakeries", 12, "217-555-0101", "crm_company"),
        company(30, "Harbor Stret Bakeries Ltd", 12, "217-555-0101", "crm_company"), company(80, "Quince Optics", 4, None, "list_a.csv"),
        company(70, "Quince Optics Inc", 4, None, "list_b.csv"), company(5, "Quince Optics", 5, None, "list_b.csv"),
    ]
    dimension = spark.createDataFrame(made, "company_id long, company_name string, address string, city string, state string, zip string, phone_number string, website string, primary_contact string, source string, source_record_key string")
    aliases = spark.createDataFrame([], "alias string, canonical_name string")
    assert rows(upkeep.merge_companies(dimension, aliases)) == sorted([(50, 9, 3), (9, 9, 3), (30, 9, 3), (80, 70, 2), (70, 70, 2), (5, 5, 1)], key=repr)
    # an imported company with a smaller id never survives a master company
    assert rows(upkeep.merge_companies(dimension.withColumn("company_id", F.when(F.col("company_id") == 50, 1).otherwise(F.col("company_id"))), aliases))[0] == (1, 9, 3)


def test_copies_of_a_company_are_not_all_compared_with_each_other(spark, monkeypatch):
    shape = "company_id long, company_name string, address string, city string, state string, zip string, phone_number string, website string, source string"
    made = [(n, "Globex" if n % 2 else "Globexx", "500 Industrial Pkwy", "Springfield", "IL", "62565", None, None, "crm_company") for n in range(1, 41)]
    nameless = [(n, None, "500 Industrial Pkwy", "Springfield", "IL", "62565", None, None, "crm_company") for n in (50, 51)]
    found, components = [], upkeep.clusters.connected_components
    monkeypatch.setattr(upkeep.clusters, "connected_components", lambda links: found.append(links.count()) or components(links))
    merged = upkeep.merge_companies(spark.createDataFrame(made + nameless, shape), spark.createDataFrame([], "alias string, canonical_name string"))
    assert rows(merged) == sorted([*((n, 1, 40) for n in range(1, 41)), (50, 50, 1), (51, 51, 1)], key=repr)
    assert found[0] < 50


def test_new_companies(staged, pairs):
    dups = [r for r in pairs if r["match_class"] == "duplicate"]
    groups = groups_of([(r["record_key"], r["matched_id"]) for r in dups])
    master = {r["matched_id"] for r in dups if r["matched_side"] == "crm"}
    records = {r["record_key"]: r for r in staged.records.collect()}
    grouped = set().union(*groups)
    companies = [sorted(g, key=lambda k: (records[k]["source_file"], records[k]["row_num"])) for g in [*groups, *({k} for k in records if k not in grouped)] if not g & master]
    companies.sort(key=lambda g: (records[g[0]]["source_file"], records[g[0]]["row_num"]))
    top = staged.master.agg(F.max("company_id")).first()[0]
    first = lambda g, c: next((records[k][c] for k in g if (records[k][c] or "").strip(" ")), None)
    want = [(top + n, *[first(g, c) for c in ("company_name", "city", "zip", "primary_phone_number", "website")], g[0], len(g)) for n, g in enumerate(companies, 1)]
    got = upkeep.resolve_new_companies(staged, matching.scored_pairs(staged, duplicates_only=True))
    assert rows(got.select("company_id", "company_name", "city", "zip", "phone_number", "website", "source_record_key", "records")) == sorted(want, key=repr)


def test_missed_duplicates(spark, staged):
    # made-up rows beside the tables' own: each side lacks what the other would need
    master, _, aliases = frames(spark)
    record = lambda n, city, zip5, phone=None: ("list_q", n, "Globex", "500 Industrial Pkwy", None, None, city, "IL", zip5, None, phone)
    made = spark.createDataFrame([record(1, None, None), record(2, None, "62565"), record(3, None, None, "217-555-0199"), record(4, "Elsewhere", None), record(5, None, "11111")], INCOMING_LIST)
    small = matching.stage(master, made, aliases)
    for sides in (small, staged):
        records, targets = sides.records.collect(), sides.targets.collect()
        by_street = defaultdict(list)
        for t in targets:
            by_street[t["street_num"]].append(t)
        want = []
        for r in records:
            for t in by_street[r["street_num"]] if r["street_num"] else ():
                equal = lambda c: None if r[c] is None or t[c] is None else r[c] == t[c]
                town = False if False in (equal("city_norm"), equal("state_norm")) else None if None in (equal("city_norm"), equal("state_norm")) else True
                if (t["target_kind"] == "crm" or t["ord"] < r["ord"]) and equal("zip5") is None and town is None and not equal("phone10") and not equal("web_domain"):
                    if jaro_winkler_py(r["name_match"], t["name_match"]) >= 0.85 and jaro_winkler_py(r["address_norm"], t["address_norm"]) >= 0.7:
                        want.append((r["record_key"], t["target_id"]))
        got = upkeep.missed_duplicates(sides)
        assert rows(got.select("record_key", "matched_id")) == sorted(want)
    assert len(rows(upkeep.missed_duplicates(small))) > 2


def test_withdrawn_list(spark, folder):
    t = jobs.TableSet(spark, folder)
    name = t.ledger().join(t.incoming(), "source_file", "left_semi").agg(F.min("source_file")).first()[0]
    verdicts = lambda ledger: {
        r["record_key"]: r for r in jobs.pipeline.import_lists(spark, t.master(), t.incoming(), t.aliases(), ledger, Store.fresh(spark, "test")).verdicts.collect()
    }
    old, new = verdicts(t.ledger()), verdicts(t.ledger().where(F.col("source_file") != name))
    gone = {k for k, r in old.items() if r["source_file"] == name}
    want = [(k, old[k]["matched_id"], r["status"], r["matched_id"], r["matched_name"]) for k, r in new.items() if old[k]["matched_id"] in gone]
    assert rows(jobs.withdraw_list_job(spark, folder)) == sorted(want, key=repr)


def test_history_keeps_every_version(spark):
    master, _, _ = frames(spark)
    at = lambda day: F.lit(f"2024-01-0{day}").cast("timestamp")
    empty = master.limit(0).select("company_id", *upkeep.HISTORY_VALUES, F.lit(True).alias("is_current"), at(1).alias("valid_from"), at(1).alias("valid_to"))
    first = upkeep.update_history(empty, master, at(1))
    assert first.where("is_current and valid_to is null").count() == 5 == first.count()
    assert rows(upkeep.update_history(first, master, at(2))) == rows(first)
    edited = master.where("company_id <> 3").withColumn("city", F.when(F.col("company_id") == 2, F.lit(None)).otherwise(F.col("city")))
    second = upkeep.update_history(first, edited, at(2))
    found = [(r["company_id"], r["city"], r["is_current"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in second.collect() if r["company_id"] in (2, 3)]
    assert sorted(found, key=repr) == sorted([(2, "Springfield", False, 1, 2), (2, None, True, 2, None), (3, "Shelbyville", False, 1, 2)], key=repr)


def test_late_files(spark):
    random.seed(4)
    for size in (0, 1, 2, 7, 40):
        order = random.sample(range(size), size)
        ledger = spark.createDataFrame([(f"f{i:03d}", s, Run.start().started_at) for i, s in enumerate(order)], "source_file string, load_seq long, loaded_at timestamp")
        files = ledger.select("source_file", F.col("loaded_at").alias("arrived_at"))
        got = {r["source_file"]: r["overtaken_by"] for r in reports.late_file_report(ledger, files).collect()}
        counts = {f"f{i:03d}": sum(g < s for g in order[i + 1 :]) for i, s in enumerate(order)}
        assert got == {f: n for f, n in counts.items() if n}
