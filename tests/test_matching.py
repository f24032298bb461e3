from dataclasses import replace

from pyspark.sql import functions as F

from firmmatch.config import DEFAULT_CONFIG
from firmmatch.operators import blocking, resolve
from firmmatch.plans import matching
from firmmatch.sources.tables import distinct_records

from scenario import EXPECTED_STATUS, frames


def _staged(spark, config=DEFAULT_CONFIG):
    master, incoming, aliases = frames(spark)
    return matching.stage(master, distinct_records(incoming), aliases, config)


def _verdicts(staged, duplicates_only=True):
    pairs = matching.scored_pairs(staged, duplicates_only=duplicates_only)
    return {r["record_key"]: (r["status"], r["matched_id"]) for r in matching.verdicts(staged, pairs).collect()}


def test_verdicts_of_the_scenario(spark):
    assert _verdicts(_staged(spark)) == EXPECTED_STATUS


def test_pruned_blocking_finds_the_same_duplicates(spark):
    staged = _staged(spark)
    cols = ["record_key", "matched_side", "matched_id", "name_sim", "addr_sim", "match_class"]
    full = matching.scored_pairs(staged).where(F.col("match_class") == "duplicate").select(*cols)
    pruned = matching.scored_pairs(staged, duplicates_only=True).select(*cols)
    assert sorted(full.collect()) == sorted(pruned.collect())


def test_hot_blocks_split_into_tiles_keep_every_pair(spark):
    tiny = replace(DEFAULT_CONFIG, pairs_per_task=2)
    staged = _staged(spark, tiny)
    hot = blocking.hot_blocks(blocking.block_sizes(staged.targets, tiny.passes), tiny.pairs_per_task)
    assert hot.where(F.col("tiles") > 1).count() > 0
    key = ["record_key", "t_target_id", "t_target_kind", "passes", "pass"]
    split = blocking.candidate_pairs(staged.probe(), staged.targets, tiny).select(*key).collect()
    whole = blocking.candidate_pairs(staged.probe(), staged.targets, DEFAULT_CONFIG).select(*key).collect()
    assert sorted(split) == sorted(whole)
    assert len(split) == len(set(split))
    assert _verdicts(staged) == EXPECTED_STATUS


def test_hot_blocks_too_many_to_broadcast_keep_every_pair(spark):
    tiny = replace(DEFAULT_CONFIG, pairs_per_task=2, hot_block_salts=3)
    staged = _staged(spark, tiny)
    key = ["record_key", "t_target_id", "t_target_kind", "passes", "pass"]
    whole = blocking.candidate_pairs(staged.probe(), staged.targets).select(*key).collect()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = blocking.candidate_pairs(staged.probe(), staged.targets, tiny).select(*key).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(split) == sorted(whole)


def test_rows_paired_among_themselves_give_all_candidates(spark):
    for config in (DEFAULT_CONFIG, replace(DEFAULT_CONFIG, pairs_per_task=2)):
        staged = _staged(spark, config)
        expected = blocking.candidate_pairs(staged.probe(), staged.targets, config, ("street_num",))
        got = blocking.pairs_among(blocking.match_rows(staged.master, staged.records), config, ("street_num",), 3)
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) != []


def test_rows_of_common_street_numbers_are_dealt_by_block_and_keep_every_pair(spark):
    staged = _staged(spark)
    rows = blocking.match_rows(staged.master, staged.records)
    # with more tasks than rows, every street number has more rows than a task's share
    together, apart = (blocking.pairs_among(rows, DEFAULT_CONFIG, ("street_num",), parts).collect() for parts in (1, 50))
    assert sorted(map(str, together)) == sorted(map(str, apart)) != []


def test_pairs_are_counted_without_forming_them(spark):
    staged = _staged(spark)
    assert blocking.count_candidates(staged.targets).collect() == [(blocking.candidate_pairs(staged.probe(), staged.targets).count(),)]
    assert blocking.count_candidates(staged.targets.limit(0)).collect() == [(0,)]


def test_candidates_respect_order_and_never_pair_master_with_master(spark):
    staged = _staged(spark)
    pairs = blocking.candidate_pairs(staged.probe(), staged.targets).collect()
    seq = {r["record_key"]: (r["source_file"], r["row_num"]) for r in staged.records.collect()}
    for p in pairs:
        assert p["record_key"] in seq
        if p["t_target_kind"] == "purchased":
            assert seq[p["t_target_id"]] < seq[p["record_key"]]
    # two NULL phones never pair: list_a-003 has no phone, zip or site, only its town
    passes = {(p["record_key"], p["t_target_id"]): p["pass"] for p in pairs}
    assert passes[("list_a-003", "2")] == "locality"


def test_signals_are_three_valued(spark):
    staged = _staged(spark)
    rows = {
        (r["record_key"], r["matched_id"]): r
        for r in matching.scored_pairs(staged).collect()
    }
    r = rows[("list_a-003", "2")]
    assert r["zip_match"] is None and r["phone_match"] is None and r["street_match"] is True
    po = rows[("list_a-005", "5")]
    assert po["street_match"] is False and po["match_class"] is None


def test_dense_ids_do_not_depend_on_partitioning(spark):
    staged = _staged(spark)
    status = matching.verdicts(staged, matching.scored_pairs(staged, duplicates_only=True))
    a = resolve.assign_ids(status.repartition(7), 10, replace(DEFAULT_CONFIG, id_bucket_rows=2))
    b = resolve.assign_ids(status.coalesce(1), 10, DEFAULT_CONFIG)
    ids_a = {r["record_key"]: r["company_id"] for r in a.collect()}
    ids_b = {r["record_key"]: r["company_id"] for r in b.collect()}
    assert ids_a == ids_b
    assert sorted(ids_a.values()) == list(range(11, 11 + len(ids_a)))
    assert ids_a["list_a-004"] == 11 and ids_a["list_c-999"] == max(ids_a.values())


def test_best_match_prefers_master_then_lowest_text_id(spark):
    rows = [
        ("r1", "within_file", "a-1", "x", 0.99),
        ("r1", "crm", "2", "y", 0.9),
        ("r1", "crm", "10", "z", 0.9),
        ("r2", "within_file", "a-1", "x", 0.99),
        ("r2", "cross_file", "b-1", "y", 0.81),
    ]
    df = spark.createDataFrame(rows, "record_key string, matched_side string, matched_id string, matched_name string, name_sim double")
    best = {r["record_key"]: r["matched_id"] for r in resolve.best_match(df.withColumn("match_class", F.lit("duplicate"))).collect()}
    assert best == {"r1": "10", "r2": "b-1"}
