"""Plan shape of the matching: equi-joins only, one scoring node, no global single-task window."""

from dataclasses import replace

from firmmatch.plans import jobs, matching
from firmmatch.plans.materialize import materialize
from firmmatch.operators import resolve, scoring
from firmmatch.sources.tables import distinct_records

from scenario import EXPECTED_STATUS, frames


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _staged(spark):
    master, incoming, aliases = frames(spark)
    return matching.stage(master, distinct_records(incoming), aliases)


def test_blocking_uses_equi_joins_only(spark):
    plan = _plan(matching.scored_pairs(_staged(spark)))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") >= 4


def test_similarities_are_scored_in_one_arrow_node(spark):
    staged = _staged(spark)
    for duplicates_only in (False, True):
        plan = _plan(matching.scored_pairs(staged, duplicates_only=duplicates_only))
        assert plan.count("ArrowEvalPython") == 1


def test_dense_ids_never_rank_all_records_in_one_window(spark):
    staged = _staged(spark)
    status = matching.verdicts(staged, matching.scored_pairs(staged, duplicates_only=True))
    plan = _plan(resolve.assign_ids(status, 0))
    # records are ranked inside (file, bucket) groups; only the per-bucket count table is
    # summed in one ordered window
    ranked = [line for line in plan.split("\n") if "Window [row_number()" in line]
    assert ranked and all("source_file" in line and "_bucket" in line for line in ranked)


def test_pairs_are_scored_where_they_are_formed(spark):
    # a town's companies form far more pairs of one street number than there are rows, so no pair is shuffled
    plan = _plan(matching.scored_pairs(_staged(spark), duplicates_only=True))
    scoring_input = plan.split("ArrowEvalPython", 1)[1].split("Join", 1)[0]
    assert "Exchange" not in scoring_input


def test_rows_are_shuffled_once_for_both_sides_of_their_pairs(spark):
    staged = _staged(spark)
    verdict = (*resolve.DECIDING_COLUMNS, "company_name")
    for pairs in (matching.scored_pairs(staged, duplicates_only=True), matching.scored_pairs(staged, duplicates_only=True, shown=("company_name",)).select(*verdict)):
        pairs.collect()
        final = _plan(pairs).split("== Initial Plan ==")[0]
        assert (final.count("Exchange hashpartitioning("), final.count("ReusedExchange")) == (1, 0)


def test_rows_of_hot_blocks_are_shuffled_once_for_both_sides_of_their_pairs(spark):
    staged = _staged(spark)
    pairs = matching.scored_pairs(replace(staged, config=replace(staged.config, pairs_per_task=2)), duplicates_only=True)
    pairs.collect()
    assert _plan(pairs).split("== Initial Plan ==")[0].count("ReusedExchange") == 1


def test_whole_rows_are_not_moved_to_find_repeated_pairs_where_no_id_repeats(spark, monkeypatch):
    staged, written = _staged(spark), []
    monkeypatch.setattr(matching, "materialize", lambda df, label: written.append(df.columns) or materialize(df, label))
    assert matching.repeated_candidates(staged).isEmpty()
    assert written == [["_kind", "_id", "count"]]


def test_records_are_numbered_without_their_values(spark, data_dir, monkeypatch):
    written = {}
    monkeypatch.setattr(jobs, "materialize", lambda df, label: written.setdefault(label, df.columns) and materialize(df, label))
    assert not jobs.company_dimension_job(spark, data_dir + "/sf0.001").isEmpty()
    assert written == {"status": ["record_key", "source_file", "row_num", "status"]}


def test_a_status_needs_no_more_than_the_side_of_its_pairs(spark):
    staged = _staged(spark)
    whole = matching.verdicts(staged, matching.scored_pairs(staged, duplicates_only=True))
    rows = lambda df: {(r["record_key"], r["status"]) for r in df.collect()}
    assert rows(matching.statuses(staged)) == rows(whole) == {(key, status) for key, (status, _) in EXPECTED_STATUS.items()}


def test_the_first_pairs_are_matched_with_near_targets_only(spark, monkeypatch):
    staged, seen = _staged(spark), []
    scored_pairs = matching.scored_pairs
    expected = sorted(map(str, scored_pairs(staged).where("record_key = 'list_b-001'").select(*scoring.SCORED_COLUMNS).collect()))
    monkeypatch.setattr(matching, "scored_pairs", lambda s, **more: seen.append(s.targets.count()) or scored_pairs(s, **more))
    monkeypatch.setattr(jobs.blocking, "records_with_candidates", lambda targets: spark.createDataFrame([("list_b-001",)], "record_key string"))
    assert sorted(map(str, jobs._first_scored_pairs(staged).collect())) == expected and expected
    assert seen == [2]
