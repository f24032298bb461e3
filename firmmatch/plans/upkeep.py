"""Keep master, dimension and aliases in order: what stewards do with duplicate pairs besides importing.

Every job here narrows the blocking passes to the pairs that its rule can use, so none of them forms the
full table of candidate pairs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.functions import standardize as N
from firmmatch.operators import blocking, calibration, clusters, resolve, scoring, staging
from firmmatch.plans import matching
from firmmatch.plans.materialize import materialize
from firmmatch.plans.store import Run, Store
from firmmatch.schemas import INCOMING_LIST
from firmmatch.sources.tables import spread


def _street_pairs(staged: matching.Staged, *passes: str) -> DataFrame:
    """Pairs with equal street numbers that one of the named passes finds."""
    config = replace(staged.config, passes=tuple(p for p in staged.config.passes if p[0] in passes))
    return matching.street_pairs(staged.probe(), staged.targets, config)


def calibrate_match_rule(staged: matching.Staged) -> DataFrame:
    """Match probabilities by evidence, over pairs at one street number in one zip or town.

    Names that are surely too different for either tier count as disagreeing without being scored.
    """
    pairs = _street_pairs(staged, "zip", "locality").withColumn("compared", scoring.may_be_duplicate(staged.config))
    scored = scoring.score_pairs(pairs.withColumn("name_match", F.when(F.col("compared"), F.col("name_match"))), staged.config)
    scored = scored.withColumn("name_sim", F.when(F.col("compared"), F.col("name_sim")).otherwise(0.0))
    return calibration.match_probabilities(scored, staged.config.tier1_name, staged.config.tier1_address)


def suggest_aliases(staged: matching.Staged) -> DataFrame:
    """Pairs of names that only their difference keeps apart: one street number, and one phone or website.

    Counted in steps by record and by file, so that a pair of names found very often is added up where its
    records are.
    """
    named = F.coalesce("name_match", F.lit("")) != ""
    other = F.coalesce("t_name_match", F.lit("")) != ""
    pairs = _street_pairs(staged, "phone", "domain").where(named & other & (F.col("name_match") != F.col("t_name_match")))
    differing = pairs.withColumn("name_sim", scoring.similarities()["name_sim"]).where(F.col("name_sim") < staged.config.tier2_name)
    names = [F.least("name_match", "t_name_match").alias("name_a"), F.greatest("name_match", "t_name_match").alias("name_b")]
    by_record = differing.groupBy(*names, "source_file", "record_key").agg(F.count(F.lit(1)).alias("pairs"))
    by_file = by_record.groupBy("name_a", "name_b", "source_file").agg(F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("records"))
    return by_file.groupBy("name_a", "name_b").agg(F.sum("pairs").alias("pairs"), F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"))


def alias_effect(staged: matching.Staged, aliases: DataFrame) -> DataFrame:
    """What each alias does: master rows and records that bear it, and the duplicate pairs gained and lost by it.

    Only pairs with an aliased name on a side can change. They are formed once, from the plain names, and
    scored twice: with all aliases, and with all but the one in question.
    """
    config = staged.config
    applied = materialize(staging.alias_targets(aliases, config).where("alias_norm <> target"), "alias-targets")
    plain = [rows.withColumn("name_match", F.col("name_norm")) for rows in (staged.master, staged.records)]
    unaliased_rows = matching.Staged(*plain, blocking.match_targets(*plain), config)
    names = applied.select(F.col("alias_norm").alias("alias"), F.col("target").alias("canonical"))
    sides = [rows.join(names, F.col("name_match") == F.col("alias"), "left") for rows in (unaliased_rows.probe(), unaliased_rows.targets)]
    pairs = matching.street_pairs(*sides, config).where("alias is not null or t_alias is not null")
    cases = pairs.withColumn("alias_norm", F.explode(F.array_distinct(F.array_compact(F.array("alias", "t_alias")))))
    resolved = {f"{s}name_match": F.coalesce(f"{s}canonical", f"{s}name_match") for s in ("", "t_")}
    unaliased = {f"{s}name_match": F.when(F.col(f"{s}alias") == F.col("alias_norm"), F.col(f"{s}alias")).otherwise(F.col(f"{s}name_match")) for s in ("", "t_")}
    scored = scoring.score_pairs(cases.withColumns(resolved), config).withColumn("with_alias", F.col("match_class").isNotNull())
    again = scored.withColumns(unaliased).withColumn("name_sim", scoring.similarities()["name_sim"])
    compared = again.select("alias_norm", "with_alias", scoring.duplicate_class(config).isNotNull().alias("without_alias"))
    changes = compared.groupBy("alias_norm").agg(F.count_if(F.col("with_alias") & ~F.col("without_alias")).alias("gained"), F.count_if(F.col("without_alias") & ~F.col("with_alias")).alias("lost"))
    effect = staging.alias_map(aliases, config).select("alias_norm")
    for rows, name in ((staged.master, "companies"), (staged.records, "records")):
        effect = effect.join(rows.groupBy(F.col("name_norm").alias("alias_norm")).agg(F.count(F.lit(1)).alias(name)), "alias_norm", "left")
    return effect.join(changes, "alias_norm", "left").na.fill(0)


#: Fields of a master company that its duplicates can fill, and their match keys.
FILLED = {"zip": "zip5", "city": "city_norm", "phone": "phone10", "website": "web_domain"}


def propose_master_fills(duplicates: DataFrame) -> DataFrame:
    """For each field that a master company lacks, the value most of its duplicate records hold.

    Ties go to the smallest value. ``conflicting`` counts the records that hold another one.
    """
    offers = F.array(*[
        F.when(F.col(f"t_{key}").isNull() & F.col(key).isNotNull(), F.struct(F.lit(field).alias("field"), F.col(key).alias("value")))
        for field, key in FILLED.items()
    ])
    votes = duplicates.where(F.col("matched_side") == "crm").select(
        F.col("matched_id").cast("long").alias("company_id"), F.explode(F.array_compact(offers)).alias("offer")
    ).groupBy("company_id", "offer.field", "offer.value").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("company_id", "field").agg(F.min(F.struct((-F.col("votes")).alias("n"), "value")).alias("best"), F.sum("votes").alias("all")).select(
        "company_id", "field", F.col("best.value").alias("proposed_value"), (-F.col("best.n")).alias("supporting"), (F.col("all") + F.col("best.n")).alias("conflicting")
    )


def merge_companies(dimension: DataFrame, aliases: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Map every company of the dimension to the one that survives: ``company_id, survivor_id, group_size``.

    Companies are matched with each other by the import's own rule, the larger id as the record. Of a
    group of linked companies the smallest master id survives, or the smallest id if none is from master.

    Companies with the same match keys duplicate each other and match all others alike. Each is linked to the
    first of them; only the first and the last, which have the others on either side, are matched.
    """
    keyed = staging.stage_master(dimension, aliases, config)
    in_a_block = reduce(or_, (reduce(and_, (F.col(k).isNotNull() for k in keys)) for _, keys in config.passes))
    alike = Window.partitionBy(*blocking.KEY_COLUMNS)
    comparable = materialize(keyed.where(F.col("street_num").isNotNull() & (F.col("name_match") != "") & in_a_block).withColumns(
        {"first": F.min("company_id").over(alike), "last": F.max("company_id").over(alike)}
    ).select("company_id", "company_name", "address", "city", "state", "zip", *blocking.KEY_COLUMNS, "first", "last"), "companies")
    rows = comparable.where("company_id in (first, last)").select(
        F.col("company_id").cast("string").alias("record_key"), F.lit("").alias("source_file"), "company_name", F.col("address").alias("address_1"),
        "city", "state", "zip", *blocking.KEY_COLUMNS, F.struct(F.col("company_id").alias("major"), F.lit(0).cast("long").alias("row_num")).alias("ord"),
    )
    none = keyed.limit(0)
    staged = matching.Staged(none, rows, blocking.match_targets(none, rows), config)
    links = matching.scored_pairs(staged, duplicates_only=True).select(F.col("record_key").cast("long").alias("u"), F.col("matched_id").cast("long").alias("v"))
    copies = comparable.where("company_id > first").select(F.col("company_id").alias("u"), F.col("first").alias("v"))
    groups = clusters.connected_components(links.unionByName(copies))
    linked = dimension.select("company_id", (F.col("source") != "crm_company").alias("imported")).join(groups, F.col("company_id") == F.col("node"))
    best = linked.groupBy("component").agg(F.min(F.struct("imported", "company_id"))["company_id"].alias("survivor_id"), F.count(F.lit(1)).alias("group_size"))
    merged = linked.join(best, "component").select("company_id", "survivor_id", "group_size")
    return dimension.select("company_id").join(merged, "company_id", "left").select(
        "company_id", F.coalesce("survivor_id", "company_id").alias("survivor_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )


def resolve_new_companies(staged: matching.Staged, duplicates: DataFrame) -> DataFrame:
    """One new company per cluster of records without a master row, with the next free ids.

    Every field is that of the cluster's first record that fills it, in import order.
    """
    edges = duplicates.select(F.col("record_key").alias("u"), F.col("matched_id").alias("v"))
    groups = materialize(clusters.connected_components(edges), "clusters")
    known = duplicates.where(F.col("matched_side") == "crm").select(F.col("matched_id").alias("node")).distinct().join(groups, "node").select("component").distinct()
    records = staged.records.join(groups.withColumnRenamed("node", "record_key"), "record_key", "left")
    unknown = records.withColumn("component", F.coalesce("component", "record_key")).join(known, "component", "left_anti")
    values: dict[str, Column] = {
        "company_name": F.col("company_name"), "address": N.joined_address("address_1", "address_2", "address_3"), "city": F.col("city"), "state": F.col("state"),
        "zip": F.col("zip"), "phone_number": F.col("primary_phone_number"), "website": F.col("website"),
    }
    first = lambda value: F.min(F.when(F.btrim(value, F.lit(" ")) != "", F.struct("source_file", "row_num", value.alias("value"))))["value"]
    companies = unknown.groupBy("component").agg(
        F.min(F.struct("source_file", "row_num", "record_key")).alias("first"), *[first(v).alias(c) for c, v in values.items()], F.count(F.lit(1)).alias("records")
    ).select("first.source_file", "first.row_num", F.col("first.record_key").alias("source_record_key"), *values, "records")
    ids = resolve.dense_ids(companies, ("source_file", "row_num"), resolve.master_max_id(staged.master), staged.config.id_bucket_rows)
    return ids.select("company_id", *values, "source_record_key", "records")


def missed_duplicates(staged: matching.Staged) -> DataFrame:
    """Pairs of one street number, name and address that no pass compares, as a side lacks its zip and a side its town.

    Such a pair has a side without both, or one side without a zip and the other without a town. Each of
    these joins has a small side: the few rows that lack something.
    """
    config = staged.config
    no_zip, no_town = F.col("zip5").isNull(), F.col("city_norm").isNull() | F.col("state_norm").isNull()
    probe, targets = staged.probe(), staged.targets
    out = None
    for of_record, of_target in ((no_zip & no_town, None), (~(no_zip & no_town), no_zip & no_town), (no_zip & ~no_town, ~no_zip & no_town), (~no_zip & no_town, no_zip & ~no_town)):
        left, right = probe.where(of_record), targets if of_target is None else targets.where(of_target)
        sides = [df.select(F.lit(kind).alias("target_kind"), *blocking.KEY_COLUMNS) for df, kind in ((left, "purchased"), (right, "crm"))]
        hot = materialize(blocking.hot_blocks(blocking.block_sizes(sides[0].unionByName(sides[1]), [("street", ("street_num",))]), config.pairs_per_task), "hot-blocks")
        pairs = blocking.pair_pass(left, right, ("street_num",), hot, salts=config.hot_block_salts)
        out = pairs if out is None else out.unionByName(pairs)
    found = lambda signal: F.coalesce(scoring.exact_signals()[signal], F.lit(False))
    signals = scoring.exact_signals()
    unseen = out.where(signals["zip_match"].isNull() & signals["city_match"].isNull() & ~found("phone_match") & ~found("domain_match"))
    scored = scoring.score_pairs(spread(unseen), config).where((F.col("name_sim") >= config.tier1_name) & (F.col("addr_sim") >= config.tier1_address))
    return scored.select("record_key", "matched_side", "matched_id", "name_sim", "addr_sim")


def verdicts_without(status: DataFrame, duplicates: DataFrame, source_file: str) -> DataFrame:
    """The records whose verdict names a record of the given list, with ``old_matched_id`` and their verdict without it.

    A verdict follows from a record's duplicate pairs alone, so leaving out the pairs with that list's
    records is enough; nothing is matched anew.
    """
    listed = status.where(F.col("source_file") == source_file).select(F.col("record_key").alias("matched_id"))
    others = status.where((F.col("source_file") != source_file) & (F.col("status") != "duplicate_of_crm"))
    affected = others.join(listed, "matched_id", "left_semi").withColumnRenamed("matched_id", "old_matched_id").drop("status", "matched_name")
    kept = duplicates.where((F.col("matched_side") == "crm") | (F.col("t_target_file") != source_file))
    return resolve.record_status(affected, resolve.best_match(kept.join(affected.select("record_key"), "record_key", "left_semi")))


def withdraw_list(store: Store, source_file: str, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Take a loaded list back, and return the records of other lists that get a new verdict by it.

    The list leaves the ledger, the landing table, the verdicts and the stored pairs; the companies it added
    leave the dimension. Records that become new get companies with ids above all that were issued.
    """
    run = Run.start()
    status, duplicates, dimension = (store.read(n) for n in ("dim_record_status", "duplicate_pairs", "dim_company"))
    changed = store.write("work/changed_verdicts", verdicts_without(status, duplicates, source_file), run)
    inserts = resolve.insert_set(resolve.assign_ids(changed, resolve.master_max_id(dimension), config))
    added = resolve.company_dimension(dimension.limit(0), inserts).withColumn("run_timestamp", run.stamp())
    remaining = dimension.where(F.col("source") != source_file + ".csv").select(*added.columns)
    kept = status.where(F.col("source_file") != source_file).join(changed.select("record_key"), "record_key", "left_anti")
    renewed = changed.withColumn("run_timestamp", run.stamp()).select(*kept.columns)
    pairs = duplicates.where((F.col("source_file") != source_file) & ~F.coalesce(F.col("t_target_file") == source_file, F.lit(False)))
    tables = {
        "load_ledger": store.ledger().where(F.col("source_file") != source_file), "dim_company": remaining.unionByName(added),
        "dim_record_status": kept.unionByName(renewed), "duplicate_pairs": pairs,
    }
    for name, rows in tables.items():
        store.write(name, rows, run)
    store.write("landing", store.landing(INCOMING_LIST).limit(0), run)
    store.commit(list(tables), run, ["landing"], source_file)
    return changed.select("record_key", "old_matched_id", "status", "matched_id", "matched_name")


HISTORY_VALUES = ("company_name", "address", "city", "state", "zip", "phone_number", "website", "primary_contact")


def update_history(history: DataFrame, master: DataFrame, now: Column) -> DataFrame:
    """The version history of master companies brought up to date.

    A version whose values differ from today's, or whose company is gone, is closed; today's values open a
    new one. With an unchanged master the history stays as it is.
    """
    today = resolve.master_dimension(master).select("company_id", F.struct(*HISTORY_VALUES).alias("today"))
    current = history.where("is_current").select("company_id", F.struct(*HISTORY_VALUES).alias("stored"), "valid_from")
    both = current.join(today, "company_id", "full")
    same = F.col("stored").eqNullSafe(F.col("today"))
    version = lambda values, is_current, start, end: F.struct(values.alias("v"), F.lit(is_current).alias("is_current"), start.alias("valid_from"), end.cast("timestamp").alias("valid_to"))
    versions = F.when(same, F.array(version(F.col("stored"), True, F.col("valid_from"), F.lit(None)))).otherwise(F.array_compact(F.array(
        F.when(F.col("stored").isNotNull(), version(F.col("stored"), False, F.col("valid_from"), now)),
        F.when(F.col("today").isNotNull(), version(F.col("today"), True, now, F.lit(None))),
    )))
    renewed = both.select("company_id", F.explode(versions).alias("r")).select("company_id", "r.v.*", "r.is_current", "r.valid_from", "r.valid_to")
    return history.where("not is_current").unionByName(renewed)
