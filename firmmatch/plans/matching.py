"""The fuzzy join composed from staging, blocking and scoring, with staged tables materialized once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.operators import blocking, resolve, scoring, staging
from firmmatch.plans.materialize import materialize
from firmmatch.sources.tables import shuffle_parts


@dataclass
class Staged:
    """Staged master rows, staged records (with ``ord``) and their union as targets."""

    master: DataFrame
    records: DataFrame
    targets: DataFrame
    config: MatchConfig

    def probe(self) -> DataFrame:
        """The record side of every pass: keys, order and display columns."""
        return self.records.select("record_key", "ord", *blocking.RECORD_DISPLAY, *blocking.KEY_COLUMNS)


def stage(
    master: DataFrame,
    records: DataFrame,
    aliases: DataFrame,
    config: MatchConfig = DEFAULT_CONFIG,
    order_major: str = "source_file",
    write_copies: bool = True,
) -> Staged:
    """Stage both sides once; every later step reads the materialized copies.

    ``records`` are distinct records; ``order_major`` names the column that, with row_num,
    decides which record is earlier. Materializing writes Parquet into the cluster's shared
    checkpoint folder, so later steps read it once computed and survive a lost executor.
    """
    targets = materialize(staging.alias_targets(aliases, config), "alias-targets")
    stg_master = staging.stage_master(master, aliases, config, targets)
    stg_records = blocking.with_order(staging.stage_records(records, aliases, config, targets), order_major)
    if write_copies:
        stg_master = materialize(stg_master, "stg-company")
        stg_records = materialize(stg_records, "stg-records")
    targets = blocking.match_targets(stg_master, stg_records)
    return Staged(stg_master, stg_records, targets, config)


def street_pairs(probe: DataFrame, targets: DataFrame, config: MatchConfig) -> DataFrame:
    """Candidate pairs with equal street numbers, with ``name_letters`` of both sides, dealt over all tasks for scoring."""
    sides = [df.withColumn("name_letters", scoring.name_letters()) for df in (probe, targets)]
    return blocking.candidate_pairs(*sides, config, ("street_num",), parts=shuffle_parts(probe.sparkSession))


def scored_pairs(
    staged: Staged, duplicates_only: bool = False, probe: DataFrame | None = None, shown: Sequence[str] = blocking.SHOWN
) -> DataFrame:
    """Every candidate pair, scored and classified.

    With ``duplicates_only`` the street number joins every pass's keys: both tiers require equal
    street numbers, so exactly the duplicate pairs survive, while hot towns and placeholder
    phones shrink to blocks of one street number. ``probe`` restricts the record side, e.g.
    to one new file matched against everything stored before it; without it, the targets are taken to
    be the staged master rows and records. Of the duplicate pairs among all
    rows, only the display columns in ``shown`` are kept; a verdict needs the names alone.
    """
    if not duplicates_only:
        probe = probe if probe is not None else staged.probe()
        return scoring.score_pairs(blocking.candidate_pairs(probe, staged.targets, staged.config), staged.config)
    # In a large town many companies share a street number: most of their pairs are told apart by the
    # letters of the names while they are formed, and the others are scored in the same task.
    if probe is None:
        rows = blocking.match_rows(staged.master, staged.records, shown).withColumn("name_letters", scoring.name_letters())
        pairs = blocking.pairs_among(rows, staged.config, ("street_num",), shuffle_parts(rows.sparkSession), shown)
    else:
        pairs = street_pairs(probe, staged.targets, staged.config)
    scored = scoring.score_pairs(pairs.where(scoring.may_be_duplicate(staged.config)).drop("name_letters", "t_name_letters"), staged.config)
    return scored.where(F.col("match_class") == "duplicate")


def repeated_candidates(staged: Staged) -> DataFrame:
    """Every candidate pair, duplicate or not, whose record key or target id is held by several rows.

    Only such pairs can occur twice, so a uniqueness check needs no others. The repeated ids and their rows
    are written first: they are few as a rule, and Spark then joins them without a shuffle.
    """
    config, targets = staged.config, staged.targets
    same_id = (F.col("target_kind") == F.col("_kind")) & F.col("target_id").eqNullSafe(F.col("_id"))
    ids = targets.groupBy(F.col("target_kind").alias("_kind"), F.col("target_id").alias("_id")).count().where("count > 1")
    ids = materialize(ids, "repeated-ids")
    if ids.isEmpty():
        return staged.records.limit(0).select("record_key", F.lit("").alias("matched_side"), F.lit("").alias("matched_id"))
    repeated = materialize(targets.join(ids, same_id, "left_semi"), "repeated-rows")
    others = targets.join(repeated.select(F.col("target_kind").alias("_kind"), F.col("target_id").alias("_id")), same_id, "left_anti")

    def records(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("target_kind") == "purchased").select(
            F.col("target_id").alias("record_key"), "ord", F.col("target_file").alias("source_file"), *blocking.KEY_COLUMNS
        )

    def pairs(probe: DataFrame, candidates: DataFrame, few: DataFrame, many: DataFrame) -> DataFrame:
        sides = [df.select(F.lit(kind).alias("target_kind"), *blocking.KEY_COLUMNS) for df, kind in ((few, "purchased"), (many, "crm"))]
        sizes = blocking.block_sizes(sides[0].unionByName(sides[1]), config.passes)
        hot = materialize(blocking.hot_blocks(sizes, config.pairs_per_task), "hot-blocks")
        return blocking.candidate_pairs(probe, candidates, config, hot=hot)

    again, once = records(repeated), records(others)
    both = pairs(again, targets, again, targets).unionByName(pairs(once, repeated, repeated, once))
    return both.select("record_key", scoring.side_label().alias("matched_side"), F.col("t_target_id").alias("matched_id"))


def statuses(staged: Staged) -> DataFrame:
    """The ``status`` of every staged record beside its key, file and row number, where no more of the verdict is needed."""
    side = resolve.deciding_side(scored_pairs(staged, duplicates_only=True, shown=()))
    return resolve.record_status(staged.records.select("record_key", "source_file", "row_num"), side).drop("matched_side")


def verdicts(staged: Staged, duplicates: DataFrame) -> DataFrame:
    """Every staged record with its verdict, from its duplicate pairs."""
    return resolve.record_status(staged.records, resolve.best_match(duplicates))
