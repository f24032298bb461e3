"""Staging: master rows and purchased records with their nine match keys, and alias resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.functions import standardize as N

MATCH_KEYS = (
    "name_norm",
    "address_norm",
    "city_norm",
    "state_norm",
    "zip5",
    "phone10",
    "web_domain",
    "name_match",
    "street_num",
)


def alias_map(aliases: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalized alias → normalized canonical name, one row per normalized alias.

    Aliases that agree after normalizing are merged; blank canonical names are ignored. When
    the targets of one normalized alias disagree, ``target`` is NULL and ``alias_conflict`` true,
    so the name keeps its own normalized form rather than being misrouted.
    """
    norm = aliases.select(
        N.name_key("alias", config.suffixes).alias("alias_norm"),
        F.nullif(N.name_key("canonical_name", config.suffixes), F.lit("")).alias("target"),
    )
    grouped = norm.groupBy("alias_norm").agg(
        F.count(F.lit(1)).alias("alias_rows"),
        F.count_distinct("target").alias("targets"),
        F.min("target").alias("only_target"),
    )
    return grouped.select(
        "alias_norm",
        "alias_rows",
        "targets",
        F.when(F.col("targets") == 1, F.col("only_target")).alias("target"),
        (F.col("targets") > 1).alias("alias_conflict"),
    )


def alias_targets(aliases: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """The applicable part of the alias map (alias_norm → target)."""
    return alias_map(aliases, config).where(F.col("target").isNotNull()).select("alias_norm", "target")


def resolve_aliases(df: DataFrame, aliases: DataFrame, config: MatchConfig = DEFAULT_CONFIG, targets: DataFrame | None = None) -> DataFrame:
    """Add ``name_match``: the canonical brand name of ``name_norm`` (one hop), else ``name_norm``.

    ``targets`` is a prepared :func:`alias_targets` table, to share one across several inputs.
    """
    amap = targets if targets is not None else alias_targets(aliases, config)
    joined = df.join(amap, df["name_norm"] == amap["alias_norm"], "left")
    return joined.withColumn("name_match", F.coalesce(F.col("target"), F.col("name_norm"))).drop(
        "alias_norm", "target"
    )


def _keys(df: DataFrame, name, address, city, state, zip_, phone, website, config: MatchConfig) -> DataFrame:
    df = df.withColumns(
        {
            "name_norm": N.name_key(name, config.suffixes),
            "address_norm": N.address_key(address, config.abbreviations),
            "city_norm": N.city_key(city),
            "state_norm": N.state_key(state),
            "zip5": N.zip_key(zip_),
            "phone10": N.phone_key(phone),
            "web_domain": N.domain_key(website),
        }
    )
    return df.withColumn("street_num", N.street_number("address_norm"))


def stage_master(master: DataFrame, aliases: DataFrame, config: MatchConfig = DEFAULT_CONFIG, targets: DataFrame | None = None) -> DataFrame:
    """Every master row plus its match keys."""
    df = _keys(master, "company_name", "address", "city", "state", "zip", "phone_number", "website", config)
    return resolve_aliases(df, aliases, config, targets)


def stage_records(records: DataFrame, aliases: DataFrame, config: MatchConfig = DEFAULT_CONFIG, targets: DataFrame | None = None) -> DataFrame:
    """Every distinct purchased record plus ``record_key`` and the same match keys as master.

    The address key is built from all three address lines, so a suite on line two still counts.
    """
    df = records.withColumn("record_key", N.record_key("source_file", "row_num"))
    address = N.record_address_source("address_1", "address_2", "address_3")
    df = _keys(df, "company_name", address, "city", "state", "zip", "primary_phone_number", "website", config)
    return resolve_aliases(df, aliases, config, targets)
