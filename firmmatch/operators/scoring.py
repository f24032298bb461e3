"""Scoring: similarities, exact signals, side labels and the two-tier duplicate rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.functions.similarity import jaro_winkler_udf


def side_label() -> Column:
    """'crm' for a master target, 'within_file' for a record of the same file, else 'cross_file'."""
    return (
        F.when(F.col("t_target_kind") == "crm", F.lit("crm"))
        .when(F.col("t_target_file") == F.col("source_file"), F.lit("within_file"))
        .otherwise(F.lit("cross_file"))
    )


def exact_signals() -> dict[str, Column]:
    """Equality signals, NULL when a side lacks the value (SQL three-valued logic)."""
    return {
        "zip_match": F.col("zip5") == F.col("t_zip5"),
        "city_match": (F.col("city_norm") == F.col("t_city_norm")) & (F.col("state_norm") == F.col("t_state_norm")),
        "street_match": F.when(F.col("street_num").isNull(), F.lit(False)).otherwise(
            F.col("street_num") == F.col("t_street_num")
        ),
        "phone_match": F.col("phone10") == F.col("t_phone10"),
        "domain_match": F.col("web_domain") == F.col("t_web_domain"),
    }


def similarities() -> dict[str, Column]:
    """Jaro-Winkler of the alias-resolved names and of the normalized addresses."""
    jw = jaro_winkler_udf()
    return {
        "name_sim": jw(F.col("name_match"), F.col("t_name_match")),
        "addr_sim": jw(F.col("address_norm"), F.col("t_address_norm")),
    }


def name_letters(name: str = "name_match") -> Column:
    """The characters of a name as bits, by which :func:`highest_name_sim` compares it with another.

    Each character has a bit for its first occurrence and one for any further, shared with the others of
    the same code modulo 32. NULL for names that are not ASCII, as similarity is measured in bytes.
    """
    return F.expr(
        f"if(octet_length({name}) = char_length({name}), aggregate(split({name}, ''), 0L, (bits, c) -> "
        "bits | shiftleft(1L, ascii(c) % 32 + if((shiftright(bits, ascii(c) % 32) & 1) = 1, 32, 0))), null)"
    )


def highest_name_sim() -> Column:
    """A value that the pair's ``name_sim`` can't exceed, from ``name_letters`` of both sides; NULL where one lacks them.

    Characters that only one name has match nothing, which bounds the number of matches; they are taken to
    be in the best order.
    """
    a, b = F.octet_length("name_match"), F.octet_length("t_name_match")
    only_a = F.bit_count(F.col("name_letters").bitwiseAND(F.bitwise_not("t_name_letters")))
    only_b = F.bit_count(F.col("t_name_letters").bitwiseAND(F.bitwise_not("name_letters")))
    most = F.least(a - only_a, b - only_b)
    matches = F.when(most < 0, 0).otherwise(most)
    jaro = (matches / F.greatest(a, F.lit(1)) + matches / F.greatest(b, F.lit(1)) + 1) / 3
    prefix = sum((F.substring("name_match", 1, n) == F.substring("t_name_match", 1, n)).cast("int") for n in range(1, 5))
    return jaro + prefix * 0.1 * (1 - jaro) + 1e-9


def may_be_duplicate(config: MatchConfig = DEFAULT_CONFIG) -> Column:
    """False for pairs whose names are too different for either tier, as their characters show without scoring."""
    signals = exact_signals()
    contact = F.coalesce(signals["phone_match"], F.lit(False)) | F.coalesce(signals["domain_match"], F.lit(False))
    needed = F.when(contact, F.lit(min(config.tier1_name, config.tier2_name))).otherwise(F.lit(config.tier1_name))
    return F.coalesce(highest_name_sim() >= needed, F.lit(True))


def duplicate_class(config: MatchConfig = DEFAULT_CONFIG) -> Column:
    """'duplicate' when tier 1 or tier 2 holds, else NULL; NULL signals count as false."""

    def yes(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    street = yes(F.col("street_match"))
    tier1 = (
        yes(F.col("name_sim") >= config.tier1_name)
        & (yes(F.col("zip_match")) | yes(F.col("city_match")))
        & street
        & yes(F.col("addr_sim") >= config.tier1_address)
    )
    tier2 = (yes(F.col("phone_match")) | yes(F.col("domain_match"))) & yes(F.col("name_sim") >= config.tier2_name) & street
    return F.when(tier1 | tier2, F.lit("duplicate"))


SCORED_COLUMNS = (
    "record_key",
    "source_file",
    "company_name",
    "address_1",
    "city",
    "state",
    "zip",
    "matched_side",
    "matched_id",
    "matched_name",
    "matched_address",
    "name_sim",
    "addr_sim",
    "zip_match",
    "city_match",
    "street_match",
    "phone_match",
    "domain_match",
    "match_class",
)


def score_pairs(pairs: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Candidate pairs with side label, similarities, signals and class, plus the target's kind.

    The two similarities are one Arrow UDF node; signals and the class stay in codegen.
    """
    scored = pairs.withColumns({**exact_signals(), **similarities()})
    scored = scored.withColumns(
        {
            "matched_side": side_label(),
            "matched_id": F.col("t_target_id"),
            "matched_kind": F.col("t_target_kind"),
            **{f"matched_{c}": F.col(f"t_target_{c}") for c in ("name", "address") if f"t_target_{c}" in pairs.columns},
        }
    )
    return scored.withColumn("match_class", duplicate_class(config))
