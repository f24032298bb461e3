"""Matching configuration: cleaning word lists, blocking passes and classification thresholds."""

from __future__ import annotations

from dataclasses import dataclass

# Legal suffixes dropped from the end of a normalized company name (at most twice).
LEGAL_SUFFIXES = ("incorporated", "inc", "llc", "corporation", "corp", "company", "co", "ltd", "lp", "llp")

# USPS street words and their abbreviations, applied as whole words in this order.
STREET_ABBREVIATIONS = (
    ("northwest", "nw"),
    ("northeast", "ne"),
    ("southwest", "sw"),
    ("southeast", "se"),
    ("street", "st"),
    ("avenue", "ave"),
    ("boulevard", "blvd"),
    ("road", "rd"),
    ("drive", "dr"),
    ("lane", "ln"),
    ("parkway", "pkwy"),
    ("highway", "hwy"),
    ("suite", "ste"),
)

# Blocking passes: name and the match-key columns that must be non-NULL and equal.
BLOCKING_PASSES = (
    ("zip", ("zip5",)),
    ("locality", ("city_norm", "state_norm")),
    ("phone", ("phone10",)),
    ("domain", ("web_domain",)),
)

# The four verdicts a purchased record can get.
STATUSES = ("new", "duplicate_of_crm", "duplicate_within_file", "duplicate_cross_file")

# Side of a duplicate pair, in the order that decides a record's verdict.
SIDE_RANK = (("crm", 0), ("cross_file", 1), ("within_file", 2))


@dataclass(frozen=True)
class MatchConfig:
    """Everything that decides which pairs are compared and which count as duplicates.

    ``pairs_per_task`` bounds the candidate pairs one join task forms: a blocking key whose
    records × targets exceed it is split into a grid of salted tiles, so a hot town, a
    placeholder phone or a chain's shared domain spreads over many tasks instead of one.
    """

    suffixes: tuple[str, ...] = LEGAL_SUFFIXES
    abbreviations: tuple[tuple[str, str], ...] = STREET_ABBREVIATIONS
    passes: tuple[tuple[str, tuple[str, ...]], ...] = BLOCKING_PASSES
    # Tier 1: same street number, same zip or town, close name and address.
    tier1_name: float = 0.85
    tier1_address: float = 0.70
    # Tier 2: same street number, same phone or domain, close name.
    tier2_name: float = 0.80
    pairs_per_task: int = 2_000_000
    # Parts that the rows of a hot block are dealt over when its tile count is looked up.
    hot_block_salts: int = 32
    # Records per bucket when numbering new companies densely.
    id_bucket_rows: int = 50_000


DEFAULT_CONFIG = MatchConfig()
