"""Standardization rules as Spark Column expressions.

All rules run JVM-side inside whole-stage codegen; master and purchased data go through the
same expressions, so a key computed on one side is comparable with the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from firmmatch.config import LEGAL_SUFFIXES, STREET_ABBREVIATIONS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def _clean_words(c: Column | str) -> Column:
    """NULL as '', A-Z lower-cased, anything outside a-z, 0-9 and space to a space, runs collapsed."""
    s = ascii_lower(F.coalesce(_col(c), F.lit("")))
    s = F.regexp_replace(s, "[^a-z0-9 ]", " ")
    return F.regexp_replace(s, " {2,}", " ")


def name_key(c: Column | str, suffixes: Sequence[str] = LEGAL_SUFFIXES) -> Column:
    """Normalized company name: cleaned, one leading 'the ' and up to two legal suffixes dropped."""
    s = F.trim(_clean_words(c))
    s = F.regexp_replace(s, "^the ", "")
    suffix = " (" + "|".join(suffixes) + ")$"
    s = F.regexp_replace(F.regexp_replace(s, suffix, ""), suffix, "")
    return F.trim(F.regexp_replace(s, " {2,}", " "))


def address_key(c: Column | str, abbreviations: Sequence[tuple[str, str]] = STREET_ABBREVIATIONS) -> Column:
    """Normalized street address with whole-word USPS abbreviations."""
    s = F.concat(F.lit(" "), _clean_words(c), F.lit(" "))
    for word, abbr in abbreviations:
        s = F.replace(s, F.lit(f" {word} "), F.lit(f" {abbr} "))
    return F.trim(F.regexp_replace(s, " {2,}", " "))


def _digits(c: Column | str) -> Column:
    return F.nullif(F.regexp_replace(_col(c), "[^0-9]", ""), F.lit(""))


def zip_key(c: Column | str) -> Column:
    """First five digits of a zip; NULL without digits; short values are not padded."""
    return F.left(_digits(c), F.lit(5))


def phone_key(c: Column | str) -> Column:
    """Last ten digits of a phone; NULL without digits; shorter values kept."""
    return F.right(_digits(c), F.lit(10))


def domain_key(c: Column | str) -> Column:
    """Website domain: scheme, 'www.' and everything from the first '/', '?' or '#' removed."""
    s = F.lower(F.trim(_col(c)))
    s = F.regexp_replace(s, "^https?://", "")
    s = F.regexp_replace(s, "^www\\.", "")
    s = F.regexp_replace(s, "(?s)[/?#].*$", "")
    return F.nullif(s, F.lit(""))


def city_key(c: Column | str) -> Column:
    """City matching key: outer spaces removed, lower-cased, '' to NULL."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def state_key(c: Column | str) -> Column:
    """State matching key: outer spaces removed, upper-cased, '' to NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def street_number(address_norm: Column | str) -> Column:
    """Leading digits of a normalized address, leading zeros kept; NULL without one."""
    return F.nullif(F.regexp_extract(_col(address_norm), "^[0-9]+", 0), F.lit(""))


def display_phone(c: Column | str) -> Column:
    """Exactly ten digits become '(AAA) BBB-CCCC'; anything else is returned unchanged."""
    d = F.regexp_replace(_col(c), "[^0-9]", "")
    formatted = F.concat(
        F.lit("("), F.substring(d, 1, 3), F.lit(") "), F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4)
    )
    return F.when(F.length(d) == 10, formatted).otherwise(_col(c))


def joined_address(*lines: Column | str) -> Column:
    """Address lines joined by one space, NULL and '' lines skipped, outer spaces removed."""
    return F.trim(F.concat_ws(" ", *[F.nullif(_col(x), F.lit("")) for x in lines]))


def record_address_source(a1: Column | str, a2: Column | str, a3: Column | str) -> Column:
    """All three address lines (NULL as '') joined by single spaces, outer spaces removed."""
    parts = [F.coalesce(_col(x), F.lit("")) for x in (a1, a2, a3)]
    return F.trim(F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2]))


def record_key(source_file: Column | str, row_num: Column | str) -> Column:
    """'<file>-<row>' with the row zero-padded to three digits; longer numbers are kept whole."""
    return F.format_string("%s-%03d", _col(source_file), _col(row_num))


def tidy_text(c: Column | str) -> Column:
    """NULL as '', runs of spaces collapsed, outer spaces removed."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), " {2,}", " "))
