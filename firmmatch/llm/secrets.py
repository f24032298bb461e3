"""Find credentials in texts: known key formats, and strings too random to be words.

Random strings are found by Shannon entropy. Candidate strings are cut into runs of one character
class; a window slides over each run while character counts, and with them the entropy, are updated
by the one character that enters and the one that leaves. Windows above the class's threshold merge
into spans, unless an allow-list pattern matches the candidate. Paths, addresses and identifiers are as
varied as keys; parts of a candidate that read like words are therefore left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Known formats, in the order in which spans with the same start are listed.
FORMATS = {
    "assign": r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED = 8

WINDOW = 20
#: Bits per character from which a window of a class counts as random. A window of 20 characters
#: has log2(20) = 4.3 bits at most. Of random strings of 20 digits, 99 % reach 2.5 bits.
THRESHOLDS = {"digits": 2.5, "hexadecimal": 2.9, "base64": 3.3}
#: Candidates that are no secrets: UUIDs, times written as digits
#: down to micro- or nanoseconds, and one repeated character. Dates, IP addresses and phone numbers with
#: separators need no pattern: they have no run of 20 digits, and too few different characters for base64.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?:[01][0-9]|2[0-3])(?:[0-5][0-9]){2}(?:[0-9]{6}|[0-9]{9})",
    r"(.)\1*",
)

#: Letters that follow each letter in words and names of European languages; all other pairs are rare there.
FOLLOWERS = {
    "a": "bcdefgiklmnprstuvwxyz", "b": "abceijlorsuy", "c": "acehiklorstuy", "d": "adegilmnorsuvwy", "e": "abcdefgilmnopqrstuvwxy",
    "f": "aefilorstuy", "g": "aeghilnorsuy", "h": "aeiorntuy", "i": "abcdefgklmnopqrstvxz", "j": "aeou", "k": "aeilnosy",
    "l": "abcdefiklmoprstuvy", "m": "abeimnopsuy", "n": "acdefgijknostuvyz", "o": "abcdefghiklmnoprstuvwxyz", "p": "aehilmoprstuy",
    "q": "u", "r": "abcdefgiklmnoprstuvwy", "s": "acehiklmnopqstuwy", "t": "aceghilmorstuwyz", "u": "abcdefgilmnoprstxz", "v": "aeiouy",
    "w": "aehilnorsy", "x": "aceiptuy", "y": "aeilmnopst", "z": "aeiouyz",
}
_RARE_PAIRS = frozenset(a + b for a in FOLLOWERS for b in FOLLOWERS if b not in FOLLOWERS[a])

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_PART = re.compile(r"[A-Za-z0-9]+")
_PAIR = re.compile(r"(?=([A-Z][A-Za-z]|[a-z]{2}))")
_CLASSES = (("digits", re.compile(r"[0-9]+")), ("hexadecimal", re.compile(r"[0-9a-f]+|[0-9A-F]+")), ("base64", re.compile(r"[A-Za-z0-9+/_=-]+")))


def reads_like_words(text: str) -> bool:
    """Whether a string is made of words: few digits, and few pairs of letters that words don't have.

    Where a capital follows a small letter a new word begins. Of random letters half the pairs are rare.
    """
    pairs = [m[1].lower() for m in _PAIR.finditer(text)]
    return 4 * sum(map(str.isdigit, text)) <= len(text) and 5 * sum(p in _RARE_PAIRS for p in pairs) <= len(pairs)


def _odd_stretch(candidate: str) -> tuple[int, int]:
    """The stretch of a candidate that is not made of words (empty if all of it is).

    Where words make up most of it, as in an address with a key, that is from the first to the last other part.
    """
    odd = [m.span() for m in _PART.finditer(candidate) if len(m[0]) > 3 and not reads_like_words(m[0])]
    if odd and not reads_like_words(candidate):
        return 0, len(candidate)
    return (odd[0][0], odd[-1][1]) if odd and not reads_like_words(candidate[odd[0][0] : odd[-1][1]]) else (0, 0)


_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def entropy_spans(run: str, threshold: float, size: int = WINDOW) -> list[tuple[int, int]]:
    """Merged spans of ``run`` whose windows of ``size`` characters reach ``threshold`` bits each."""
    terms = _TERMS if size <= WINDOW else [0.0] + [n * math.log2(n) for n in range(1, size + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += terms[n + 1] - terms[n]
        if i >= size:
            old = run[i - size]
            n = counts[old]
            counts[old] = n - 1
            total += terms[n - 1] - terms[n]
        if i >= size - 1 and math.log2(size) - total / size >= threshold - 1e-9:
            start = i - size + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def _format_spans(text: str, patterns: dict[str, re.Pattern]) -> list[tuple[int, int, str]]:
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in patterns["assign"].finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in patterns["access"].finditer(text)]
    return spans + [(*m.span(), "hex") for m in patterns["hex"].finditer(text)]


def _random_spans(text: str, allowed: list[re.Pattern]) -> list[tuple[int, int, str]]:
    spans = []
    for candidate in _CANDIDATE.finditer(text):
        if any(p.fullmatch(candidate[0]) for p in allowed):
            continue
        first, last = _odd_stretch(candidate[0])
        found = [
            (run.start() + a, run.start() + b)
            for name, runs in _CLASSES
            for run in runs.finditer(candidate[0], first, last)
            if len(run[0]) >= WINDOW and not any(p.fullmatch(run[0]) for p in allowed)
            for a, b in entropy_spans(run[0], THRESHOLDS[name])
        ]
        end = 0
        for a, b in sorted(found, key=lambda s: (s[0], -s[1])):
            if b > end:  # else it lies inside a span of another class
                end = b
                spans.append((candidate.start() + a, candidate.start() + b, "entropy"))
    return spans


def find_secrets(texts: Sequence[str | None], allowed: Sequence[str] = ALLOWED) -> list[list[tuple[int, int, str]]]:
    """Spans (start, end, kind) per text in code points, by start, then kind as listed."""
    patterns = {kind: re.compile(p, re.ASCII | re.IGNORECASE if kind == "assign" else 0) for kind, p in FORMATS.items()}
    allow = [re.compile(p) for p in allowed]
    order = {kind: i for i, kind in enumerate([*FORMATS, "entropy"])}
    return [
        sorted(_format_spans(t, patterns) + _random_spans(t, allow), key=lambda s: (s[0], order[s[2]], s[1])) if t else []
        for t in texts
    ]


def _scan(batches: Iterator[pa.RecordBatch], allowed: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [{"kind": kind, "start": a, "end": b} for a, b, kind in found]
            for column in (batch.column("text").slice(i, 256) for i in range(0, len(batch), 256))
            for found in find_secrets(column.to_pylist(), allowed)
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, kind)], ["row", "spans"])


def secret_spans(docs: DataFrame, keep: list[str], allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``keep`` columns of every document and ``spans``: its secrets as (kind, start, end) structs.

    Null and empty texts have none. Repeated rows are scanned one by one.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(lambda batches: _scan(batches, allowed), schema).select(*[F.col("row")[c].alias(c) for c in keep], "spans")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the count of each known format, a digest of those spans, and all spans as text."""
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(docs, ["doc_id"]).select(
        "doc_id", *[count(k) for k in FORMATS], F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
