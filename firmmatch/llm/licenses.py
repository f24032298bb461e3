"""Find licence statements in texts: notice phrases, and identifier tags with their expressions.

Aho-Corasick runs once over the words of a text and reports every phrase and tag. What follows a tag
is an expression such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``; a shunting-yard
parser evaluates it to the licences it names and to how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmmatch.llm.text import LOWER, PLAIN_WORDS

#: How freely a text under each licence may be used, from 0 (not at all) to 1 (without conditions).
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "public-domain": 1.0,
    "mit": 0.9, "apache": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "boost": 0.9, "cc-by": 0.9,
    "lgpl": 0.6, "mpl": 0.6, "epl": 0.6, "cc-by-sa": 0.6,
    "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "proprietary": 0.0,
}
#: A licence with an exception is at least as free as those that bind only the licensed part itself.
WITH_EXCEPTION = 0.6

#: Starts of licence identifiers; the longest that fits an identifier names its licence.
IDENTIFIERS = {
    "0bsd": "bsd", "agpl-": "agpl", "apache-": "apache", "bsd-": "bsd", "bsl-1.0": "boost", "cc-by-": "cc-by",
    "cc-by-nc-": "cc-by-nc", "cc-by-nd-": "cc-by-nd", "cc-by-sa-": "cc-by-sa", "cc0-": "cc0", "epl-": "epl", "gpl-": "gpl",
    "isc": "isc", "lgpl-": "lgpl", "licenseref-": "proprietary", "mit": "mit", "mpl-": "mpl", "unlicense": "unlicense", "zlib": "zlib",
}

#: Phrases that are always reported, also inside longer ones.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Phrases that count where no longer one covers them.
PHRASES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "boost software license": "boost",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "this is free and unencumbered software": "unlicense",
    "zlib license": "zlib",
}
TAG = "spdx license identifier"

_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
_SHORT_NAMES = {"by": "cc-by", "by sa": "cc-by-sa", "by nc": "cc-by-nc", "by nc sa": "cc-by-nc", "by nd": "cc-by-nd", "by nc nd": "cc-by-nc"}

_FOLD = bytes(np.where(PLAIN_WORDS, LOWER, 0x20).astype(np.uint8))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_OPERATORS = {"or": 1, "and": 2, "with": 3}

_PLACE = "struct<phrase:string,label:string,word:long>"
_FOUND = f"n_words long, places array<{_PLACE}>, freedom double"


def phrase_automaton() -> ahocorasick.Automaton:
    """Every phrase between spaces, with its licence (None for the tag) and number of words."""
    phrases = BASE_PHRASES | PHRASES | {TAG: None}
    phrases |= {f"cc {terms} {version}": label for terms, label in _SHORT_NAMES.items() for version in _VERSIONS}
    automaton = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        automaton.add_word(f" {phrase} ", (phrase, label, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def license_of(identifier: str) -> str:
    """The licence an identifier stands for; an unknown identifier stands for itself."""
    name = identifier.lower()
    known = [start for start in IDENTIFIERS if name.startswith(start)]
    return IDENTIFIERS[max(known, key=len)] if known else name


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences of an and/or/with expression and the freedom it grants; None if it names none.

    ``with`` binds closest, then ``and`` (both licences hold, the stricter one counts), then ``or``
    (the reader may choose, the freer one counts). The expression ends where no further token fits;
    an operator without a right side is left out and open brackets are closed.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, max(a, WITH_EXCEPTION)))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    wants_value, at = True, 0
    while token := _TOKEN.match(expression, at):
        word = token[1].lower()
        if wants_value:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _OPERATORS:
                break
            else:
                label = license_of(word)
                values.append(({label}, FREEDOM.get(label, 0.0)))
                wants_value = False
        elif word == ")":
            if "(" not in operators:
                break
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in _OPERATORS:
            while operators and operators[-1] != "(" and _OPERATORS[operators[-1]] >= _OPERATORS[word]:
                apply()
            operators.append(word)
            wants_value = True
        else:
            break
        at = token.end()
    while wants_value and operators:
        if operators.pop() != "(":
            break
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


def _expressions(data: bytes, tags: list[int]) -> Iterator[str]:
    """What follows each tag on its line; ``tags`` are the numbers of the tags' last words, ascending."""
    wanted = iter(tags)
    tag = next(wanted, None)
    for number, word in enumerate(_WORD.finditer(data)):
        if tag is None:
            return
        if number == tag:
            line = re.compile(rb"[ \t]*:([^\r\n]*)").match(data, word.end())
            yield line[1].decode("utf-8", "replace") if line else ""
            tag = next(wanted, None)


def scan_text(data: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[str, str, int]], float]:
    """The number of words, the places (phrase, licence, first word) by first word, and the freedom."""
    words = data.translate(_FOLD).split()
    text = b" ".join([b"", *words, b""]).decode("latin-1")
    found, at, passed = [], 0, 0
    for end, (phrase, label, size) in automaton.iter(text):
        passed += text.count(" ", at, end)
        at = end
        found.append((passed - size, passed, phrase, label))
    if not found:
        return len(words), [], 0.0
    places, freedoms, tags, reach = [], [], [], -1
    for first, end, phrase, label in sorted(found, key=lambda f: (f[0], -f[1])):
        covered = end <= reach
        reach = max(reach, end)
        if phrase == TAG:
            tags.append((first, end - 1))
        elif not covered or phrase in BASE_PHRASES:
            places.append((phrase, label, first))
            if not covered:
                freedoms.append(FREEDOM[label])
    for (first, _), expression in zip(tags, _expressions(data, [last for _, last in tags])):
        if value := evaluate(expression):
            places += [(TAG, label, first) for label in sorted(value[0])]
            freedoms.append(value[1])
    return len(words), sorted(places, key=lambda p: p[2]), min(freedoms, default=0.0)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = phrase_automaton()
    place = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
    for batch in batches:
        found = [scan_text(text.as_py() or b"", automaton) for text in batch.column("text")]
        counts, places, freedoms = zip(*found) if found else ((), (), ())
        rows = [[dict(zip(("phrase", "label", "word"), p)) for p in ps] for ps in places]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(counts, pa.int64()), pa.array(rows, place), pa.array(freedoms, pa.float64())],
            ["row", "n_words", "places", "freedom"],
        )


def find_licenses(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of every document with its licence statements.

    Adds ``n_words``; ``places``, each statement's phrase, licence and first word (from 0), in that
    order; and ``freedom``, how freely the strictest statement lets the text be used (0 without any).
    Case and punctuation make no difference. Null and empty texts have no words; repeated rows and
    rows without an id are scanned one by one.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), F.col("text").cast("binary").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {_FOUND}"
    return rows.mapInArrow(_scan, schema).select(*[F.col("row")[c].alias(c) for c in keep], "n_words", "places", "freedom")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document the places of the base phrases, the licences they name, all licences, and the freedom as ``score``."""
    base = F.filter("places", lambda p: p["phrase"].isin(*BASE_PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return find_licenses(docs, ["doc_id"]).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["word"]).alias("first_word"), F.array_max(F.col("base")["word"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"), F.col("freedom").alias("score"),
    )
