"""Licence statements in texts, and the expressions behind identifier tags."""

import re

import pytest

from firmmatch.llm import licenses

# Invented texts around real licence names.
TEXTS = [
    None, "", "no terms here", "Released under the MIT License.", "MIT-license, mit\n\tLICENSE; the Apache License Version 2.0",
    "GNU General Public License or general public, license", "GNU Lesser General Public License", "Licensed under CC BY-NC 4.0.",
    "// SPDX-License-Identifier: MIT OR GPL-2.0-only\ncode", "mit licensee admit license émit license", "mit license " * 3000,
]


@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", {"mit"}, 0.9), ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.9), ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.4),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.6), ("mit or apache-2.0 and agpl-3.0", {"mit", "apache", "agpl"}, 0.9),
    ("(MIT OR Apache-2.0) AND AGPL-3.0 */", {"mit", "apache", "agpl"}, 0.3), ("GPL-2.0 AND LGPL-2.1 WITH X", {"gpl", "lgpl"}, 0.4),
    ("MIT OR", {"mit"}, 0.9), ("((MIT", {"mit"}, 0.9), ("MIT) or x", {"mit"}, 0.9), ("Own-1.0", {"own-1.0"}, 0.0),
])
def test_expressions(expression, labels, freedom):
    assert licenses.evaluate(expression) == (labels, freedom)


@pytest.mark.parametrize("expression", ["", "()", "OR MIT", "*/"])
def test_expressions_without_a_license(expression):
    assert licenses.evaluate(expression) is None


def test_report(make_docs):
    def base(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [i for i, _ in places]
        return doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))

    docs = [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[3])]
    rows = licenses.license_report(make_docs(docs)).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted((base(*d) for d in docs), key=repr)
    found = {r.doc_id: (r.labels, r.score) for r in rows}
    assert found[2] == ("", 0.0) and found[6] == ("gpl,lgpl", 0.6) and found[7] == ("cc-by-nc", 0.2) and found[8] == ("gpl,mit", 0.9)
    assert licenses.license_report(make_docs([])).count() == 0
