import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from firmmatch.functions.similarity import jaro_winkler_arrow, jaro_winkler_py
from firmmatch.operators import scoring

KNOWN = [
    ("martha", "marhta", 0.961111),
    ("dixon", "dicksonx", 0.813333),
    ("abcdef", "bcadef", 0.944444),
    ("abcxxxxx", "abcyyyyy", 0.583333),
    ("abcdefgh", "abcdefgx", 0.95),
    ("ab", "ba", 0.0),
    ("", "", 0.0),
    ("café", "cafe", 0.848333),
    ("acme tools", "acme supply", 0.838701),
    ("acme tools", "acme hardware", 0.628205),
    ("10 oak st", "10 industrial pkwy", 0.626984),
]


def test_known_values():
    got = jaro_winkler_arrow(pa.array([k[0] for k in KNOWN]), pa.array([k[1] for k in KNOWN])).to_pylist()
    assert [round(g, 6) for g in got] == [k[2] for k in KNOWN]


def test_nulls_and_empties():
    got = jaro_winkler_arrow(pa.array([None, "a", "", "abc", None]), pa.array(["a", None, "x", "abc", None])).to_pylist()
    assert got == [None, None, 0.0, 1.0, None]


def test_long_strings():
    a = "x" * 1200
    b = "x" * 1100 + "y" * 100
    got = jaro_winkler_arrow(pa.array([a, a[:70]]), pa.array([b, b[:64]])).to_pylist()
    assert got == [jaro_winkler_py(a, b), jaro_winkler_py(a[:70], b[:64])]


def test_lengths_around_whole_words():
    random.seed(5)
    sizes = [1, 2, 62, 63, 64, 65, 127, 128, 129, 200, 350]
    texts = ["".join(random.choice("abc\x00é") for _ in range(n)) for n in sizes for _ in range(4)]
    a, b = [x for x in texts for _ in texts], texts * len(texts)
    assert jaro_winkler_arrow(pa.array(a), pa.array(b)).to_pylist() == [jaro_winkler_py(x, y) for x, y in zip(a, b)]


text = st.one_of(st.none(), st.text(alphabet="abcde é", max_size=70))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(text, text), min_size=1, max_size=3000))
def test_vectorized_equals_plain_python(pairs):
    a = [p[0] for p in pairs]
    b = [p[1] for p in pairs]
    got = jaro_winkler_arrow(pa.array(a, pa.string()), pa.array(b, pa.string())).to_pylist()
    assert got == [jaro_winkler_py(x, y) for x, y in pairs]


@pytest.mark.parametrize("n", [1025, 5000])
def test_repeated_pairs_scored_once_give_same_values(n):
    names = ["acme tools", "acme supply", None, "", "acme hardware"]
    a = [names[i % 5] for i in range(n)]
    b = [names[(i // 5) % 5] for i in range(n)]
    got = jaro_winkler_arrow(pa.array(a), pa.array(b)).to_pylist()
    assert got == [jaro_winkler_py(x, y) for x, y in zip(a, b)]


def test_letters_bound_the_name_similarity(spark):
    rng = random.Random(5)
    names = [f"{rng.choice(['oak', 'oka', 'ash', 'north', 'élan'])}{''.join(rng.choices('abcenorst 19', k=rng.randrange(14)))}" for _ in range(600)]
    pairs = [*zip(names[::2], names[1::2]), ("", "oak"), ("", ""), ("acme foods", "acme food"), ("acme foods", "zulu rink")]
    rows = spark.createDataFrame(pairs, "name_match string, t_name_match string")
    limited = rows.withColumns({"name_letters": scoring.name_letters(), "t_name_letters": scoring.name_letters("t_name_match")})
    limits = [(r[0], r[1], r["most"]) for r in limited.withColumn("most", scoring.highest_name_sim()).collect()]
    assert all((most is None) == (not (a + b).isascii()) for a, b, most in limits)
    assert all(jaro_winkler_py(a, b) <= most for a, b, most in limits if most is not None)
    assert limits[-2][2] >= 0.85 > limits[-1][2]
