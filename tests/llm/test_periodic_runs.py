"""Periodic runs against a search over all periods and stretches."""

import random

import numpy as np

from firmmatch.llm import periodic_runs


def brute_runs(words, min_length, min_repeats):
    runs = {}
    for period in range(len(words), 0, -1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(min_length, min_repeats * period):
                runs[i, length] = period
            i = j + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def brute_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lyndon_lengths():
    random.seed(1)
    for _ in range(500):
        word = [random.randrange(random.randint(1, 4)) for _ in range(random.randint(1, 30))]
        smaller = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert periodic_runs.lyndon_lengths(np.array(word)).tolist() == smaller


def test_runs_of_small_sequences():
    random.seed(2)
    for _ in range(500):
        word = [random.randrange(random.randint(1, 3)) for _ in range(random.randint(1, 40))]
        ranks = np.unique(word, return_inverse=True)[1]
        for least in ((2, 2), (6, 3)):
            assert list(map(tuple, periodic_runs.periodic_runs(ranks, *least).tolist())) == brute_runs(word, *least)


def test_documents(make_docs):
    random.seed(3)
    texts = [None, "", " \n", "one two", "a " * 23, "a " * 24, "A a " * 30, "é x\ty\n" * 9, "z " * 30_000]
    for _ in range(60):
        text = []
        for _ in range(random.randint(1, 4)):
            text += random.choices("abcdefgh", k=random.randint(0, 20))
            unit = random.choices("abcd", k=random.randint(1, 12))
            text += (unit * 9)[: random.randint(10, 60)]
        texts.append(random.choice([" ", "\n", " \t "]).join(text))
    docs = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    got = periodic_runs.find_runs(make_docs(docs), ["doc_id", "id"]).collect()
    want = []
    for doc_id, text in docs:
        words = (text or "").split()
        runs = brute_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 1)]
        want.append((doc_id, runs, brute_collapse(words, runs)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=repr) == sorted(want, key=repr)
    assert periodic_runs.find_runs(make_docs([]), ["doc_id"]).count() == 0


def test_report(make_docs):
    got = {r.doc_id: r for r in periodic_runs.run_report(make_docs([(1, "a b " * 15 + "c"), (2, "a b c"), (3, "x " * 24 + "y " * 24)])).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (1, 0, 30, 2, 15000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert (got[3].n_runs, got[3].start, got[3].length) == (2, 0, 24)
    import hashlib

    assert got[3].runs_sha256 == hashlib.sha256(b"0,24,1\n24,24,1\n").hexdigest() and got[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].collapsed_sha256 == hashlib.sha256(b"x y").hexdigest()
