"""The prefix trie of conversations against plain Python over the same turns."""

import hashlib
import random

import pytest

from firmmatch.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node_a string"


def expected(turns, conversations=()):
    """One row per distinct prefix, by comparing all prefixes."""
    talks = {c: [] for c in conversations}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows, key=lambda r: (r[0], r[1] or 0))] for c, rows in talks.items()}
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        childless = [o for o in subtree if not any(x[:-1] == o for x in members if x)]
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(bool(x) and x[:-1] == node for x in members), len(childless),
            sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in subtree if o), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def check(spark, turns, conversations=(), parts=3):
    frame = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(parts)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(map(tuple, prefix_trie.trie_report(frame, ids).collect()), key=repr)
    assert got == expected(turns, conversations)


@pytest.mark.parametrize("seed", range(4))
def test_random_conversations(spark, seed):
    # Made-up turns from a tiny vocabulary, so that openings of all lengths are shared.
    random.seed(seed)
    turns = []
    for conv in range(60):
        length = random.choice([0, 1, 2, 3, 5, 9, 17])
        turns += [(conv, i, random.choice(["user", "bot"]) if seed % 2 else "user", random.choice("abé") if random.random() < 0.3 else "same") for i in range(length)]
    check(spark, turns, range(60))


def test_odd_turns(spark):
    # Made-up turns: no ids, no turn numbers, no texts, ids beyond one block, a copy of a whole conversation.
    turns = [(None, 0, "user", "x"), (5, None, "user", "first"), (5, 0, None, None), (-3, 1, "user", "first"), (-3, 2, "", ""), (10_000, 7, "user", "first" * 5000)]
    check(spark, turns, [5, 77_777, 80_000])
    check(spark, [])
    check(spark, [], [3])


def test_trie_holds_one_node_per_branch_and_end():
    assert [prefix_trie.two_fattest(a, b) for a, b in [(0, 1), (0, 5), (4, 7), (5, 7), (6, 7), (7, 12)]] == [1, 4, 6, 6, 7, 8]
