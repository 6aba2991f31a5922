"""The prefix tree of conversations against a plain one. The conversations are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

from assayer.llm.prefixes import WIDTH, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = collections.defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = collections.Counter(v[:-1] for v in members if v)
    leaves, saved = collections.Counter(), collections.Counter()
    for v, ids in members.items():
        words = len(v[-1][1].split()) if v else 0
        for d in range(len(v) + 1):
            saved[v[:d]] += (len(ids) - 1) * words
            leaves[v[:d]] += not children[v]
    return {
        (ids[0], len(v), members[v[:-1]][0] if v else None, len(ids), children[v], leaves[v], saved[v],
         hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(v)).encode()).hexdigest())
        for v, ids in members.items()
    }


def conversations():
    rng = random.Random(11)
    made = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "a  b c", ""])) for _ in range(rng.randint(1, 5))] for c in range(-30, 300)}
    long = [("user", f"turn {i}") for i in range(3 * WIDTH)]
    made |= {1000: long, 1001: long[:WIDTH], 1002: [*long[: 2 * WIDTH], ("assistant", "other")], 1003: long, 999: long[: WIDTH + 1]}
    return made | {c: [("user", "copy of many")] for c in range(5000, 5700)} | {7: [], 8: []}


def test_tree_equals_a_plain_one(spark):
    made = conversations()
    rows = [(c, i, role or None, text or None, "kept", 1) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to no conversation", None, None))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(made)


def test_missing_and_equal_turn_numbers(spark):
    rows = [(c, t, "user", text, None, None) for c in (1, 2) for t, text in [(None, "first"), (3, "x"), (3, "y"), (3, "x")]]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs, r.conv_id) for r in tree) == [(d, 2, 1) for d in range(5)]


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
