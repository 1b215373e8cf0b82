"""The conversation trie against brute force. All turns are made up for the tests."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from cardsettle.llm.jobs import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, node string"


def brute_force(conversations):
    """conversations: {conv_id: [(role, text), ...]}"""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other)
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(1 for other in below if not any(o[:-1] == other for o in below if o))
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), leaves, saved, digest))
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(c, t, role, text, "extra", "extra") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def test_trie_equals_brute_force_over_several_partitions(spark):
    rng, conversations = np.random.default_rng(3), {}
    for c in range(300):
        # A third of all conversations are equal, and many others begin like them.
        turns = [("user", "hello there"), ("assistant", "hello")] + [("user" if k % 2 else "assistant", "word " * int(rng.integers(3))) for k in range(0 if c % 3 == 0 else int(rng.integers(5)))]
        conversations[c * 70_000 if c % 2 else c] = turns[: 1 + int(rng.integers(9))] if c % 3 else turns
    conversations[1] = [("user", f"turn {k}") for k in range(60)]
    conversations[5] = conversations[1][:50] + [("user", "")]
    conversations[7] = []
    turns = spark.createDataFrame(rows_of(conversations), TURNS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got), key=str) == brute_force(conversations)


def test_nulls_and_order_of_turns(spark):
    rows = [(1, None, None, None), (1, 2, "b", "x y"), (1, 1, "a", "z"), (2, 0, "", ""), (2, 5, "a", "z"), (None, 0, "a", "lost"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    got = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    expected = {1: [("", ""), ("a", "z"), ("b", "x y")], 2: [("", ""), ("a", "z")], 3: [("ab", "c")], 4: [("a", "bc")]}
    assert sorted(map(tuple, got), key=str) == brute_force(expected)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
