"""The trie of conversations against a plain dictionary of beginnings; all turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from trackscope.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The same rows from every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[x] for x in children[path])
    return sorted(
        (
            members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(children[path]),
            leaves[path], saved[path], hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
        )
        for path in members
    )


def _found(spark, rows, silent=()):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, extra string").repartition(3)
    ids = spark.createDataFrame([(x,) for x in silent], "conv_id long")
    trie = prefix_trie.build_trie(turns, ids if silent else None)
    return sorted(tuple(row) for row in trie.select(COLUMNS).collect())


def test_matches_a_plain_trie(spark):
    draw = random.Random(7)
    conversations = {}
    for conv in range(0, 30_000, 100):
        length = draw.choice([1, 2, 4, 5, 8, 13])
        turns = [("user" if k % 2 == 0 else "assistant", f"turn {draw.choice('ab') if draw.random() < 0.3 else 'a'} of {k}") for k in range(length)]
        conversations[conv] = turns
    conversations[7] = [("user", "only here\tthree words")] * 200
    conversations[8] = conversations[7]
    rows = [(c, k, role, text, None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    assert _found(spark, rows, silent=[5, 100_000, 7]) == plain_trie(conversations | {5: [], 100_000: []})


def test_odd_rows(spark):
    rows = [(1, None, None, "a", "x"), (1, 0, "user", None, None), (2, 0, "", "a", None), (2, 1, "user", "", None), (None, 0, "user", "a", None)]
    assert _found(spark, rows) == plain_trie({1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")]})
    repeated = [(3, 1, "user", "b", None), (3, 1, "user", "a", None)]
    assert _found(spark, repeated) == _found(spark, repeated[::-1]) and len(_found(spark, repeated)) == 3
    assert _found(spark, []) == []
    assert _found(spark, [], silent=[4, 4]) == plain_trie({4: []})
