"""The trie of conversation beginnings against one built from all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from shopstay.llm.prefix_trie import prefix_nodes


def _trie(conversations):
    """All nodes, from a list of (role, text) turns per conversation."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


@pytest.mark.parametrize("height", [2, 3, 8])
def test_nodes_equal_a_plain_trie(spark, height):
    # invented chats: short ones that share beginnings, copies, and some that are much longer than a band
    random.seed(7)
    conversations = {c: [] for c in (3, 500)}
    for conv in range(10, 150):
        earlier = random.choice(list(conversations.values()))
        own = [(random.choice(["user", "bot", ""]), random.choice(["hi", "höflich", "", "a" * 30])) for _ in range(random.randrange(4))]
        conversations[conv] = earlier[: random.randrange(len(earlier) + 1)] + own
    conversations[7] = [("user", str(k // 2)) for k in range(75)]
    conversations[8] = conversations[7][:40] + [("bot", "x")] * 30
    conversations |= {c: conversations[20] or [("user", "copied")] for c in range(200, 230)}
    rows = [(c, None if k == 0 else 3 * k, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS node", "2 AS depth", "3 AS own")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_nodes(turns, ids, height).collect()
    assert {tuple(r) for r in got} == _trie(conversations)
    assert len(got) == len(_trie(conversations))


def test_repeated_turns_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    # made-up turns, one delivered twice
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], schema)
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefix_nodes(turns).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert prefix_nodes(spark.createDataFrame([], schema)).count() == 0
