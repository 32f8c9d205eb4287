"""The trie of conversations compared with one built in plain Python.  All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from talentlake.llm.prefix_trie import conversation_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    result = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        result.add((convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return result


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string")


@pytest.mark.parametrize("height", [1, 3, 64])
def test_equals_a_plain_trie(spark, height):
    chance = random.Random(5)
    conversations = {
        c * 700: [(chance.choice("ua"), chance.choice(["", "é", "hello"])) for _ in range(chance.choice([0, 1, 3, 8]))] for c in range(-3, 60)
    }
    conversations[7] = conversations[8] = [("u", "again")] * 20
    rows = [(c, n, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie(_table(spark, rows), ids, height).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_conversations_longer_than_a_block(spark):
    long = [("u", str(n % 7)) for n in range(5000)]
    conversations = {1: long, 2: long[:4500], 3: [*long[:4200], ("a", "other")]}
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    # The plain trie copies every beginning, so only some rows are compared.
    found = {(r.conv_id, r.depth): r for r in conversation_trie(_table(spark, rows), height=512).collect()}
    assert len(found) == 5002 and found[3, 4201].parent_conv_id == 1 and found[1, 4200].n_children == 2
    assert [found[1, d].n_convs for d in (0, 4200, 4201, 4500, 4501, 5000)] == [3, 3, 2, 2, 1, 1]
    assert found[1, 0].saved_tokens == 4200 * 2 + 300 and found[1, 0].n_leaves == 2


def test_odd_rows(spark):
    rows = [(1, 1, "u", "b"), (1, None, "u", "a"), (2, 5, "u", "a"), (2, 5, "u", "a"), (None, 1, "u", "a")]
    found = {tuple(r) for r in conversation_trie(_table(spark, rows)).collect()}
    assert found == plain_trie({1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "a")]})
    assert conversation_trie(_table(spark, rows).limit(0)).count() == 0
