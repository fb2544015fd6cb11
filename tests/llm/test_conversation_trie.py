"""The trie of conversations against one built in plain Python, on short chats made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from balancete.llm.conversation_trie import prefix_trie


def expected(conversations: dict[int, tuple]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = (len(convs) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += words
            leaves[node[:depth]] += children[node] == 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("height", [2, 8])
def test_trie_equals_plain_python(spark, height):
    draw = random.Random(4)
    chat = lambda n: [(draw.choice(["user", None]), draw.choice(["hello you", "a b c", "", None])) for _ in range(n)]
    chats = {conv: chat(draw.randint(1, 6)) for conv in range(120)}
    long = chat(70)
    chats |= {conv: long[: draw.randint(20, 70)] + chat(draw.randint(0, 3)) for conv in range(200, 230)}
    chats |= {conv: long for conv in range(300, 340)}
    rows = [(conv, None if turn == 0 else turn, *said, "kept") for conv, said_all in chats.items() for turn, said in enumerate(said_all)]
    rows += [(None, 1, "user", "lost", "kept")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(999,), (3,), (None,)], "conv_id long")
    conversations = {conv: tuple((role or "", text or "") for role, text in said) for conv, said in chats.items()} | {999: ()}
    assert {tuple(row) for row in prefix_trie(turns, silent, height).collect()} == expected(conversations)


def test_repeated_turns_and_no_turns(spark):
    rows = [(1, 1, "user", "hi"), (1, 1, "user", "hi"), (2, 1, "user", "hi"), (2, 5, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect())
    assert got == [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 2, 1)]
    assert prefix_trie(turns.limit(0)).count() == 0
