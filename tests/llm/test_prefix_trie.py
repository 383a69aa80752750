"""The trie of common beginnings against a plain one, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from cartwright.llm.prefix_trie import prefix_trie, turn_digests

COLUMNS = "id long, turn int, role string, text string, a string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(id)
        ends[tuple(turns)].append(id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
             sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, ids in members.items()}


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(1)
    conversations = {id: [(draw.choice(("user", "")), "é" * draw.randint(0, 2)) for _ in range(draw.randint(1, 6))] for id in range(300)}
    conversations |= {id: [("user", "hot")] * (id % 3 + 1) for id in range(1000, 1040)}
    conversations[2000] = [("user", str(at % 7)) for at in range(300)]  # long, and shared almost to its end
    conversations[2001] = conversations[2000][:299] + [("user", "other")]
    rows = [(id, None if turn == 0 else turn, role or None, text or None, "x", 1)
            for id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x", 1))
    conversations |= {5000: [], 5001: []}
    everyone = spark.createDataFrame([(id,) for id in [*conversations, None, 7]], "id long")
    digests = turn_digests(spark.createDataFrame(rows, COLUMNS), "id", "turn", "role", "text")
    found = prefix_trie(digests, everyone).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_trie(conversations)


def test_ids_of_many_equal_conversations_are_hashed_in_order(spark):
    rows = [(id, 1, "user", "same", "x", 1) for id in range(2500)]
    found = prefix_trie(turn_digests(spark.createDataFrame(rows, COLUMNS), "id", "turn", "role", "text")).collect()
    assert {tuple(row) for row in found} == plain_trie({id: [("user", "same")] for id in range(2500)})


def test_no_turns_and_no_conversations(spark):
    none = turn_digests(spark.createDataFrame([], COLUMNS), "id", "turn", "role", "text")
    assert prefix_trie(none).count() == 0
    assert {tuple(row) for row in prefix_trie(none, spark.createDataFrame([(3,), (3,), (4,)], "id long")).collect()} == plain_trie({3: [], 4: []})
