"""Tries of conversations against a plain dictionary of beginnings, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidelake.llm import conversation_tries as tries

TURN = "conv_id long, turn int, role string, text string, depth string, above string"


def nodes_by_dictionary(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, held in turns.items():
        path = tuple(x[2:] for x in sorted(held))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below, n = children[path], len(members[path])
        leaves[path] = sum(leaves[x] for x in below) or 1
        saved[path] = (n - 1) * (len(path[-1][1]) if path else 0) + sum(saved[x] for x in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        found.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, n, len(below), leaves[path], saved[path], digest))
    return sorted(found, key=repr)


def made_up_turns():
    rng = random.Random(3)
    rows = []
    for conv_id in [*range(400), 7_000_000, 2**40]:
        for turn in range(rng.randint(1, 6)):
            rows.append((conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é\n", ""]), "d", "a"))
    rows += [(i, t, "user", "the same", "d", "a") for i in range(500, 900) for t in range(3)]
    rows += [(900, t, "user", "long", None, None) for t in range(3000)] + [(901, 0, "user", "ab" * 500_000, None, None)]
    rows += [(902, None, None, None, None, None), (902, 1, "user", "b", None, None), (902, 1, "user", "a", None, None), (None, 1, "user", "nobody", None, None)]
    return [*rows, *rows[:20]]


@pytest.mark.parametrize("most_heads", [100_000, 300])
def test_nodes_equal_those_of_a_dictionary(spark, scratch, monkeypatch, most_heads):
    monkeypatch.setattr(tries, "LEAST_PATHS", 2 if most_heads == 300 else 100)
    monkeypatch.setattr(tries, "MOST_HEADS", most_heads)
    monkeypatch.setattr(tries, "ID_RANGE", 50)
    rows = made_up_turns()
    found = tries.conversation_trie(spark.createDataFrame(rows, TURN), scratch).collect()
    assert sorted(map(tuple, found), key=repr) == nodes_by_dictionary(rows)


def test_no_turns_give_no_nodes(spark, scratch):
    assert tries.conversation_trie(spark.createDataFrame([], TURN), scratch).collect() == []
