"""Prefix trees against openings counted one by one."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerlint.llm.prefix_tree import Branches, Node, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth string"


def expected(conversations):
    """Rows for {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
                  sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                  sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("sizes", [{}, {"task_bytes": 300, "least_bytes": 100}])
def test_every_opening(spark, sizes):
    rng = random.Random(2)
    talk = {c: [(rng.choice(("user", "")), "é" * rng.randint(0, 2)) for _ in range(rng.choice((0, 1, 2, 3, 4, 9)))] for c in range(150)}
    talk |= {c: talk[5] for c in range(150, 200)} | {c: [("user", "same"), ("", f"{c}")] for c in range(200, 480)}
    talk[480] = [("user", "same")] * 60
    rows = [(c, i or None, role or None, text or None, "x", "y") for c, turns in talk.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "no conversation", "", "")], SCHEMA)
    found = prefix_tree(table, spark.createDataFrame([(c,) for c in talk], "conv_id long"), **sizes).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(talk)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_branches_keep_their_children_as_they_grow():
    branches, order = Branches(), random.Random(1).sample(range(256), 256)
    for n, byte in enumerate(order, 1):
        branches.put(byte, Node(bytes([byte])))
        assert branches.room == next(room for room in (4, 16, 48, 256) if n <= room)
        assert all(branches.get(b).path == bytes([b]) for b in order[:n])
        assert all(branches.get(b) is None for b in order[n:])
        assert sorted(child.path[0] for child in branches) == sorted(order[:n])
    new = Node(b"\x07")
    branches.put(7, new)
    assert branches.get(7) is new
