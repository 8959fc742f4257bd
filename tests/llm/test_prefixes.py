"""The prefix tree against plain Python on conversations made up for the test."""

import hashlib
import random

import pytest

from ordersmith.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, node long"


def conversations():
    """Few different turns, so that openings are shared; repeated, empty and missing ones."""
    pick = random.Random(5)
    rows = {}
    for i in range(60):
        rows[i * 3 % 61] = [("user", "hé") if k == 0 else ("bot", pick.choice(["a", "bb", ""])) for k in range(pick.randrange(6))]
    rows |= {100 + i: [("user", "hé"), ("bot", "copied")] for i in range(9)}
    return rows | {200: None, 201: [("user", None), (None, "x" * 5_000)], -4: [("us", "erhé")]}


def expected_nodes(rows):
    paths = {c: [(role or "", text or "") for role, text in turns or []] for c, turns in rows.items()}
    members, children, leaves, saved = {}, {}, {}, {}
    for c, turns in sorted(paths.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            above = node[:depth]
            leaves[above] = leaves.get(above, 0) + (node not in children)
            saved[above] = saved.get(above, 0) + ((len(own) - 1) * len(node[-1][1].encode()) if node else 0)
    result = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result.add((own[0], len(node), parent, len(own), children.get(node, 0), leaves[node], saved[node], digest))
    return result


@pytest.mark.parametrize(("size", "turns"), [(1_024, 50_000), (5, 50_000), (50, 3)])
def test_nodes_are_those_of_a_plain_tree(spark, monkeypatch, size, turns):
    monkeypatch.setattr(prefixes, "SHARD_CONVERSATIONS", size)
    monkeypatch.setattr(prefixes, "SHARD_TURNS", turns)
    monkeypatch.setattr(prefixes, "RANGE_CONVERSATIONS", 10 * size)
    rows = conversations()
    frame = spark.createDataFrame([(c, t, "x", 1) for c, t in rows.items()] + [(None, [("a", "b")], "x", 1)], SCHEMA)
    found = prefixes.prefix_tree(frame.repartition(4)).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_nodes(rows)


def test_an_empty_table_has_no_nodes(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, None), (2, 5, "bot", "z"), (1, 2, "bot", "b")]
    found = prefixes.turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()}
    assert turns == {1: [("user", "a"), ("", ""), ("bot", "b"), ("user", "c")], 2: [("bot", "z")]}
