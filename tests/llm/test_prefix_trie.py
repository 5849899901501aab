"""The trie of conversation prefixes against one that is built prefix by prefix in plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from candyflow.llm.prefix_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, turns string, head string, path string"


def expected(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items() if c is not None}
    members = defaultdict(list)
    for c, own in said.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    out, children = set(), Counter(p[:-1] for p in members if p)
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if said[c] == path)
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                 children[path], sum(not children[p] for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations():
    # Turns made up for the test: few different ones, so that prefixes are shared and conversations repeat.
    draw, rows = random.Random(5), [(None, 0, "user", "no id"), (900, None, None, None), (901, 0, "", ""), (-3, 1, "user", "é")]
    for conv_id in range(120):
        for turn in range(draw.choice([1, 2, 3, 6])):
            rows.append((conv_id, draw.choice([turn, turn, 0]), draw.choice(["user", "assistant"]), draw.choice(["a", "é" * 9, None])))
    rows += [(1000 + 70_000 * i, t, "user", "same") for i in range(4) for t in range(40)]
    return rows + rows[5:8] + [(5000, 0, "user", "long " * 100_000)]


@pytest.mark.parametrize("limit", [2, 1000])
def test_nodes_do_not_depend_on_how_containers_burst(spark, limit):
    rows = conversations()
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    nodes = prefix_trie(turn_sequences(table), limit).collect()
    assert len(nodes) == len(expected(rows)) and {tuple(n) for n in nodes} == expected(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    rows = spark.createDataFrame([(3, []), (2, None), (None, ["x"])], "conv_id long, turns array<string>")
    (root,) = prefix_trie(rows).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())
    assert prefix_trie(rows.limit(0)).count() == 0
