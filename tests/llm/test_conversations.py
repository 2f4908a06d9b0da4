"""The tree of conversation beginnings against a brute-force version. All turns are made up here."""

import hashlib
import random

import numpy as np
import pytest

from feedloom.llm.conversation_tree import conversation_tree, numbered_turns, subtree_totals

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def _expected(rows):
    talks = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in talks.items()}
    nodes = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [n for n in nodes if n and n[:-1] == node] for node in nodes}
    totals = {}
    for node in sorted(nodes, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        own = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(n for n, _ in below) or 1, own + sum(n for _, n in below))
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)) for node, convs in nodes.items()}
    return sorted((min(convs), len(node), min(nodes[node[:-1]]) if node else -1, len(convs), len(children[node]), *totals[node], hashlib.sha256(ends[node].encode()).hexdigest())
                  for node, convs in nodes.items())


def _found(tree):
    return sorted(tuple(-1 if v is None else v for v in row) for row in tree.collect())


@pytest.fixture(scope="module")
def talks():
    """Shared beginnings, one of them very common, a long conversation, copies and odd rows."""
    draw = random.Random(4)
    rows = [(conv, turn, draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "é", ""]) if turn else "hello", "n", "d")
            for conv in range(120) for turn in range(draw.randint(1, 7))]
    rows += [(200, turn, "user", f"part {turn}", "n", "d") for turn in range(300)] + [(201, turn, "user", f"part {turn}", "n", "d") for turn in range(150)]
    rows += [(conv, 0, "user", "the same", "n", "d") for conv in range(3000, 5500)]
    return rows + [(300, None, None, None, None, None), (300, None, None, None, None, None), (301, 0, "", "", None, None), (None, 1, "user", "lost", "n", "d")]


def test_tree_matches_brute_force(spark, talks):
    turns = numbered_turns(spark.createDataFrame(talks, TURNS))
    assert _found(conversation_tree(turns)) == _expected(talks)


def test_components_are_split_without_a_change(spark, talks):
    few = [row for row in talks if row[0] is None or row[0] < 40 or row[0] == 201]
    turns = numbered_turns(spark.createDataFrame(few, TURNS)).checkpoint()
    assert _found(conversation_tree(turns, largest=40)) == _expected(few)


def test_conversations_without_turns(spark):
    turns = numbered_turns(spark.createDataFrame([], TURNS))
    assert conversation_tree(turns).count() == 0
    named = spark.createDataFrame([(7, None, None, None), (3, None, None, None)], "conv_id long, position long, said binary, size long")
    assert _found(conversation_tree(named)) == [(3, 0, -1, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_totals_of_subtrees(shape):
    n, draw = 3000, np.random.default_rng(1)
    parent = {"chain": np.arange(n) - 1, "star": np.minimum(np.arange(n), 1) - 1, "random": np.array([draw.integers(-1, i) if i else -1 for i in range(n)])}[shape]
    added, own = draw.integers(1, 9, n), draw.integers(0, 100, (n, 2))
    weight, totals = added.copy(), own.copy()
    for i in range(n - 1, -1, -1):
        if parent[i] >= 0:
            weight[parent[i]] += weight[i]
            totals[parent[i]] += totals[i]
    order = draw.permutation(n)
    place = np.argsort(order)
    assert (subtree_totals(np.where(parent[order] < 0, -1, place[parent[order]]), weight[order], own[order]) == totals[order]).all()
