"""Connected components against a plain union of sets."""

import random

import pytest

from feedloom.operators.graph import linked_components


def _smallest(links):
    groups = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups |= dict.fromkeys(both, both)
    return {node: min(group) for node, group in groups.items()}


@pytest.mark.parametrize("together", [1 << 20, 150])
def test_chains_and_random_links(spark, together):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(250)] + [(draw.randrange(1000, 1500), draw.randrange(1000, 1500)) for _ in range(200)]
    links += [(5000, 5000), (None, 3), (4, None), (7, 8)]
    draw.shuffle(links)
    got = linked_components(spark.createDataFrame(links, "x long, y long"), together).collect()
    assert len(got) == len({row.node for row in got})
    assert {row.node: row.component for row in got} == _smallest(links)


def test_text_nodes_and_no_links(spark):
    links = [("b", "a"), ("b", "é"), ("z", "y")]
    got = linked_components(spark.createDataFrame(links, "x string, y string")).collect()
    assert {row.node: row.component for row in got} == _smallest(links)
    assert linked_components(spark.createDataFrame([], "x long, y long")).isEmpty()
