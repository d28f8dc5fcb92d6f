"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from quarry.operators.components import connected_components


def search(links):
    """The smallest node reachable from every node with a link."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


RANDOM = random.Random(5)
CASES = {
    "hub with the smallest id": [(0, i) for i in range(1, 60)],
    "hub with the largest id": [(i, 99) for i in range(60)],
    "chain": [(i, i + 1) for i in range(40)],
    "random": [(RANDOM.randrange(60), 60 + RANDOM.randrange(60)) for _ in range(50)],
}


@pytest.mark.parametrize("links", CASES.values(), ids=CASES)
def test_components_match_a_plain_search(spark, links):
    rows = [*links, links[0], (None, 1)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert len(got) == len(search(links))
    assert {r["node"]: r["component"] for r in got} == search(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
