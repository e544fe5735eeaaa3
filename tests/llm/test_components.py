"""Connected components against a plain search, and how few rounds a small graph takes."""

import os
import random

import pytest

from parkledger.llm.components import connected_components


def smallest_reachable(edges):
    """The smallest node of the component of every end of the edges."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


def graph():
    """A long path in random order, a star around its largest node, random pairs and a repeated edge."""
    pick = random.Random(5)
    path = pick.sample(range(400), 400)
    edges = list(zip(path, path[1:], strict=False)) + [(2999, n) for n in range(1000, 2500)]
    edges += [(pick.randrange(3000, 4000), pick.randrange(4000, 5000)) for _ in range(700)]
    return edges + [(b, a) for a, b in edges[:50]]


@pytest.mark.parametrize("task_edges", [1 << 20, 500])
def test_components_and_their_rounds(spark, scratch, task_edges):
    edges, folder = graph(), f"{scratch}/rounds"
    if task_edges < len(edges):  # small shuffle partitions stay apart, so that no task holds all edges
        spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = connected_components(spark, spark.createDataFrame(edges, "a long, b long"), folder, task_edges)
        assert sorted(map(tuple, found.collect())) == sorted(smallest_reachable(edges).items())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    rounds = len([name for name in os.listdir(folder) if name.startswith("round=")])
    assert rounds == 1 if task_edges > len(edges) else rounds > 1


def test_no_edges(spark, scratch):
    edges = spark.createDataFrame([(3, 3)], "a long, b long")
    assert connected_components(spark, edges, f"{scratch}/rounds").collect() == []
