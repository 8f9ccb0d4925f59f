"""Connected components on hand-made graphs, long chains included."""

import random

import pytest

from starforge.operators.components import connected_components


def _labels(spark, edges, kind="bigint"):
    df = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r["node"]: r["label"] for r in connected_components(df).collect()}


def test_chain_with_the_smallest_node_at_the_far_end(spark):
    ids = [1, *range(400, 1, -1)]
    got = _labels(spark, list(zip(ids, ids[1:])))
    assert got == dict.fromkeys(ids, 1)


def test_random_graph_matches_a_search(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in want:
                want[n] = start
                todo += near[n]
    assert _labels(spark, edges) == want


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(None, 2), (3, None)]])
def test_rows_that_link_nothing(spark, edges):
    assert _labels(spark, edges) == {}


def test_text_nodes_and_a_hub(spark):
    edges = [("hub", f"n{i:03d}") for i in range(200)]
    assert set(_labels(spark, edges, "string").values()) == {"hub"}
