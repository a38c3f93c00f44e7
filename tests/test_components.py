"""Connected components against chains, stars and a union-find over random graphs."""

from __future__ import annotations

import random

from cadenza.operators.components import connected_components


def components(spark, edges, kind="a long, b long"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, kind)).collect()}


def test_a_chain_of_500_is_one_component(spark):
    assert components(spark, [(i, i + 1) for i in range(500)]) == dict.fromkeys(range(501), 0)


def test_loops_repeats_nulls_and_an_empty_table(spark):
    edges = [(5, 5), (1, 2), (2, 1), (1, 2), (None, 1), (7, None)]
    assert components(spark, edges) == {5: 5, 1: 1, 2: 1}
    assert components(spark, []) == {}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(260)]
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert components(spark, edges, "a string, b string") == {x: find(x) for x in root}
