"""Connected components, against a union-find over the same edges."""

import random

from feedcat.operators.graph import connected_components


def _components(edges):
    label = {n: n for e in edges for n in e}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        label[high] = low
    return {n: root(n) for n in label}


def _found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_a_long_chain_in_any_order_settles(spark):
    nodes = list(range(1000))
    random.Random(3).shuffle(nodes)
    assert set(_found(spark, list(zip(nodes, nodes[1:]))).values()) == {0}


def test_random_edges_with_loops_and_repeats(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(500, 500), edges[0], edges[0][::-1]]
    assert _found(spark, edges) == _components(edges)


def test_no_edges(spark):
    assert _found(spark, []) == {}
