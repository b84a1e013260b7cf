"""Connected components against a union-find over random graphs and a long chain."""

import random

from starweave.operators.components import component_stars, connected_components


def brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = list(range(300))
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(200, 260)] + [(5, 5)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "a long, b long")
    )
    assert {r.node: r.label for r in got.collect()} == brute_force(nodes, edges)


def test_no_edges_leaves_every_node_alone(spark):
    got = connected_components(spark.createDataFrame([(3,), (9,)], "node long"), spark.createDataFrame([], "a long, b long"))
    assert {r.node: r.label for r in got.collect()} == {3: 3, 9: 9}


def test_few_edges_take_few_tasks(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)], "a long, b long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stars = component_stars(edges)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stars.count() == 20
    assert stars.rdd.getNumPartitions() == 1
