"""Iterative graph operators against plain-Python versions on small graphs built here."""

from __future__ import annotations

import random

from postpulse.operators.graph import connected_components, core_numbers, walk_to_roots


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 119)]
    edges.append(("n005", "n005"))
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(node_df, edge_df).collect()}
    assert got == _components(nodes, [e for e in edges if e[0] != e[1]])


def test_walk_to_roots_follows_chains(spark):
    links = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, None), (7, 6), (8, 1)]
    df = spark.createDataFrame(links, "node bigint, parent bigint")
    got = {r["node"]: (r["top"], r["depth"]) for r in walk_to_roots(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 6: (6, 0), 7: (6, 1), 8: (1, 1)}


def test_core_numbers_match_peeling(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(150)] + [(50, n) for n in range(40)] + [(60, 60), (61, 62)]
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    left, want, k = {n: set(m) for n, m in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        want[node] = (len(near[node]), k)
        for other in left.pop(node):
            left[other].discard(node)
    got = core_numbers(spark.createDataFrame(edges, "src INT, dst INT")).collect()
    assert {r["node"]: (r["neighbours"], r["core"]) for r in got} == want
