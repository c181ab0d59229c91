"""Traversals on the small graph 1->1, 1->2, 1->3, 2->3, 2->4, 3->4 (seed 1, outward)."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from scholarspark.operators import graph

EDGES = [(1, 1), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]


@pytest.fixture()
def small(spark):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,)], "seed bigint")
    return edges, seeds


def test_bfs_exactly_two_hops(small):
    edges, seeds = small
    got = {(r.vertex, r.level) for r in graph.bfs_levels(edges, seeds, "out", 2).collect()}
    assert got == {(2, 1), (3, 1), (4, 2)}


def test_reachable_two_hops(small):
    edges, seeds = small
    got = sorted(r.vertex for r in graph.reachable(edges, seeds, "out", 2, 2).collect())
    assert got == [1, 2, 3, 4]


def test_paths_two_hops_repeat_no_edge(small):
    edges, seeds = small
    got = sorted(tuple(r.vertices) for r in graph.paths(edges, seeds, "out", 2, 2).collect())
    assert got == [(1, 1, 2), (1, 1, 3), (1, 2, 3), (1, 2, 4), (1, 3, 4)]


def test_walk_counts_two_hops(small):
    edges, seeds = small
    got = {r.vertex: r.walks for r in graph.walk_counts(edges, seeds, "out", 2).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2}
    assert sum(got.values()) == 6


def brute_force_walks(edges, seed, k):
    """Count walks by enumerating every edge sequence (reference for the test)."""
    counts = Counter()
    for seq in itertools.product(range(len(edges)), repeat=k):
        at = seed
        ok = True
        for i in seq:
            s, d = edges[i]
            if s != at:
                ok = False
                break
            at = d
        if ok:
            counts[at] += 1
    return counts


def test_walk_counts_match_brute_force_with_parallel_edges(spark):
    edges = EDGES + [(2, 3), (3, 1)]  # a parallel edge and a cycle
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,)], "seed bigint")
    for k in (1, 2, 3):
        got = {r.vertex: r.walks for r in graph.walk_counts(df, seeds, "out", k).collect()}
        assert got == dict(brute_force_walks(edges, 1, k))


def test_bfs_inward_and_levels_disjoint(spark):
    edges = spark.createDataFrame(EDGES + [(4, 1)], "src bigint, dst bigint")
    seeds = spark.createDataFrame([(4,), (1,)], "seed bigint")
    rows = graph.bfs_levels(edges, seeds, "in", 3).collect()
    keys = [(r.seed, r.vertex) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.seed != r.vertex for r in rows)
    from4 = {(r.vertex, r.level) for r in rows if r.seed == 4}
    assert from4 == {(2, 1), (3, 1), (1, 2)}


def test_descendants_and_subtree_total(spark):
    edges = spark.createDataFrame([("r", "a"), ("r", "b"), ("a", "c"), ("b", "c"), ("c", "r")], "p string, c string")
    roots = spark.createDataFrame([("r",)], "seed string")
    tree = graph.descendants(edges, roots, "p", "c")
    depths = {r.vertex: r.depth for r in tree.collect()}
    assert depths == {"r": 0, "a": 1, "b": 1, "c": 2}
    vertices = spark.createDataFrame([("r", 1), ("a", 1), ("b", 1), ("c", 1)], "id string, m bigint")
    total = graph.subtree_total(vertices, tree, "id", "m").first()
    assert (total.fields, total.total) == (4, 4)


def test_label_counts_include_zero_and_total(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    empty = spark.createDataFrame([], "x int")
    got = dict((r.label, r.n) for r in graph.label_counts({"a": a, "b": empty}, "n").collect())
    assert got == {"a": 2, "b": 0, "total": 2}
