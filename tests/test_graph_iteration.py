"""Connected groups and PageRank against plain versions on small made-up graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scholarspark.operators.graph_iteration import connected_groups, pagerank


def plain_groups(links) -> dict:
    """member -> set of all members of its group."""
    group = {m: {m} for m, _ in links}
    by_key = {}
    for member, key in links:
        other = by_key.setdefault(key, member)
        if group[member] is not group[other]:
            group[other] |= group[member]
            for m in group[member]:
                group[m] = group[other]
    return group


@pytest.mark.parametrize("hot_rows", [50, 100_000])
def test_groups_of_a_chain_a_hot_key_and_random_links(spark, hot_rows):
    draw = random.Random(2)
    chain = [(f"c{k:03}", f"link{j}") for k in range(400) for j in (k, k + 1)]
    hot = [(f"h{k}", "shared by a third") for k in range(700)]
    some = [(f"r{draw.randrange(500)}", f"k{draw.randrange(400)}") for _ in range(600)]
    links = chain + hot + some + some[:50] + [("alone", "own key"), ("c005", "link5")]
    odd = [(None, "link3"), ("nobody", None)]
    found = connected_groups(spark.createDataFrame(links + odd, "member string, key string").repartition(4), hot_rows)
    got = {}
    for member, representative in found.collect():
        got.setdefault(representative, set()).add(member)
    want = {frozenset(g) for g in plain_groups(links).values() if len(g) > 1}
    assert {frozenset(g) for g in got.values()} == want
    assert all(representative in members for representative, members in got.items())


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "member string, key string")).collect() == []


def test_pagerank_is_close_to_the_exact_solution(spark):
    """Cycles, one vertex that a third of the edges point at, loops, repeats, unknown ends."""
    draw = random.Random(1)
    n = 300
    edges = [(draw.randrange(n), draw.choice([7, draw.randrange(n), draw.randrange(n)])) for _ in range(900)]
    edges = [e for e in edges if e[0] % 5] + [(1, 2), (2, 1), (3, 3)]
    graph = {(a, b) for a, b in edges if a != b}
    out = np.bincount([a for a, _ in graph], minlength=n)
    matrix = np.full((n, n), 0.15 / n)
    matrix[:, out == 0] += 0.85 / n
    for a, b in graph:
        matrix[b, a] += 0.85 / out[a]
    values, vectors = np.linalg.eig(matrix)
    exact = np.abs(vectors[:, np.argmax(values.real)].real)
    exact /= exact.sum()
    table = spark.createDataFrame(edges + edges[:99] + [(n + 5, 3), (3, n + 5), (None, 3), (3, None)], "src long, dst long")
    got = dict(map(tuple, pagerank(spark.range(n), table).collect()))
    assert len(got) == n and sum(got.values()) == pytest.approx(1)
    assert [got[k] for k in range(n)] == pytest.approx(exact, rel=1e-4)


def test_pagerank_is_the_same_without_copies_of_the_ranks(spark):
    """A chain: each round reaches one vertex less, so edges drop out on the way."""
    edges = spark.createDataFrame([(k, k + 1) for k in range(12)], "src long, dst long")
    copied, shuffled = (dict(map(tuple, pagerank(spark.range(40), edges, copied_bytes=size).collect())) for size in (2**20, 0))
    assert len(shuffled) == 40 and shuffled == pytest.approx(copied)
    assert sum(shuffled.values()) == pytest.approx(1)
