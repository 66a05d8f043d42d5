"""Closures of random graphs against breadth-first search, and algebraic laws."""

import random

import pytest

from hopscotch.operators.closure import STRATEGIES, transitive_closure
from hopscotch.operators.relations import reverse
from tests.helpers import bfs_distances


def _random_graph(seed: int, n: int = 25, m: int = 45):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    rows += rows[: m // 5]  # repeated edges
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strategies_agree_with_bfs(spark, seed):
    rows = _random_graph(seed)
    expected = bfs_distances(rows)
    edges = spark.createDataFrame(rows, "src long, dst long").repartition(3)
    for strategy in STRATEGIES:
        c = transitive_closure(edges, strategy=strategy)
        got = {(r["src"], r["dst"]): r["hops"] for r in c.pairs.collect()}
        assert got == expected, strategy


def test_closure_laws(spark):
    rows = _random_graph(7)
    edges = spark.createDataFrame(rows, "src long, dst long")
    pairs = transitive_closure(edges).pairs.select("src", "dst")
    got = {tuple(r) for r in pairs.collect()}
    assert set(rows) <= got
    again = {tuple(r) for r in transitive_closure(pairs).pairs.select("src", "dst").collect()}
    assert again == got
    rev = {tuple(r) for r in transitive_closure(reverse(edges)).pairs.select("src", "dst").collect()}
    assert rev == {(d, s) for s, d in got}
