"""Groups, islands, shortest paths and detours on random graphs, against plain searches."""

import random

import pytest

from hopscotch.operators.closure import transitive_closure
from hopscotch.operators.distance import answer_requests, links_without_detour
from hopscotch.operators.islands import islands
from tests.helpers import bfs_distances


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(4)
    ring = [(100 + k, 100 + (k + 1) % 30) for k in range(30)]
    loose = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    return sorted({*ring, *loose, (5, 105), (200, 200)})


@pytest.fixture(scope="module")
def edges(spark, graph):
    return spark.createDataFrame(graph, "src long, dst long")


def test_answers_with_paths(spark, edges, graph):
    rng = random.Random(6)
    asked = [(k, rng.choice([*range(40), 104, 120, 200, 999, None]), rng.choice([*range(40), 104, 120, 200, None]), rng.choice([None, 0, 2, 5])) for k in range(200)]
    asked += [(900, 100, 100, None), (901, 100, 100, 29), (902, 200, 200, 1)]
    reach = bfs_distances(graph)
    requests = spark.createDataFrame(asked, "request_id long, src long, dst long, max_hops int")
    found = {r.request_id: r for r in answer_requests(edges, requests, with_path=True).collect()}
    assert len(found) == len(asked)
    for k, s, t, limit in asked:
        hops = reach.get((s, t))
        hops = None if hops is None or (limit is not None and hops > limit) else hops
        assert (found[k].hops, found[k].reachable) == (hops, hops is not None)
        if hops is None:
            assert found[k].path is None
        else:
            path = found[k].path
            assert (path[0], path[-1], len(path)) == (s, t, hops + 1)
            assert set(zip(path, path[1:])) <= set(graph)


def test_links_without_detour(edges, graph):
    want = {e for e in graph if e not in bfs_distances([x for x in graph if x != e])}
    assert {tuple(r) for r in links_without_detour(edges).collect()} == want


def test_islands(spark):
    rows = [(1, 1, 2), (1, 3, 2), (1, 9, 9), (2, 2, 8), (2, 2, 8), (2, None, 1)]
    found = islands(spark.createDataFrame(rows, "graph_id long, src long, dst long"), "graph_id")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, 3), (1, 2, 1, 3), (1, 3, 1, 3), (1, 9, 9, 1), (2, 2, 2, 2), (2, 8, 2, 2)]


def test_rounds_are_reported(spark):
    chain = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src long, dst long")
    seen = []
    closure = transitive_closure(chain, on_round=lambda r, new, n, total, seconds: seen.append((r, new.count(), n, total)))
    assert seen == [(1, 2, 2, 5), (2, 1, 1, 6), (3, 0, 0, 6)]
    assert len(closure.seconds_per_round) == 3
