"""Small graphs under every strategy: pairs, growth per round, rounds and limits."""

import re

import pytest
from pyspark.sql import functions as F

from hopscotch.operators import closure as closure_mod
from hopscotch.operators.closure import DEFAULT_SMALL_ROUND_ROWS, STRATEGIES, RoundLimitExceeded, transitive_closure
from tests.helpers import bfs_distances

# name: (edges, pairs, growth of the linear strategies, growth of doubling)
GRAPHS = {
    "empty": ([], 0, [0], [0]),
    "self_loop": ([(7, 7)], 1, [0], [0]),
    "chain5": ([(1, 2), (2, 3), (3, 4), (4, 5)], 10, [3, 2, 1, 0], [3, 3, 0]),
    "chain9": ([(i, i + 1) for i in range(1, 9)], 36, [7, 6, 5, 4, 3, 2, 1, 0], [7, 11, 10, 0]),
    "cycle3": ([(1, 2), (2, 3), (3, 1)], 9, [3, 3, 0], [3, 3, 0]),
    "diamond": ([(1, 2), (1, 3), (2, 4), (3, 4)], 5, [1, 0], [1, 0]),
    "inner_cycle": ([(1, 2), (2, 3), (3, 2), (3, 4)], 9, [4, 1, 0], [4, 1, 0]),
    "two_parts": ([(1, 2), (2, 3), (10, 11)], 4, [1, 0], [1, 0]),
    "dup_edge": ([(1, 2), (1, 2)], 1, [0], [0]),
    "dup_trap": ([(1, 2), (1, 2), (1, 2), (2, 3), (3, 4)], 6, [2, 1, 0], [2, 1, 0]),
    "null_ends": ([(1, 2), (None, 2), (2, None), (2, 3)], 3, [1, 0], [1, 0]),
}


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_small_graphs(spark, name, strategy):
    rows, n_pairs, growth, doubling_growth = GRAPHS[name]
    c = transitive_closure(_edges(spark, rows), strategy=strategy)
    pairs = {(r["src"], r["dst"]): r["hops"] for r in c.pairs.collect()}
    clean = [(s, d) for s, d in rows if s is not None and d is not None]
    assert pairs == bfs_distances(clean)
    assert len(pairs) == n_pairs
    expected = doubling_growth if strategy == "doubling" else growth
    assert [r["new_pairs"] for r in c.per_round().orderBy("round").collect()] == expected
    assert c.rounds == len(expected)
    assert c.converged


def test_round_limit_raises(spark):
    chain9 = _edges(spark, GRAPHS["chain9"][0])
    with pytest.raises(RoundLimitExceeded):
        transitive_closure(chain9, strategy="frontier", max_rounds=3)


def test_partial_result_on_request(spark):
    chain9 = _edges(spark, GRAPHS["chain9"][0])
    c = transitive_closure(chain9, strategy="frontier", max_rounds=3, allow_partial=True)
    assert c.pairs.count() == 26
    assert not c.converged
    zero = transitive_closure(chain9, strategy="frontier", max_rounds=0, allow_partial=True)
    assert zero.pairs.count() == 8


def test_doubling_bound(spark):
    chain9 = _edges(spark, GRAPHS["chain9"][0])
    c = transitive_closure(chain9, strategy="doubling", max_rounds=2, allow_partial=True)
    assert {r["hops"] for r in c.pairs.collect()} == {1, 2, 3, 4}


def test_keys_close_graphs_separately(spark):
    rows = [(1, 1, 2), (1, 2, 3), (2, 2, 1), (2, 3, 4)]
    edges = spark.createDataFrame(rows, "graph_id long, src long, dst long")
    c = transitive_closure(edges, strategy="frontier", keys=["graph_id"])
    got = {(r["graph_id"], r["src"], r["dst"]) for r in c.pairs.collect()}
    assert got == {(1, 1, 2), (1, 2, 3), (1, 1, 3), (2, 2, 1), (2, 3, 4)}
    stats = {r["graph_id"]: (r["total_pairs"], r["rounds"]) for r in c.group_stats().collect()}
    assert stats == {1: (3, 2), 2: (2, 1)}


def test_seeded_closure(spark):
    edges = _edges(spark, GRAPHS["chain9"][0])
    seeds = spark.createDataFrame([(3,)], "src long")
    c = transitive_closure(edges, strategy="frontier", seeds=seeds)
    assert sorted((r["dst"], r["hops"]) for r in c.pairs.collect()) == [(d, d - 3) for d in range(4, 10)]


def test_broadcast_falls_back_beyond_bound(spark):
    edges = _edges(spark, GRAPHS["chain5"][0])
    c = transitive_closure(edges, strategy="broadcast", max_broadcast_rows=2)
    assert not c.broadcast_used
    assert c.pairs.count() == 10


def test_edges_too_many_for_the_driver_are_not_broadcast(spark):
    n = DEFAULT_SMALL_ROUND_ROWS + 1
    edges = spark.range(n).selectExpr("id as src", "-1 - id as dst")
    c = transitive_closure(edges, strategy="broadcast")
    assert not c.broadcast_used and c.notes
    assert (c.rounds, c.new_per_round) == (1, [n, 0])


def test_rounds_leave_known_pairs_where_they_are(spark):
    plans = []

    def note(r, new, n, total, seconds):
        plans.append(new.inputFiles())

    c = transitive_closure(_edges(spark, GRAPHS["chain5"][0]), on_round=note)
    # Files of buckets end in the number of their bucket.
    assert plans[0] and all(re.search(r"_\d{5}\.", name) for files in plans for name in files)
    assert c.pairs.count() == 10


def test_doubling_keeps_the_pairs_of_a_start_together(spark):
    c = transitive_closure(_edges(spark, GRAPHS["chain9"][0]), strategy="doubling")
    buckets = {}
    for row in c.pairs.select("src", F.input_file_name().alias("file")).collect():
        buckets.setdefault(row.src, set()).add(re.search(r"_(\d{5})\.", row.file)[1])
    # So known pairs are joined at their start where they lie.
    assert len(buckets) == 8 and all(len(found) == 1 for found in buckets.values())


def test_fewer_buckets_from_a_single_start(spark, monkeypatch):
    for name, value in {"MIN_BUCKETS": 1, "EDGES_PER_BUCKET": 1, "EDGES_PER_BUCKET_FROM_ONE": 8}.items():
        monkeypatch.setattr(closure_mod, name, value)
    edges = _edges(spark, GRAPHS["chain9"][0])
    for starts, one_bucket in (([(1,)], True), ([(1,), (2,)], False)):
        c = transitive_closure(edges, seeds=spark.createDataFrame(starts, "src long"))
        assert c.pairs.count() == (8 if one_bucket else 15)
        assert all("_00000." in name for name in c.pairs.inputFiles()) == one_bucket


def test_hubs(spark, monkeypatch):
    monkeypatch.setattr(closure_mod, "HUB_EDGES", 2)
    rows = [(k, 10) for k in range(5)] + [(10, k) for k in range(20, 24)]
    assert {(r["src"], r["dst"]): r["hops"] for r in transitive_closure(_edges(spark, rows)).pairs.collect()} == bfs_distances(rows)


def test_resume_gives_same_closure(spark, scratch):
    edges = _edges(spark, GRAPHS["chain9"][0] + [(9, 1)])
    work = f"{scratch}/work"
    first = transitive_closure(edges, strategy="frontier", work_dir=work, resumable=True,
                               max_rounds=3, allow_partial=True)
    assert not first.converged
    resumed = transitive_closure(edges, strategy="frontier", work_dir=work, resume=True)
    fresh = transitive_closure(edges, strategy="frontier")
    assert resumed.converged
    assert resumed.new_per_round == fresh.new_per_round
    assert sorted(map(tuple, resumed.pairs.collect())) == sorted(map(tuple, fresh.pairs.collect()))
