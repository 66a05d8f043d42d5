"""Jobs about the overlay's shape and history: against their SQL, and against plain searches on small random graphs."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from hopscotch.operators.arrivals import earliest_arrivals
from hopscotch.operators.gateways import gateways
from hopscotch.operators.patterns import either, label, matching_pairs, repeat, then
from tests.helpers import bfs_distances


def random_edges(seed, n_vertices, n_edges):
    rng = random.Random(seed)
    return sorted({(rng.randrange(n_vertices), rng.randrange(n_vertices)) for _ in range(n_edges)})


def reached(edges, start, without=None):
    return {d for (s, d) in bfs_distances([e for e in edges if without not in e]) if s == start} - {start}


@pytest.mark.parametrize("seed", [1, 2])
def test_gateways_hide_what_is_behind_them(spark, seed):
    edges = random_edges(seed, 24, 34) + [(0, 1), (0, 2)]
    found = {r.peer: r for r in gateways(spark.createDataFrame(sorted(set(edges)), "src long, dst long"), 0).collect()}
    everyone = reached(edges, 0)
    hidden = {g: everyone - reached(edges, 0, without=g) - {g} for g in everyone}
    assert set(found) == everyone
    for peer, row in found.items():
        assert row.n_behind == len(hidden[peer])
        gates = {g for g in everyone if peer in hidden[g]}
        others = gates - {row.gateway}
        assert row.gateway in gates | {0} and all(row.gateway in hidden[g] for g in others)


def test_no_start(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    assert gateways(edges, 7).count() == 0
    assert earliest_arrivals(edges.withColumn("seen_at", F.current_timestamp()), 7).count() == 0


def test_news_may_arrive_earlier_by_a_longer_way(spark):
    times = [(1, 2, 9), (1, 3, 1), (3, 4, 2), (4, 2, 2), (2, 5, 5), (2, 6, 1), (5, 1, 6), (4, None, 3), (None, 6, 3), (3, 6, None)]
    contacts = spark.createDataFrame(times, "src long, dst long, seen int").select("src", "dst", F.timestamp_seconds("seen").alias("seen_at"))
    found = {r[0]: r[1] for r in earliest_arrivals(contacts, 1).select("peer", F.unix_timestamp("arrived_at")).collect()}
    assert found == {3: 1, 4: 2, 2: 2, 5: 5}


PATTERNS = {
    "ab*": then(label("a"), repeat(label("b"))),
    "(ab|c)*": repeat(either(then(label("a"), label("b")), label("c"))),
    "a*(b|c)a*": then(repeat(label("a")), either(label("b"), label("c")), repeat(label("a"))),
}


@pytest.mark.parametrize("pattern", PATTERNS)
def test_paths_match_patterns(spark, pattern):
    rng = random.Random(pattern)
    steps = [(rng.randrange(5), rng.randrange(5), rng.choice("abc")) for _ in range(9)]
    want, paths = set(), [(s, d, text) for s, d, text in steps]
    for _ in range(7):  # longer paths add no pair in graphs this small
        want |= {(s, d) for s, d, text in paths if re.fullmatch(pattern, text)}
        paths = list({(s, e, text + more) for s, d, text in paths for b, e, more in steps if b == d})
    table = spark.createDataFrame([*steps, steps[0], (1, None, "a"), (1, 2, None)], "src long, dst long, label string")
    assert {tuple(r) for r in matching_pairs(table, PATTERNS[pattern]).collect()} == want
