"""Hop distances and per-vertex reach, derived from a closure.

The closure's ``hops`` column is the shortest path length of every reachable
pair, so distance questions are projections and aggregates over it. Questions
about one start vertex use a seeded closure, which only follows paths from
there; questions about given pairs are searched from both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.operators.closure import transitive_closure
from hopscotch.operators.sizing import skew_safe_join
from hopscotch.operators.two_ended import shortest_paths


def vertices(edge_set: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every vertex appearing as ``src`` or ``dst``, as column ``peer``."""
    return (
        edge_set.select(*keys, F.col("src").alias("peer"))
        .unionByName(edge_set.select(*keys, F.col("dst").alias("peer")))
        .distinct()
    )


def hop_distance(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, src, dst, hops)`` for every reachable pair."""
    return pairs.select(*keys, "src", "dst", F.col("hops").cast("int").alias("hops"))


def descendants_count(pairs: DataFrame, edge_set: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per vertex, the number of vertices it reaches (itself only via a cycle)."""
    counts = pairs.groupBy(*keys, F.col("src").alias("peer")).agg(F.count(F.lit(1)).alias("n_reachable"))
    return (
        vertices(edge_set, keys)
        .join(counts, [*keys, "peer"], "left")
        .select(*keys, "peer", F.coalesce("n_reachable", F.lit(0)).cast("long").alias("n_reachable"))
    )


def ancestors_count(pairs: DataFrame, edge_set: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per vertex, the number of vertices that reach it (itself only via a cycle)."""
    counts = pairs.groupBy(*keys, F.col("dst").alias("peer")).agg(F.count(F.lit(1)).alias("n_reaching"))
    return (
        vertices(edge_set, keys)
        .join(counts, [*keys, "peer"], "left")
        .select(*keys, "peer", F.coalesce("n_reaching", F.lit(0)).cast("long").alias("n_reaching"))
    )


def cyclic_vertices(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Vertices on a directed cycle or with a self-loop, with the shortest cycle length."""
    return pairs.where(F.col("src") == F.col("dst")).select(
        *keys, F.col("src").alias("peer"), F.col("hops").cast("int").alias("cycle_hops")
    )


def reach_from(edges: DataFrame, start: int, strategy: str = "frontier") -> DataFrame:
    """Every vertex reachable from ``start``, with its hop count.

    A seeded closure: only paths leaving ``start`` are followed, so the work
    is proportional to what ``start`` reaches, not to the whole closure.
    """
    spark = edges.sparkSession
    seeds = spark.range(1).select(F.lit(start).cast("long").alias("src"))
    closure = transitive_closure(edges, strategy=strategy, seeds=seeds, max_rounds=None)
    return closure.pairs.select(F.col("dst").alias("peer"), F.col("hops").cast("int").alias("hops"))


def answer_requests(edges: DataFrame, requests: DataFrame, with_path: bool = False) -> DataFrame:
    """Answer ``(request_id, src, dst, max_hops)`` questions: can src reach dst, in how many hops.

    ``hops`` is the shortest distance when a path exists within ``max_hops``
    (null: no limit), else null; ``reachable`` is ``hops IS NOT NULL``.
    ``with_path`` adds the vertices along one such path. Distances are
    looked up once per distinct question and joined back with a skew-safe
    join, so a question asked a million times stays cheap.
    """
    found = shortest_paths(edges, requests, with_path=with_path)
    joined = skew_safe_join(requests.select("request_id", "src", "dst", "max_hops"), found, ["src", "dst"], "left")
    within = F.col("hops").isNotNull() & (F.col("max_hops").isNull() | (F.col("hops") <= F.col("max_hops")))
    hops = F.when(within, F.col("hops")).cast("int")
    path = [F.when(within, F.col("path")).alias("path")] if with_path else []
    return joined.select("request_id", hops.isNotNull().alias("reachable"), hops.alias("hops"), *path)


def links_without_detour(edge_set: DataFrame) -> DataFrame:
    """The edges ``(u, v)`` whose loss leaves no path from ``u`` to ``v``."""
    questions = edge_set.select("src", "dst", F.lit(None).cast("int").alias("max_hops"))
    return edge_set.select("src", "dst").join(shortest_paths(edge_set, questions, without_own_edge=True), ["src", "dst"], "left_anti")
