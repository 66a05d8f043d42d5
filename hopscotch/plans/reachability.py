"""Reachability jobs over the ``links`` table.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. The edge set ``E`` is the distinct ``(src, dst)`` of all link
rows with both ends set, across all graphs; repeated observations count once
and self-links stay.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscotch.operators import components, distance, relations
from hopscotch.operators.closure import Closure, distinct_edges, transitive_closure
from hopscotch.operators.sizing import fits_broadcast
from hopscotch.operators.sketches import neighbourhood_function
from hopscotch.session import scratch_path
from hopscotch.sources.links import link_bag, links_as_of, read_table
from hopscotch.sources.links import dedup_links as _dedup_links

# Strategy used where only the pair set or the hop counts matter: doubling
# needs ceil(log2 D) + 1 rounds instead of D, which suits the deep, sparse
# peer graphs, and still yields exact shortest hop counts.
DERIVED_STRATEGY = "doubling"

ROUND_LOG = "round int, new_pairs long, total_pairs long, seconds double, new_paths array<struct<src: long, dst: long>>"


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links")


def _closure(spark: SparkSession, tables_dir: str, strategy: str, **kw) -> Closure:
    return transitive_closure(_links(spark, tables_dir).select("src", "dst"), strategy=strategy, **kw)


def _pairs(c: Closure) -> DataFrame:
    return c.pairs.select("src", "dst")


# -- relations -------------------------------------------------------------


def edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links as a plain typed ``(src, dst)`` bag; rows with a null end are dropped."""
    return link_bag(_links(spark, tables_dir))


def edges_reverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link reversed; reversing twice gives the edge table back."""
    return relations.reverse(link_bag(_links(spark, tables_dir)))


def dedup_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per graph and distinct link, with its observation count and sightings."""
    return _dedup_links(_links(spark, tables_dir))


def compose_self(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-step pair of the link bag, one row per pair of matching rows."""
    bag = link_bag(_links(spark, tables_dir))
    return relations.compose_bag(bag, bag)


def compose_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All links composed with the links of the latest load batch, that batch broadcast.

    The latest batch is one day of links; its size is checked before it is
    sent to every executor, and a shuffle join is used beyond the bound.
    """
    links = _links(spark, tables_dir)
    latest = links.agg(F.max("batch_id").alias("batch_id"))
    small = link_bag(links.join(F.broadcast(latest), "batch_id", "left_semi"))
    return relations.compose_bag(link_bag(links), small, broadcast_right=fits_broadcast(small))


def walks(spark: SparkSession, tables_dir: str, length: int = 3) -> DataFrame:
    """Walks of exactly ``length`` links between each pair, with multiplicity."""
    return relations.walks(link_bag(_links(spark, tables_dir)), length)


# -- closures --------------------------------------------------------------


def closure_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closure of the links graph, every round extending every known pair by one edge."""
    return _pairs(_closure(spark, tables_dir, "naive"))


def closure_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closure of the links graph, every round extending only the last round's new pairs."""
    return _pairs(_closure(spark, tables_dir, "frontier"))


def closure_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontier closure with the (size-checked) edge set broadcast to every executor."""
    return _pairs(_closure(spark, tables_dir, "broadcast"))


def closure_doubling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closure by path doubling: known pairs joined with known pairs each round."""
    return _pairs(_closure(spark, tables_dir, "doubling"))


def closure_bounded(spark: SparkSession, tables_dir: str, max_rounds: int = 2) -> DataFrame:
    """Pairs after ``max_rounds`` frontier rounds (within ``max_rounds + 1`` hops), converged or not."""
    return _pairs(_closure(spark, tables_dir, "frontier", max_rounds=max_rounds, allow_partial=True))


def closure_bounded_doubling(spark: SparkSession, tables_dir: str, max_rounds: int = 2) -> DataFrame:
    """Pairs after ``max_rounds`` doubling rounds (within ``2 ** max_rounds`` hops)."""
    return _pairs(_closure(spark, tables_dir, "doubling", max_rounds=max_rounds, allow_partial=True))


def closure_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and total pairs after each frontier round, ending with the round that adds nothing."""
    return _closure(spark, tables_dir, "frontier").per_round()


def closure_trace_doubling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and total pairs after each doubling round, ending with the round that adds nothing."""
    return _closure(spark, tables_dir, "doubling").per_round()


def closure_round_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_paths: int = 1000) -> DataFrame:
    """Per frontier round: new and total pairs, wall time, and the ``n_paths`` least new pairs.

    Each round's row is written under ``out_dir`` as soon as the round ends, so
    a long run can be followed from another session.
    """
    out = out_dir or scratch_path(spark, "round-log")

    def report(r: int, new: DataFrame, n: int, total: int, seconds: float) -> None:
        paths = relations.preview(new, n_paths).agg(F.sort_array(F.collect_list(F.struct("src", "dst"))).alias("new_paths"))
        numbers = [F.lit(r).alias("round"), F.lit(n).cast("long").alias("new_pairs"), F.lit(total).cast("long").alias("total_pairs")]
        paths.select(*numbers, F.lit(seconds).alias("seconds"), "new_paths").write.parquet(f"{out}/round-{r}")

    _closure(spark, tables_dir, "frontier", on_round=report)
    return spark.read.schema(ROUND_LOG).parquet(f"{out}/round-*")


def closure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total reachable pairs, frontier rounds used, and whether the loop converged.

    The loop may stop at the round limit; the row then reports the pairs
    within 100 hops and ``converged`` false instead of failing.
    """
    c = _closure(spark, tables_dir, "frontier", allow_partial=True)
    row = (sum(c.new_per_round), c.rounds, c.converged)
    return spark.createDataFrame([row], "total_pairs long, rounds int, converged boolean")


def closure_preview(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` least reachable pairs in ``(src, dst)`` order."""
    return relations.preview(_pairs(_closure(spark, tables_dir, DERIVED_STRATEGY)), n)


def closure_reversed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closure of the reversed links: who can be reached from whom, seen from the target."""
    rev = relations.reverse(link_bag(_links(spark, tables_dir)))
    return _pairs(transitive_closure(rev, strategy=DERIVED_STRATEGY))


# The time of the as-of snapshot used when none is given.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, tzinfo=_dt.timezone.utc)


def closure_as_of(spark: SparkSession, tables_dir: str, t: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closure over the links seen at or before ``t`` (by ``seen_at``, not load time)."""
    links = links_as_of(_links(spark, tables_dir), t)
    return _pairs(transitive_closure(links.select("src", "dst"), strategy=DERIVED_STRATEGY))


def hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reachable pair with its shortest hop count."""
    return distance.hop_distance(_closure(spark, tables_dir, DERIVED_STRATEGY).pairs)


def descendants_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every peer, how many peers it reaches."""
    links = _links(spark, tables_dir)
    c = transitive_closure(links.select("src", "dst"), strategy=DERIVED_STRATEGY)
    return distance.descendants_count(c.pairs, c.pairs.where(F.col("round") == 0))


def ancestors_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every peer, how many peers reach it."""
    links = _links(spark, tables_dir)
    c = transitive_closure(links.select("src", "dst"), strategy=DERIVED_STRATEGY)
    return distance.ancestors_count(c.pairs, c.pairs.where(F.col("round") == 0))


def cyclic_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peers on a directed cycle or with a self-link, with the shortest cycle length.

    A cycle never leaves its strongly connected group, so only paths inside groups are followed.
    """
    edge_set = distinct_edges(_links(spark, tables_dir))
    on_cycles = components.edges_within_groups(components.mutual_reach_groups(edge_set), edge_set)
    return distance.cyclic_vertices(transitive_closure(on_cycles, strategy=DERIVED_STRATEGY, max_rounds=None).pairs)


def mutual_reach_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly connected groups: every peer with its group's least member and size."""
    return components.mutual_reach_groups(distinct_edges(_links(spark, tables_dir)))


def closure_scc_groups_without_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same groups for the mesh, whose reachable pairs are too many to list."""
    return components.mutual_reach_groups(distinct_edges(read_table(spark, tables_dir, "mesh_links")))


def condensed_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between different strongly connected groups (an acyclic graph)."""
    edge_set = distinct_edges(_links(spark, tables_dir))
    return components.condensed_graph(components.mutual_reach_groups(edge_set), edge_set)


# Peer asked about when none is given: the crawler's starting peer.
DEFAULT_START_PEER = 2


def reach_from_vertex(spark: SparkSession, tables_dir: str, peer: int = DEFAULT_START_PEER) -> DataFrame:
    """Every peer reachable from ``peer``, with its hop count."""
    return distance.reach_from(_links(spark, tables_dir).select("src", "dst"), peer)


def reach_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every reach request: reachable within its hop limit, and in how many hops."""
    requests = read_table(spark, tables_dir, "reach_requests")
    return distance.answer_requests(_links(spark, tables_dir).select("src", "dst"), requests)


def reach_answers_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer requests about the mesh, which all carry a hop limit."""
    requests = read_table(spark, tables_dir, "mesh_requests")
    return distance.answer_requests(read_table(spark, tables_dir, "mesh_links"), requests)


def reach_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reach request, the peers along a shortest path within its hop limit."""
    requests = read_table(spark, tables_dir, "reach_requests")
    return distance.answer_requests(_links(spark, tables_dir), requests, with_path=True).select("request_id", "hops", "path")


def critical_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links without a detour: losing one of them costs at least the pair of its own ends."""
    return distance.links_without_detour(distinct_edges(_links(spark, tables_dir)))


# -- estimates ---------------------------------------------------------------


def _neighbourhood(spark: SparkSession, tables_dir: str):
    return neighbourhood_function(distinct_edges(_links(spark, tables_dir)))


def closure_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of reachable pairs, from per-peer reach sketches."""
    return _neighbourhood(spark, tables_dir).closure_size()


def reach_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of peers each peer reaches, without listing pairs."""
    return _neighbourhood(spark, tables_dir).reach_counts()


def hop_histogram_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated pairs within ``h`` hops for every ``h`` up to the longest shortest path."""
    return _neighbourhood(spark, tables_dir).hop_histogram()

