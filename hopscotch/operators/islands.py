"""Connected components of undirected links, by randomised contraction.

In every round each node joins the neighbour that comes first in a fresh random
order (itself included), and the links are redrawn between the nodes that
remain. On average a fixed share of the nodes disappears in each round,
whatever the shape of the graph, so long chains need few rounds too. Each
round is a handful of joins and groupings on the links that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.operators.distance import vertices
from hopscotch.operators.sizing import skew_safe_join
from hopscotch.session import scratch_path


def islands(edges: DataFrame, key: str) -> DataFrame:
    """``(key, peer, island_id, island_size)``: each graph's sets of peers that links join in either direction.

    ``edges`` has ``key``, ``src`` and ``dst``; graphs are separate even where they share peers.
    """
    edges = edges.where("src is not null and dst is not null")
    node = lambda end: F.struct(F.col(key).alias("graph"), F.col(end).alias("peer"))
    placed = connected_components(edges.select(node("src").alias("a"), node("dst").alias("b")))
    peers = vertices(edges, [key]).select(F.struct(F.col(key).alias("graph"), "peer").alias("node"))
    found = peers.join(placed, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("island_size"))
    return skew_safe_join(found, sizes, ["component"]).select(
        F.col("node.graph").alias(key), "node.peer", F.col("component.peer").alias("island_id"), "island_size"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: ids of one type that has an order).

    Direction, repeats and links of a node with itself don't matter; links with a
    null end are left out.
    """
    spark = links.sparkSession
    root = scratch_path(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    links = links.select("a", "b").where("a is not null and b is not null")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "links-0")
    moves: list[DataFrame] = []
    while edges.count():
        turn = len(moves)
        order = lambda node: F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("to"))
        nearest = edges.groupBy("a").agg(F.min(order("b")).alias("there"), F.first(order("a")).alias("here"))
        moves.append(stored(nearest.select(F.col("a").alias("node"), F.least("there", "here")["to"].alias("to")), f"moves-{turn}"))
        half = edges.join(moves[-1], edges.a == moves[-1].node).select(F.col("to").alias("a"), "b").distinct()
        whole = half.join(moves[-1], half.b == moves[-1].node).select("a", F.col("to").alias("b"))
        edges = stored(whole.where("a != b").distinct(), f"links-{turn + 1}")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = moves[-1]
    for earlier in reversed(moves[:-1]):
        onward = reached.select(F.col("node").alias("to"), F.col("to").alias("end"))
        reached = earlier.join(onward, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    reached = stored(reached, "reached")
    smallest = reached.groupBy("to").agg(F.min("node").alias("component"))
    return reached.join(smallest, "to").select("node", "component")
