"""How tightly the surroundings of each vertex are knit: neighbours and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.operators.distance import vertices
from hopscotch.operators.sizing import skew_safe_join
from hopscotch.operators.stored import StoredTables


def neighbour_triangles(edge_set: DataFrame) -> DataFrame:
    """``(peer, n_neighbours, n_triangles)`` for every vertex, direction ignored.

    Each connection is kept at its end with fewer neighbours only. Then no vertex keeps more than the
    square root of twice the number of connections, however many neighbours it has, which
    bounds the pairs of neighbours to compare. Each triangle is found once, at its least connected vertex.
    """
    tables = StoredTables(edge_set.sparkSession, "triangles")
    ends = edge_set.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    joined, _ = tables.put(ends.distinct())
    degrees = joined.select(F.explode(F.array("a", "b")).alias("peer")).groupBy("peer").agg(F.count(F.lit(1)).alias("n_neighbours"))
    degrees, _ = tables.put(degrees)
    for end in ("a", "b"):
        joined = skew_safe_join(joined, degrees.select(F.col("peer").alias(end), F.struct("n_neighbours", "peer").alias(f"rank_{end}")), [end])
    low = F.col("rank_a") < F.col("rank_b")
    kept, _ = tables.put(joined.select(F.when(low, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(low, F.col("b")).otherwise(F.col("a")).alias("high"), "a", "b"))
    pairs = kept.select("low", F.col("high").alias("a")).join(kept.select("low", F.col("high").alias("b")), "low").where("a < b")
    triangles = pairs.join(kept.select("a", "b"), ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("peer"))
    counted = triangles.groupBy("peer").agg(F.count(F.lit(1)).alias("n_triangles"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return vertices(edge_set).join(degrees, "peer", "left").join(counted, "peer", "left").select("peer", number("n_neighbours"), number("n_triangles"))
