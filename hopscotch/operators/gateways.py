"""Gates: the peers that every path from a start to some other peer must pass (its dominators).

Any one path to a peer holds all its gates, so the peers along one shortest path are the candidates. A
candidate fails if a link leads to the peer from one that can be reached without it. Failures
spread along the links until none is new; what is left are the gates. The work is in
proportion to the candidates, which are as many as all shortest paths have hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.operators.closure import DEFAULT_SMALL_ROUND_ROWS as SMALL
from hopscotch.operators.sizing import join_counted, skew_safe_join
from hopscotch.operators.stored import StoredTables


def _shortest_paths_from(links: DataFrame, start: int, tables: StoredTables) -> DataFrame:
    """``(peer, path)`` for ``start`` and every peer it reaches: the peers before it on one shortest path."""
    first = links.sparkSession.range(1).select(F.lit(start).cast("long").alias("peer"), F.array().cast("array<long>").alias("path"))
    level, n = tables.put(first, group="levels")
    onward = links.withColumnRenamed("src", "peer")
    while n:
        known = tables.together("levels", level.schema).select(F.col("peer").alias("dst"))
        steps = join_counted(onward, level, n, ["peer"]).groupBy("dst").agg(F.min_by(F.concat("path", F.array("peer")), "peer").alias("path"))
        level, n = tables.put(steps.join(known, "dst", "left_anti").select(F.col("dst").alias("peer"), "path"), group="levels")
    return tables.put(tables.together("levels", level.schema))[0]


def gateways(edge_set: DataFrame, start: int) -> DataFrame:
    """``(peer, gateway, n_behind)`` for every peer other than ``start`` that it reaches.

    ``gateway`` is the last gate before the peer. ``n_behind`` counts the peers of which it is
    a gate itself: those that ``start`` would no longer reach without it.
    """
    tables = StoredTables(edge_set.sparkSession, "gateways")
    links, _ = tables.put(edge_set.where((F.col("src") != F.col("dst")) & (F.col("dst") != start)).select("src", "dst"))
    paths = _shortest_paths_from(links, start, tables)
    candidates, _ = tables.put(paths.select("peer", F.posexplode("path").alias("place", "gate")))

    # A candidate fails where a link comes from a peer whose own path avoids it.
    from_reached = skew_safe_join(links.withColumnRenamed("src", "peer"), paths, ["peer"])
    around = from_reached.select(F.col("dst").alias("peer"), F.concat("path", F.array("peer")).alias("other"))
    failing = skew_safe_join(around, paths, ["peer"]).select("peer", F.explode(F.array_except("path", "other")).alias("gate"))
    failed, n = tables.put(failing.distinct(), group="failed")
    onward = links.withColumnRenamed("src", "peer")
    while n:
        known = tables.together("failed", failed.schema)
        passed_on = onward.join(F.broadcast(failed) if n <= SMALL else failed, "peer").select(F.col("dst").alias("peer"), "gate").distinct()
        new = passed_on.join(candidates.select("peer", "gate"), ["peer", "gate"], "left_semi").join(known, ["peer", "gate"], "left_anti")
        failed, n = tables.put(new, group="failed")
    gates, _ = tables.put(candidates.join(tables.together("failed", failed.schema), ["peer", "gate"], "left_anti"))

    behind = gates.groupBy(F.col("gate").alias("peer")).agg(F.count(F.lit(1)).alias("n_behind"))
    last = gates.groupBy("peer").agg(F.max_by("gate", "place").alias("gateway"))
    return last.join(behind, "peer", "left").select("peer", "gateway", F.coalesce("n_behind", F.lit(0)).cast("long").alias("n_behind"))
