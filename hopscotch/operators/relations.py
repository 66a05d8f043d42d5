"""Operators on binary relations held as ``(src, dst)`` DataFrames.

A relation may carry extra key columns (for example ``graph_id``); every
operator then works within each key, so many graphs are handled by one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reverse(rel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map every ``(a, b)`` to ``(b, a)``; a bag stays a bag."""
    return rel.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))


def compose(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    broadcast_right: bool = False,
) -> DataFrame:
    """``(a, b)`` and ``(b, c)`` give ``(a, c)``: one row per matching pair of rows.

    The shared vertex is renamed ``via`` on both sides before the equi-join,
    so a relation composed with itself needs no aliases. Null ids never match.
    """
    lhs = left.select(*keys, "src", F.col("dst").alias("via"))
    rhs = right.select(*keys, F.col("src").alias("via"), "dst")
    if broadcast_right:
        rhs = F.broadcast(rhs)
    return lhs.join(rhs, [*keys, "via"]).select(*keys, "src", "dst")


def _counted(rel: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rel.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy(*keys, "src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def compose_bag(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    broadcast_right: bool = False,
) -> DataFrame:
    """Bag composition that shuffles distinct pairs only.

    Both sides are first collapsed to ``(src, dst, n)`` (a map-side combined
    aggregate, so a repeated link costs one shuffled row), joined on the shared
    vertex, and each joined row is expanded back to ``n * m`` output rows.
    The result equals :func:`compose` row for row.
    """
    lhs = _counted(left, keys).select(*keys, "src", F.col("dst").alias("via"), F.col("n").alias("ln"))
    rhs = _counted(right, keys).select(*keys, F.col("src").alias("via"), "dst", F.col("n").alias("rn"))
    if broadcast_right:
        rhs = F.broadcast(rhs)
    joined = lhs.join(rhs, [*keys, "via"])
    # One count after the other: an array of all copies of a pair could grow too large.
    half = joined.select(*keys, "src", "dst", "rn", F.explode(F.sequence(F.lit(1), F.col("ln"))).alias("_copy"))
    return half.select(*keys, "src", "dst", F.explode(F.sequence(F.lit(1), F.col("rn"))).alias("_copy")).drop("_copy")


def walks(edges: DataFrame, length: int, keys: Sequence[str] = ()) -> DataFrame:
    """Number of walks of exactly ``length`` edges between each pair.

    ``edges`` is a bag; a link observed k times counts k times. Counts are
    64-bit; with ANSI mode on (the Spark default) an overflow fails the job.
    Each step is a join followed by a grouped sum, so no intermediate grows
    beyond one row per reachable pair.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    base = _counted(edges, keys).withColumnRenamed("n", "n_walks")
    step = base.select(*keys, F.col("src").alias("via"), "dst", F.col("n_walks").alias("m"))
    acc = base
    for _ in range(length - 1):
        acc = (
            acc.select(*keys, "src", F.col("dst").alias("via"), "n_walks")
            .join(step, [*keys, "via"])
            .groupBy(*keys, "src", "dst")
            .agg(F.sum(F.col("n_walks") * F.col("m")).alias("n_walks"))
        )
    return acc.select(*keys, "src", "dst", F.col("n_walks").cast("long").alias("n_walks"))


def union_distinct(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Set union of two relations: bag union, then duplicate removal."""
    cols = [*keys, "src", "dst"]
    return a.select(*cols).unionByName(b.select(*cols)).distinct()


def preview(rel: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` least pairs in ``(src, dst)`` order (a distributed top-k)."""
    return rel.select("src", "dst").orderBy("src", "dst").limit(n)
