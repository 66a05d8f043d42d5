"""Pairs of vertices joined by a path whose labels match a pattern.

A pattern is put together from labels by :func:`then`, :func:`either` and :func:`repeat`. It
keeps every place where it names a label, and which places may come first, last and
next to each other. Paths are then followed step by step together with their place in the pattern.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.operators.closure import DEFAULT_SMALL_ROUND_ROWS
from hopscotch.operators.stored import StoredTables


@dataclass(frozen=True)
class Pattern:
    """``labels`` by place; places that may begin and end a match; pairs that may follow each other; whether no label at all matches."""

    labels: tuple[str, ...]
    first: frozenset[int]
    last: frozenset[int]
    pairs: frozenset[tuple[int, int]]
    empty: bool


def label(name: str) -> Pattern:
    return Pattern((name,), frozenset([0]), frozenset([0]), frozenset(), False)


def _beside(a: Pattern, b: Pattern) -> Pattern:
    """``b`` with its places numbered after those of ``a``."""
    n = len(a.labels)
    moved = lambda places: frozenset(p + n for p in places)
    return Pattern(a.labels + b.labels, moved(b.first), moved(b.last), frozenset((p + n, q + n) for p, q in b.pairs), b.empty)


def then(*parts: Pattern) -> Pattern:
    """One part after the other."""

    def join(a: Pattern, b: Pattern) -> Pattern:
        b = _beside(a, b)
        pairs = a.pairs | b.pairs | {(p, q) for p in a.last for q in b.first}
        return Pattern(b.labels, a.first | (b.first if a.empty else frozenset()), b.last | (a.last if b.empty else frozenset()), pairs, a.empty and b.empty)

    return reduce(join, parts)


def either(*parts: Pattern) -> Pattern:
    """Any one of the parts."""

    def join(a: Pattern, b: Pattern) -> Pattern:
        b = _beside(a, b)
        return Pattern(b.labels, a.first | b.first, a.last | b.last, a.pairs | b.pairs, a.empty or b.empty)

    return reduce(join, parts)


def repeat(part: Pattern) -> Pattern:
    """The part any number of times, or not at all."""
    return Pattern(part.labels, part.first, part.last, part.pairs | {(p, q) for p in part.last for q in part.first}, True)


def matching_pairs(steps: DataFrame, pattern: Pattern) -> DataFrame:
    """Distinct ``(src, dst)`` joined by a path of one or more ``steps`` (``src``, ``dst``, ``label``) that matches the whole pattern.

    Rows with a null are ignored. Steps may recur on a path, and paths may have any length: the search ends when no
    combination of start, end and place in the pattern is new.
    """
    spark = steps.sparkSession
    tables = StoredTables(spark, "patterns")
    named = steps.where("src is not null and dst is not null").where(F.col("label").isin(*set(pattern.labels)))
    named, _ = tables.put(named.select("src", "dst", "label").distinct())
    place = lambda places: spark.createDataFrame([(p, pattern.labels[p]) for p in sorted(places)], "place int, label string")
    moved, n = tables.put(named.join(F.broadcast(place(pattern.first)), "label").select("src", "dst", "place"), group="found")
    follows = spark.createDataFrame([(p, q, pattern.labels[q]) for p, q in sorted(pattern.pairs)], "place int, next int, label string")
    onward = named.select(F.col("src").alias("via"), F.col("dst").alias("end"), "label")
    while n:
        known = tables.together("found", moved.schema)
        ends = moved.join(F.broadcast(follows), "place").select("src", F.col("dst").alias("via"), "label", F.col("next").alias("place"))
        ends = F.broadcast(ends) if n * len(pattern.labels) <= DEFAULT_SMALL_ROUND_ROWS else ends
        reached = onward.join(ends, ["via", "label"]).select("src", F.col("end").alias("dst"), "place").distinct()
        moved, n = tables.put(reached.join(known, ["src", "dst", "place"], "left_anti"), group="found")
    found = tables.together("found", moved.schema)
    return found.where(F.col("place").isin(*pattern.last)).select("src", "dst").distinct()
