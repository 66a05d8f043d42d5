"""Joins against a side that is usually small, with its size checked first.

A side is sent whole to every executor only when its row count, taken by a
Spark action before the join, is below a bound. Beyond the bound the join is
a plain shuffle join, which adaptive execution can still split on skewed keys.
Broadcasting also protects against hot keys on the large side: a broadcast
hash join never brings one key's rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension-like side (a few narrow columns) that may be broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 5_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (runs a count)."""
    return df.count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it is proven small."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join type {how!r} cannot build on the right side")
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)


def hot_keys(df: DataFrame, on: Sequence[str], min_rows: int) -> DataFrame:
    """Keys of ``df`` holding more than ``min_rows`` rows, with their number ``_rows``.

    A map-side combined count, so a hot key costs one shuffled row per task.
    At most ``rows(df) / min_rows`` keys can qualify, which bounds the result.
    """
    return (
        df.groupBy(*on)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(min_rows))
    )


def find_hot_keys(
    big: DataFrame, on: Sequence[str], min_hot_rows: int = 1_000_000, max_hot_keys: int = 10_000
) -> DataFrame | None:
    """The keys of ``big`` holding more than ``min_hot_rows`` rows, as a small DataFrame.

    One map-side combined count. If more than ``max_hot_keys`` qualify, the
    heaviest are returned. None when there is no such key.
    """
    on = list(on)
    heaviest = hot_keys(big, on, min_hot_rows).orderBy(F.col("_rows").desc(), *on).limit(max_hot_keys)
    found = heaviest.select(*on).collect()
    if not found:
        return None
    return big.sparkSession.createDataFrame(found, big.select(*on).schema)


def join_hot_split(
    big: DataFrame, per_key: DataFrame, on: Sequence[str], hot: DataFrame | None, how: str = "inner"
) -> DataFrame:
    """Join ``big`` with a one-row-per-key table, hot keys (see :func:`find_hot_keys`) apart.

    Rows of ``big`` with a hot key are joined where they are, against the
    broadcast rows of ``per_key`` for those keys; the rest take a shuffle join.
    """
    on = list(on)
    if hot is None:
        return big.join(per_key, on, how)
    hot = F.broadcast(hot)
    big_hot = big.join(hot, on, "left_semi")
    big_cold = big.join(hot, on, "left_anti")
    per_key_hot = F.broadcast(per_key.join(hot, on, "left_semi"))
    return big_hot.join(per_key_hot, on, how).unionByName(big_cold.join(per_key, on, how))


def skew_safe_join(
    big: DataFrame,
    per_key: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = 1_000_000,
    max_hot_keys: int = 10_000,
) -> DataFrame:
    """Join a large table whose key may be hot with a table of one row per key.

    Keys holding more than ``min_hot_rows`` rows of ``big`` are found with one
    map-side combined count. Their rows of ``per_key`` (one per hot key) are
    broadcast and joined with the hot rows of ``big`` where those rows already
    are; the remaining keys take an ordinary shuffle join. A key with a third
    of all rows is thus never sent to one task.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join type {how!r} is not supported")
    return join_hot_split(big, per_key, on, find_hot_keys(big, on, min_hot_rows, max_hot_keys), how)


def join_counted(big: DataFrame, per_key: DataFrame, n: int, on: Sequence[str], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a one-row-per-key table whose ``n`` rows are known: broadcast if few, else skew-safe."""
    return big.join(F.broadcast(per_key), list(on)) if n <= max_rows else skew_safe_join(big, per_key, on)
