"""The typed ``links`` table: link observations of crawled peer graphs.

``links`` is a bag: a link is observed many times and some rows are exact
re-deliveries. Most graph jobs want the edge set instead, so these helpers
reduce it, dropping rows with a null end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscotch.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(tables_dir, name))


def link_bag(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, src, dst)`` for every row with both ends set; repeats stay."""
    return links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(*keys, "src", "dst")


def link_set(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(keys, src, dst)`` with both ends set; self-links stay."""
    return link_bag(links, keys).distinct()


def dedup_links(links: DataFrame) -> DataFrame:
    """One row per ``(graph_id, src, dst)`` with its observation count and sightings.

    ``n_rows`` counts every row, re-deliveries included; ``first_seen`` and
    ``last_seen`` are the least and greatest non-null ``seen_at``.
    """
    return (
        links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("graph_id", "src", "dst")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def links_as_of(links: DataFrame, t) -> DataFrame:
    """Rows seen at or before ``t``; rows without ``seen_at`` are left out."""
    return links.where(F.col("seen_at").isNotNull() & (F.col("seen_at") <= F.lit(t)))


def as_edges(df: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = ()) -> DataFrame:
    """Any two id columns as a typed ``(src, dst)`` edge bag; rows with a null end are dropped."""
    return df.select(
        *keys, F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
