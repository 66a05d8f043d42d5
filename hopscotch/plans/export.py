"""Saving a closure as edge-list text that the loader reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscotch.operators.closure import transitive_closure
from hopscotch.session import scratch_path
from hopscotch.sources.links import read_table


def pairs_as_lines(pairs: DataFrame) -> DataFrame:
    """One ``value`` per pair: decimal src, a tab, decimal dst."""
    return pairs.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))


def closure_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the links graph's reachable pairs as tab-separated text files.

    No header, comment or empty line is written, so parsing the files with a
    tab gives the closure back. Returns the lines as read back from the files.
    """
    out = out_dir or scratch_path(spark, "closure-text")
    links = read_table(spark, tables_dir, "links")
    closure = transitive_closure(links.select("src", "dst"), strategy="doubling")
    pairs_as_lines(closure.pairs).write.text(out)
    return spark.read.text(out)
