"""Jobs over crawl snapshots: the ``edge_lines`` text of each crawl file.

A file's lines are loaded once, classified under the file's own delimiter
(a tab when the catalog has none), and then either audited, parsed into
typed edges, or closed per file. Per-file closures run as one keyed closure,
so a thousand files cost the same number of rounds as one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopscotch.operators import relations
from hopscotch.operators.closure import STRATEGIES, Closure, transitive_closure
from hopscotch.operators.sizing import join_small
from hopscotch.session import scratch_path
from hopscotch.sources import edge_lines as lines_mod
from hopscotch.sources.links import link_bag, read_table


def _edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def _crawl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_files")


def _tab_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_mod.classify(lines_mod.distinct_lines(_edge_lines(spark, tables_dir)))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_mod.load_classified(_edge_lines(spark, tables_dir), _crawl_files(spark, tables_dir))


def _materialized_lines(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Classify every distinct line once and keep the result as a table."""
    path = f"{folder}/lines"
    cols = ["file_id", "line_no", "value", "is_data", "reason", "src", "dst"]
    _classified(spark, tables_dir).select(*cols).write.parquet(path)
    return spark.read.parquet(path)


# -- lines -------------------------------------------------------------------


def edge_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file line once: repeated deliveries of a ``(file_id, line_no)`` dropped."""
    return lines_mod.distinct_lines(_edge_lines(spark, tables_dir)).select("file_id", "line_no", "value")


def lines_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines: neither empty nor starting with ``#``."""
    lines = lines_mod.distinct_lines(_edge_lines(spark, tables_dir))
    return lines_mod.data_lines(lines).select("file_id", "line_no", "value")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: all its lines and the lines passing the comment and blank filter."""
    return lines_mod.audit_lines(lines_mod.distinct_lines(_edge_lines(spark, tables_dir)))


def edges_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the valid data lines under tab splitting; a link on two lines gives two rows."""
    return lines_mod.parsed_edges(_tab_classified(spark, tables_dir))


def edges_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line yielding no edge under tab splitting, with the reason."""
    return lines_mod.invalid_lines(_tab_classified(spark, tables_dir))


def file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued file: line counts by outcome under its delimiter, and acceptance."""
    return lines_mod.validation_report(_classified(spark, tables_dir), _crawl_files(spark, tables_dir))


def edge_list_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every crawl file's lines into a typed edge table.

    Writes three tables under ``out_dir``: ``edges`` (file_id, line_no, src,
    dst), ``quarantine`` (file_id, line_no, value, reason) and ``file_counts``
    (file_id, all_lines, data_lines, invalid_lines). Returns the edge table.
    """
    out = out_dir or scratch_path(spark, "edge-list-ingest")
    lines = _materialized_lines(spark, tables_dir, out)
    lines_mod.parsed_edges(lines).write.parquet(f"{out}/edges")
    lines_mod.invalid_lines(lines).write.parquet(f"{out}/quarantine")
    lines_mod.outcome_counts(lines).select(
        "file_id",
        "all_lines",
        "data_lines",
        (F.col("too_few_fields") + F.col("not_an_integer")).alias("invalid_lines"),
    ).write.parquet(f"{out}/file_counts")
    return spark.read.parquet(f"{out}/edges")


# -- per-file closures -------------------------------------------------------


def _file_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges, rejected = lines_mod.accepted_edges(lines)
    return edges, rejected


def _accepted_files(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    present = lines.select("file_id").distinct()
    return join_small(present, rejected.select("file_id"), ["file_id"], "left_anti")


def file_closures(
    spark: SparkSession,
    tables_dir: str,
    strategy: str = "frontier",
    out_dir: str | None = None,
) -> DataFrame:
    """Per crawl file: load, validate and parse its edge list, then close it.

    A file holding any invalid data line is rejected. Writes, under
    ``out_dir``: ``line_counts`` (all and data lines per file), ``rejected``
    (file_id, invalid_lines), ``file_stats`` (file_id, total_pairs, rounds)
    and ``closure`` (file_id, src, dst). Fails when a file needs more than
    99 rounds. Returns the closure table.
    """
    out = out_dir or scratch_path(spark, f"file-closure-{strategy}")
    lines = _materialized_lines(spark, tables_dir, out)
    lines_mod.audit_lines(lines).write.parquet(f"{out}/line_counts")
    edges, rejected = _file_edges(lines)
    rejected.write.parquet(f"{out}/rejected")
    closure = transitive_closure(edges, strategy=strategy, keys=["file_id"], work_dir=f"{out}/rounds")
    stats = _file_stats(closure, _accepted_files(lines, spark.read.parquet(f"{out}/rejected")))
    stats.write.parquet(f"{out}/file_stats")
    closure.pairs.select("file_id", "src", "dst").write.parquet(f"{out}/closure")
    return spark.read.parquet(f"{out}/closure")


def _file_stats(closure: Closure, files: DataFrame) -> DataFrame:
    """Per file: total pairs, rounds (1 without edges) and convergence."""
    stats = closure.group_stats().select("file_id", "total_pairs", "rounds", "converged")
    return files.join(stats, "file_id", "left").select(
        "file_id",
        F.coalesce("total_pairs", F.lit(0)).cast("long").alias("total_pairs"),
        F.coalesce("rounds", F.lit(1)).cast("int").alias("rounds"),
        F.coalesce("converged", F.lit(True)).alias("converged"),
    )


def file_closure_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file closures in naive rounds."""
    return file_closures(spark, tables_dir, "naive")


def file_closure_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file closures in frontier rounds."""
    return file_closures(spark, tables_dir, "frontier")


def file_closure_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file closures in frontier rounds with the edges broadcast."""
    return file_closures(spark, tables_dir, "broadcast")


def file_closure_doubling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file closures in doubling rounds."""
    return file_closures(spark, tables_dir, "doubling")


def file_closure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file: reachable pairs, frontier rounds used, and convergence.

    A file still growing after 99 rounds reports the pairs within 100 hops,
    99 rounds and ``converged`` false.
    """
    out = scratch_path(spark, "file-closure-report")
    lines = _materialized_lines(spark, tables_dir, out)
    edges, rejected = _file_edges(lines)
    closure = transitive_closure(
        edges, strategy="frontier", keys=["file_id"], allow_partial=True, work_dir=f"{out}/rounds"
    )
    return _file_stats(closure, _accepted_files(lines, rejected))


def strategy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four strategies on every accepted file and compare totals, rounds and times.

    Lines are loaded and validated once. ``agree`` is true when all four
    strategies gave the same pair set for the file; ``seconds`` is the wall
    time of that strategy's rounds, shared by all files closed together.
    """
    out = scratch_path(spark, "strategy-comparison")
    lines = _materialized_lines(spark, tables_dir, out)
    edges, rejected = _file_edges(lines)
    edges.write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    files = _accepted_files(lines, rejected)
    per_strategy, tagged = [], []
    for strategy in STRATEGIES:
        started = time.perf_counter()
        closure = transitive_closure(edges, strategy=strategy, keys=["file_id"], work_dir=f"{out}/{strategy}")
        seconds = time.perf_counter() - started
        stats = _file_stats(closure, files).select(
            "file_id", F.lit(strategy).alias("strategy"), "total_pairs", "rounds", F.lit(seconds).alias("seconds")
        )
        per_strategy.append(stats)
        tagged.append(closure.pairs.select("file_id", "src", "dst", F.lit(strategy).alias("strategy")))
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    coverage = union.groupBy("file_id", "src", "dst").agg(F.count_distinct("strategy").alias("_n"))
    disagree = coverage.where(F.col("_n") < len(STRATEGIES)).select("file_id").distinct()
    stats = per_strategy[0]
    for s in per_strategy[1:]:
        stats = stats.unionByName(s)
    return (
        stats.join(disagree.select("file_id", F.lit(True).alias("_bad")), "file_id", "left")
        .select(
            "file_id",
            "strategy",
            "total_pairs",
            "rounds",
            F.col("_bad").isNull().alias("agree"),
            F.col("seconds").cast("double").alias("seconds"),
        )
    )


# -- snapshots and graphs ----------------------------------------------------


def _valid_file_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, src, dst)`` of every valid data line; invalid lines are skipped."""
    return lines_mod.parsed_edges(_classified(spark, tables_dir)).select("file_id", "src", "dst")


def snapshot_reach_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs each crawl snapshot gained or lost against the graph's previous snapshot.

    Snapshots of a graph are ordered by ``crawled_at`` (nulls last), then
    ``file_id``. Both closures are tagged and grouped by pair, so a pair
    present in both costs one shuffled row per side and no join of closures.
    """
    files = _crawl_files(spark, tables_dir)
    order = Window.partitionBy("graph_id").orderBy(F.col("crawled_at").asc_nulls_last(), F.col("file_id"))
    chain = files.select("file_id", F.lag("file_id").over(order).alias("prev_file_id")).where(
        F.col("prev_file_id").isNotNull()
    )
    edges = join_small(_valid_file_edges(spark, tables_dir), files.select("file_id"), ["file_id"], "left_semi")
    closure = transitive_closure(edges, strategy="doubling", keys=["file_id"])
    pairs = closure.pairs.select("file_id", "src", "dst")
    as_current = join_small(pairs, chain, ["file_id"]).select(
        "file_id", "prev_file_id", "src", "dst", F.lit(1).alias("side")
    )
    as_previous = join_small(
        pairs.withColumnRenamed("file_id", "prev_file_id"), chain, ["prev_file_id"]
    ).select("file_id", "prev_file_id", "src", "dst", F.lit(2).alias("side"))
    sides = as_current.unionByName(as_previous).groupBy("file_id", "prev_file_id", "src", "dst").agg(
        F.sum("side").alias("sides")
    )
    return sides.where(F.col("sides") != 3).select(
        "file_id",
        "prev_file_id",
        "src",
        "dst",
        F.when(F.col("sides") == 1, F.lit("gained")).otherwise(F.lit("lost")).alias("change"),
    )


def graph_closure_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph, the closure of all links seen in any of its crawl snapshots.

    Bad lines are skipped; lines of files missing from the catalog are left out.
    """
    files = _crawl_files(spark, tables_dir).select("file_id", "graph_id")
    edges = join_small(_valid_file_edges(spark, tables_dir), files, ["file_id"]).select("graph_id", "src", "dst")
    closure = transitive_closure(edges, strategy="doubling", keys=["graph_id"])
    return closure.pairs.select("graph_id", "src", "dst")


def compose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl-file edges composed with the link bag, one row per matching pair of rows."""
    file_edges = _valid_file_edges(spark, tables_dir).select("src", "dst")
    links = link_bag(read_table(spark, tables_dir, "links"))
    return relations.compose_bag(file_edges, links)


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl-file edges and links merged into one duplicate-free edge set."""
    file_edges = _valid_file_edges(spark, tables_dir).select("src", "dst")
    links = link_bag(read_table(spark, tables_dir, "links"))
    return relations.union_distinct(file_edges, links)


def lines_scan(spark: SparkSession, text_dir: str) -> DataFrame:
    """Read edge-list text files written one folder per file (``file_id=<id>``).

    Returns ``(file_id, value)``, one row per line, byte for byte.
    """
    lines = lines_mod.read_lines(spark, text_dir)
    return lines.select(F.col("file_id").cast("long").alias("file_id"), "value")
