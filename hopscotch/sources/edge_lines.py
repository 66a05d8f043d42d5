"""Edge-list text: reading, filtering, parsing, validating and auditing lines.

Lines come either from text files (:func:`read_lines`) or from a table of
``(file_id, line_no, value)`` rows (the ``edge_lines`` table). A line's
delimiter comes from its file's catalog row (``crawl_files.delimiter``); a
missing file or a null delimiter means a tab.

All steps are column expressions or map-side combined aggregates, so a file
that holds a third of all lines never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscotch.functions.parse import (
    NOT_AN_INTEGER,
    TAB,
    TOO_FEW_FIELDS,
    invalid_reason,
    is_data_line,
    parsed_dst,
    parsed_src,
)
from hopscotch.operators.sizing import join_small

# The UTF-8 byte-order mark, as a character.
_BOM = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text files as one row per line, byte for byte.

    Columns: ``value`` and ``path`` (the file a line came from), plus any
    partition columns found in the folder names (``file_id=...``). Empty
    lines stay as empty strings; nothing is trimmed or skipped.

    Hadoop's line reader drops a UTF-8 byte-order mark at the start of a
    file. It is put back: a file whose size exceeds the bytes of its lines
    (plus one newline each) by exactly the mark's three bytes had one, and the
    first line of that file gets it again. Only ``\\n`` ends
    a line; a ``\\r`` before it stays part of the value.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        "*",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
    ).withColumn("_pos", F.monotonically_increasing_id())
    per_file = raw.groupBy("path").agg(
        F.first("_size").alias("_size"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.min(F.when(F.col("_block") == 0, F.col("_pos"))).alias("_first"),
    )
    # Files missing a terminal newline count one byte less than their lines.
    marked = per_file.where((F.col("_size") - F.col("_bytes")).isin(3, 2)).select(
        F.col("_first").alias("_pos"), F.lit(True).alias("_bom")
    )
    out = raw.join(marked, "_pos", "left").select(
        *[c for c in raw.columns if c not in ("value", "_size", "_block", "_pos", "path")],
        F.when(F.col("_bom"), F.concat(F.lit(_BOM), F.col("value"))).otherwise(F.col("value")).alias("value"),
        "path",
    )
    return out


def distinct_lines(edge_lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``: repeated deliveries of a line collapse.

    Copies of a line always carry the same value, so any copy will do.
    """
    return edge_lines.distinct()


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor start with ``#``."""
    return lines.where(is_data_line("value"))


def with_delimiter(lines: DataFrame, crawl_files: DataFrame | None) -> DataFrame:
    """Add each line's ``delimiter``: its file's, or a tab when unknown."""
    if crawl_files is None:
        return lines.withColumn("delimiter", F.lit(TAB))
    files = crawl_files.select("file_id", F.col("delimiter").alias("_delim"))
    joined = join_small(lines, files, ["file_id"], "left")
    return joined.withColumn("delimiter", F.coalesce(F.col("_delim"), F.lit(TAB))).drop("_delim")


def classify(lines: DataFrame, delimiter: Column | str = TAB) -> DataFrame:
    """Add ``is_data``, ``src``, ``dst`` and ``reason`` to a table of lines.

    ``reason`` is null for a valid data line (and for non-data lines); ``src``
    and ``dst`` are set only for valid data lines.
    """
    data = is_data_line("value")
    reason = invalid_reason("value", delimiter)
    return lines.select(
        "*",
        data.alias("is_data"),
        F.when(data, reason).alias("reason"),
    ).select(
        "*",
        F.when(F.col("is_data") & F.col("reason").isNull(), parsed_src("value", delimiter)).alias("src"),
        F.when(F.col("is_data") & F.col("reason").isNull(), parsed_dst("value", delimiter)).alias("dst"),
    )


def parsed_edges(classified: DataFrame) -> DataFrame:
    """``(file_id, line_no, src, dst)`` for every valid data line; duplicates stay."""
    return classified.where(F.col("is_data") & F.col("reason").isNull()).select(
        "file_id", "line_no", "src", "dst"
    )


def invalid_lines(classified: DataFrame) -> DataFrame:
    """``(file_id, line_no, value, reason)`` for every data line that yields no edge."""
    return classified.where(F.col("reason").isNotNull()).select("file_id", "line_no", "value", "reason")


def audit_lines(lines: DataFrame) -> DataFrame:
    """Per file: all its lines and those passing the comment and blank filter."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(is_data_line("value")).alias("data_lines"),
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Per file: all lines, data lines, and data lines by outcome."""
    return classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason") == TOO_FEW_FIELDS).alias("too_few_fields"),
        F.count_if(F.col("reason") == NOT_AN_INTEGER).alias("not_an_integer"),
    )


def validation_report(classified: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Per catalogued file: line counts by outcome and whether it passes strict validation.

    A file without lines has zeros and is accepted.
    """
    counts = outcome_counts(classified)
    out = crawl_files.select("file_id").join(counts, "file_id", "left")
    out = out.fillna(0, ["all_lines", "data_lines", "valid_lines", "too_few_fields", "not_an_integer"])
    return out.select(
        "file_id",
        *[F.col(c).cast("long").alias(c) for c in ("all_lines", "data_lines", "valid_lines", "too_few_fields", "not_an_integer")],
        ((F.col("too_few_fields") + F.col("not_an_integer")) == 0).alias("accepted"),
    )


def load_classified(edge_lines: DataFrame, crawl_files: DataFrame | None) -> DataFrame:
    """Distinct lines with their file's delimiter, classified."""
    lines = with_delimiter(distinct_lines(edge_lines), crawl_files)
    return classify(lines, F.col("delimiter"))


def accepted_edges(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges of the files with no invalid line, and the rejected files.

    Returns ``(edges, rejected)`` where ``edges`` is ``(file_id, src, dst)``
    (a bag) and ``rejected`` is ``(file_id, invalid_lines)``.
    """
    rejected = (
        classified.where(F.col("reason").isNotNull())
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("invalid_lines"))
    )
    edges = join_small(parsed_edges(classified), rejected.select("file_id"), ["file_id"], "left_anti")
    return edges.select("file_id", "src", "dst"), rejected


class InvalidEdgeList(ValueError):
    """An edge list holds data lines that yield no edge."""


def read_edges(spark: SparkSession, path: str, delimiter: str = TAB, strict: bool = True) -> DataFrame:
    """Read edge-list text files straight into a ``(src, dst)`` bag.

    Lines may end in ``\\n`` or ``\\r\\n``. Comment and empty lines are skipped. With ``strict`` the job first checks,
    with an action, that every data line parses, and raises
    :class:`InvalidEdgeList` naming a few offending lines otherwise (a check
    inside a projection could be optimized away). Without ``strict`` invalid
    lines are skipped.
    """
    lines = read_lines(spark, path).withColumn("value", F.regexp_replace("value", r"\r$", ""))
    classified = classify(lines, delimiter)
    if strict:
        bad = classified.where(F.col("reason").isNotNull()).select("path", "value", "reason").limit(5).collect()
        if bad:
            shown = "; ".join(f"{r['path']}: {r['value']!r} ({r['reason']})" for r in bad)
            raise InvalidEdgeList(f"edge list has invalid lines, e.g. {shown}")
    return classified.where(F.col("is_data") & F.col("reason").isNull()).select("src", "dst")
