"""Edge lists read from text files: strict and lenient parsing, and the export round trip."""

import os

import pytest

from hopscotch import InvalidEdgeList, as_edges, read_edges, transitive_closure
from hopscotch.plans.export import pairs_as_lines


def _write(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_strict_and_lenient(spark, scratch):
    # Made-up edge list with one malformed line.
    _write(f"{scratch}/g", ["# header", "1\t2", "", "2\t3\textra", "x\t4"])
    with pytest.raises(InvalidEdgeList):
        read_edges(spark, f"{scratch}/g")
    edges = read_edges(spark, f"{scratch}/g", strict=False)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (2, 3)]


def test_export_reads_back(spark, scratch):
    rows = [(1, 2), (2, 3), (3, 1), (-5, 0)]
    edges = as_edges(spark.createDataFrame(rows, "a int, b int"), "a", "b")
    pairs = transitive_closure(edges).pairs.select("src", "dst")
    pairs_as_lines(pairs).write.text(f"{scratch}/out")
    back = read_edges(spark, f"{scratch}/out")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in pairs.collect())
