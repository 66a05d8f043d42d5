"""Composition, walks, unions and previews of small relations."""

import pytest
from pyspark.errors import ArithmeticException

from hopscotch.operators import relations


def test_compose_bag_multiplies(spark):
    # (1,2) twice then (2,3) three times gives six rows; the self-loop joins itself.
    left = spark.createDataFrame([(1, 2), (1, 2), (5, 5)], "src long, dst long")
    right = spark.createDataFrame([(2, 3), (2, 3), (2, 3), (5, 5), (None, 1)], "src long, dst long")
    got = sorted(tuple(r) for r in relations.compose_bag(left, right).collect())
    assert got == [(1, 3)] * 6 + [(5, 5)]
    plain = sorted(tuple(r) for r in relations.compose(left, right).collect())
    assert plain == got


def test_walks_count_and_overflow(spark):
    edges = spark.createDataFrame([(1, 1), (1, 1)], "src long, dst long")
    assert [tuple(r) for r in relations.walks(edges, 3).collect()] == [(1, 1, 8)]
    big = spark.createDataFrame([(1, 1)] * 3, "src long, dst long")
    with pytest.raises(ArithmeticException):
        relations.walks(big, 45).collect()


def test_union_distinct_and_preview(spark):
    a = spark.createDataFrame([(2, 1), (1, 2), (1, 2)], "src long, dst long")
    b = spark.createDataFrame([(1, 2), (3, 4)], "src long, dst long")
    u = relations.union_distinct(a, b)
    assert sorted(tuple(r) for r in u.collect()) == [(1, 2), (2, 1), (3, 4)]
    assert [tuple(r) for r in relations.preview(u, 2).collect()] == [(1, 2), (2, 1)]


def test_reverse_twice(spark):
    a = spark.createDataFrame([(2, 1), (1, 2), (1, 2), (4, 4)], "src long, dst long")
    back = relations.reverse(relations.reverse(a))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in a.collect())
