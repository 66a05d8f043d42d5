"""Exact top-k search against all inner products, with repeated ids, ties and clustered vectors."""

import numpy as np
from pyspark.sql import functions as F

from hopscotch.llm import top_k as search
from hopscotch.llm.top_k import distances, needed_cells, spread_pivots, top_k

ROWS = "vec_id long, vector array<long>, cell int, row string"


def plain_top_k(rows, asks, k):
    found = []
    for at, (query, vector) in enumerate(rows):
        if asks(query):
            scores = sorted((-int(np.dot(vector, other)), vec_id) for b, (vec_id, other) in enumerate(rows) if b != at)
            found += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(found)


def compare(spark, rows, k, **options):
    df = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in rows] + [(5000, None, 1, "x")], ROWS)
    got = sorted(tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0, k=k, **options).collect())
    assert got == plain_top_k(rows, lambda i: i % 20 == 0, k)


def test_ties_and_repeated_ids(spark):
    vectors = np.random.default_rng(2).integers(-40, 40, (300, 6))
    vectors[50:120] = vectors[50]
    compare(spark, list(enumerate(vectors)), 5, pivots=6)
    # Ids 0 and 1 come back with other vectors, id 20 also with the same one.
    compare(spark, [*enumerate(vectors), (0, vectors[7]), (0, vectors[8]), (1, vectors[0]), (20, vectors[20]), (20, vectors[20])], 6)
    compare(spark, list(enumerate(vectors[:3])), 20)
    compare(spark, [(k, vectors[0]) for k in range(50)], 4)


def test_many_parts_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "VECTORS_PER_PART", 50)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 3)
    compare(spark, list(enumerate(np.random.default_rng(3).integers(-9, 9, (700, 4)))), 7, pivots=3)


def test_empty(spark):
    assert top_k(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_clustered_queries_need_few_cells():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = np.vstack([600 * c / np.linalg.norm(c) + rng.normal(scale=20, size=(200, 16)) for c in centres])
    lift = np.sqrt((rows**2).sum(1).max() - (rows**2).sum(1))
    pivots = spread_pivots(np.hstack([rows, lift[:, None]])[::5], 16)
    near = distances(rows, lift, pivots)
    cell, far = near.argmin(1), near.min(1)
    nearest = [np.sort(far[cell == j])[:21] for j in range(len(pivots))]
    radius = np.array([far[cell == j].max(initial=-1) for j in range(len(pivots))])
    needed = needed_cells(distances(rows, np.zeros(len(rows)), pivots), pivots, nearest, radius, 20)
    compared = (needed * np.bincount(cell, minlength=len(pivots))).sum() / len(rows) ** 2
    assert compared < 0.5
