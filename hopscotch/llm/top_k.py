"""Exact top-k search by inner product: a nearest-neighbour join over Voronoi cells.

Vectors get one more coordinate that makes all of them equally long. Then the
largest inner product means the smallest distance, and the triangle inequality
holds. Queries and vectors are grouped by their nearest pivot. From a small
summary of every cell follows how far the k-th neighbour of a query can be, and
so which cells may hold it. The queries, far fewer than the vectors, are sent to
these cells only, and each part of a cell is searched locally with exact integer scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopscotch.llm.tables import stored

#: Numbers up to here are exact in floating point.
EXACT = 2.0**53
#: So many queries and vectors are compared at once.
QUERIES_PER_BLOCK, VECTORS_PER_PART = 512, 16_384
#: Pivots are chosen among so many vectors each.
SAMPLE_PER_PIVOT = 32


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def distances(rows: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of ``rows``, each with its additional coordinate ``lift``, to all ``pivots``."""
    full = np.hstack([rows, lift[:, None]])
    squares = (full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact at any size."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1])
    if largest < EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries).dot(whole(rows).T)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))[:k]


def spread_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows far from each other: each one the farthest from those before it. Fewer if the others repeat them."""
    chosen = sample[:1]
    apart = np.full(len(sample), np.inf)
    while 0 < len(chosen) < n:
        apart = np.minimum(apart, ((sample - chosen[-1]) ** 2).sum(1))
        if apart.max() <= 0:
            break
        chosen = np.vstack([chosen, sample[apart.argmax()]])
    return chosen


def needed_cells(from_pivots: np.ndarray, pivots: np.ndarray, nearest: list[np.ndarray], radius: np.ndarray, k: int) -> np.ndarray:
    """Which cells may hold one of the ``k`` nearest neighbours of each query: one row for each query.

    ``from_pivots``: distances of the queries from all pivots. ``nearest``: for each cell, how far its vectors closest to
    the pivot are from it. ``radius``: how far its farthest one is, -1 for empty cells. One neighbour more than ``k`` is
    allowed for, since a query doesn't count itself.
    """
    at_most = np.sort(np.hstack([from_pivots[:, [j]] + near for j, near in enumerate(nearest)]), axis=1)
    bound = at_most[:, k] if at_most.shape[1] > k else np.full(len(from_pivots), np.inf)
    # A vector is at least as far away as its cell's ball, and as the border between its cell and the query's own.
    own = from_pivots.argmin(1)
    between = np.sqrt(np.maximum(((pivots[own][:, None] - pivots[None]) ** 2).sum(-1), 0))
    border = (from_pivots**2 - from_pivots.min(1, keepdims=True) ** 2) / (2 * np.maximum(between, 1e-12))
    least = np.maximum(from_pivots - radius, border)
    slack = 1e-6 * (1 + from_pivots.max(1, initial=0))
    return (least <= (bound + slack)[:, None]) & (radius >= 0)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 16) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, no nulls inside); other columns are only read by ``is_query``.
    Rows without either take no part. Ties go to the smaller ``vec_id``; where there are fewer than ``k`` other rows, all are
    returned. Shorter vectors count as filled up with zeros. Rows that share an id are different vectors: as queries each gets
    its own ranks, and each may be a neighbour of the others. The pivots are picked from a sample by a hash of the ids; they
    decide how much is sent about, never what is found.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), is_query.alias("asks"))
    vectors = vectors.where("vec_id is not null and vector is not null").withColumn("row", F.monotonically_increasing_id())
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(norm)).first()
    width, longest = width or 0, longest or 0.0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(pivots * SAMPLE_PER_PIVOT).select("vector").toArrow()
    lifted = lambda rows: np.sqrt(np.maximum(longest - (rows**2).sum(1), 0))
    sampled = matrix(sample["vector"].combine_chunks(), width)
    centre = spread_pivots(np.hstack([sampled, lifted(sampled)[:, None]]), pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            near = distances(rows, lifted(rows), centre)
            cells = [pa.array(near.argmin(1)), pa.array(near.min(1))]
            yield pa.record_batch([*batch.columns, *cells], [*batch.schema.names, "cell", "far"])

    schema = "vec_id long, vector array<double>, asks boolean, row long, cell long, far double"
    placed = stored(vectors.mapInArrow(assign, schema) if len(centre) else vectors.selectExpr("*", "0L cell", "0D far"), "top-k-cells")
    closest = Window.partitionBy("cell").orderBy("far")
    near = placed.select("cell", "far", F.row_number().over(closest).alias("n")).where(F.col("n") <= k + 1).toPandas()
    nearest = [near["far"][near["cell"] == j].to_numpy() for j in range(len(centre))]
    radius, parts = np.full(len(centre), -1.0), np.zeros(len(centre), int)
    for cell, far, n in placed.groupBy("cell").agg(F.max("far"), F.count(F.lit(1))).collect():
        radius[cell], parts[cell] = far, -(-n // VECTORS_PER_PART)
    kind = np.int16 if longest < 2.0**30 else np.float64  # no component is above the vector's length

    def pack(rows: list[tuple[int, int, np.ndarray]]) -> list[pa.Array]:
        keys, ids, values = zip(*rows, strict=True)
        return [pa.array([x]) for x in (np.array(keys, np.int64).tobytes(), np.array(ids, np.int64).tobytes(), np.array(values, kind).tobytes())]

    def unpack(keys: bytes, ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.frombuffer(keys, np.int64)
        return keys, np.frombuffer(ids, np.int64), np.frombuffer(values, kind).reshape(len(keys), width).astype(np.float64)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return batch.column("row").to_numpy(), batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width)

    def parts_of_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors in blocks, each for one part of a cell."""
        waiting, sent = defaultdict(list), TaskContext.get().partitionId()
        for batch in [*batches, None]:
            if batch is not None:
                for cell, *row in zip(batch.column("cell").to_pylist(), *read(batch), strict=True):
                    waiting[cell].append(row)
            for cell in [c for c, rows in waiting.items() if batch is None or len(rows) >= VECTORS_PER_PART]:
                rows = waiting.pop(cell)
                yield pa.record_batch([pa.array([cell]), pa.array([sent % int(parts[cell])]), *pack(rows)], ["cell", "part", "keys", "ids", "vectors"])
                sent += 1

    def queries_for_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries in blocks, each for one cell that may hold a neighbour."""
        waiting = defaultdict(list)
        for batch in [*batches, None]:
            if batch is not None and len(batch):
                keys, ids, rows = read(batch)
                needed = needed_cells(distances(rows, np.zeros(len(rows)), centre), centre, nearest, radius, k)
                for at, cell in np.argwhere(needed):
                    waiting[int(cell)].append((keys[at], ids[at], rows[at]))
            for cell in [c for c, rows in waiting.items() if batch is None or len(rows) >= QUERIES_PER_BLOCK]:
                rows = waiting.pop(cell)
                for start in range(0, len(rows), QUERIES_PER_BLOCK):
                    block = pack(rows[start : start + QUERIES_PER_BLOCK])
                    yield pa.record_batch([pa.array([cell]), pa.array([int(parts[cell])]), *block], ["cell", "parts", "query_keys", "query_ids", "queries"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                *vectors_, query_keys, query_ids, queries = (c[block].as_py() for c in batch.columns)
                (keys, ids, rows), (asking, asking_ids, asked) = unpack(*vectors_), unpack(query_keys, query_ids, queries)
                found = []
                for key, query, line in zip(asking, asking_ids, exact_scores(asked, rows), strict=True):
                    others = np.flatnonzero(keys != key) if (keys == key).any() else slice(None)
                    own, line = ids[others], line[others]
                    at = best(own, line, k)
                    found.append((np.full(len(at), key), np.full(len(at), query), own[at], line[at].astype(np.int64)))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["row", "query_id", "vec_id", "score"])

    packed = "keys binary, ids binary, vectors binary"
    searched = placed.select("row", "vec_id", "vector", "cell").mapInArrow(parts_of_cells, f"cell long, part long, {packed}")
    asking = placed.where("asks").select("row", "vec_id", "vector").mapInArrow(
        queries_for_cells, "cell long, parts long, query_keys binary, query_ids binary, queries binary"
    )
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    ranked = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id")
    return (
        searched.join(asking, ["cell", "part"])
        .select("keys", "ids", "vectors", "query_keys", "query_ids", "queries")
        .mapInArrow(solve, "row long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
