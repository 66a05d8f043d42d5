"""Ranked lexical search over an index that is stratified by document length.

Long documents count a term for less, by a normaliser ``m`` that takes few values. Documents
with the same ``m`` form a stratum, and within it a term's postings are ordered by how often
the term occurs (``tf``). So a term's impact is computed once for each ``tf``, and the highest
``tf`` bounds what the term can add anywhere in the stratum. A query visits the strata in
order of these bounds and stops where none can reach its best results any more.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopscotch.llm.tables import stored

#: Bytes of terms (ASCII letters and digits, and all beyond ASCII) in lower case, and a space for each other byte.
TERM_BYTES = bytes(b if b > 127 or chr(b) in string.ascii_lowercase + string.digits else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
SATURATION, BASE_PERCENT, SCALE = 20, 50, 1_000_000_000
NO_ID = np.iinfo(np.int64).max
TERMS_PER_BLOCK, DOCS_PER_PART = 200_000, 65_536
#: So many postings at a time are ordered in memory.
POSTINGS_AT_ONCE = 2_000_000
FIRST_STRATA = 16


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text, with repeats, A-Z in lower case. A null text has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """Each query's distinct terms: ``item_id``, ``term``. Rows with the same id are one query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t))) for t in batch.column("text").to_pylist()]
            places = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.record_batch([batch.column("item_id").take(pa.array(places)), pa.array([t for f in found for t in f], pa.binary())], ["item_id", "term"])

    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(split, "item_id long, term binary").distinct()


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and how often (``tfs``) each of the numbered ``terms`` occurs; only documents with a term."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tfs", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                if said := terms(text.as_py()):
                    asked = Counter(filter(numbers.__contains__, said))
                    rows.append((doc_id, len(said), [numbers[t] for t in asked], list(asked.values())))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, tfs array<int>"
    )


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` up to ``ends``, one range after the other."""
    sizes = ends - starts
    offsets = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(sizes) else starts
    return offsets + np.arange(sizes.sum())


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class StratifiedIndex:
    """Postings of some documents, by term, then stratum, then ``tf``.

    ``m``: each document's normaliser, in ascending order. ``doc``, ``term``, ``tf``: one entry for each posting.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, weights: np.ndarray):
        strata, stratum = np.unique(m, return_inverse=True)
        self.ids, self.n_strata = ids, len(strata)
        cell = term.astype(np.int64) * self.n_strata + stratum[doc]
        order = np.lexsort((tf, cell))
        self.doc, cell, tf = doc[order], cell[order], tf[order].astype(np.int64)
        new_cell = np.diff(cell, prepend=-1) != 0
        firsts = np.flatnonzero(new_cell | (np.diff(tf, prepend=0) != 0))
        of_term, of_stratum = cell[firsts] // self.n_strata, cell[firsts] % self.n_strata
        once = weights[of_term] * (SCALE * tf[firsts] // (1000 * tf[firsts] + SATURATION * strata[of_stratum]))
        self.impact = np.repeat(once, np.diff(firsts, append=len(tf)))
        self.starts = np.flatnonzero(new_cell)
        self.ends = np.append(self.starts[1:], len(tf))
        self.cell_term, self.cell_stratum = cell[self.starts] // self.n_strata, cell[self.starts] % self.n_strata
        self.most = self.impact[self.ends - 1]

    def search(self, asked: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and of those already found (``ids``, ``scores``)."""
        cells = spread(np.searchsorted(self.cell_term, asked), np.searchsorted(self.cell_term, asked, "right"))
        limits = np.zeros(self.n_strata, np.int64)
        np.add.at(limits, self.cell_stratum[cells], self.most[cells])
        order = np.argsort(-limits, kind="stable")
        place = np.empty(self.n_strata, np.int64)
        place[order] = np.arange(self.n_strata)
        begin, size = 0, FIRST_STRATA
        while begin < self.n_strata:
            floor_ = scores[-1] if len(scores) == k else 1
            if limits[order[begin]] < floor_:
                break
            here = place[self.cell_stratum[cells]]
            visited = cells[(here >= begin) & (here < begin + size)]
            postings = spread(self.starts[visited], self.ends[visited])
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.doc[postings], self.impact[postings])
            good = np.flatnonzero(total >= floor_)
            ids, scores = best(np.concatenate([ids, self.ids[good]]), np.concatenate([scores, total[good]]), k)
            begin, size = begin + size, 2 * size
        return ids, scores


def search_block(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """Candidates for the ``k`` best documents of each item (an id and its terms): ``item_id``, ``doc_id``, ``score``.

    The documents are dealt into parts of similar ``m``. Each part gives its own ``k`` best.
    """
    numbers = {t: at for at, t in enumerate(sorted({t for _, asked in items for t in asked}))}
    counted = stored(count_terms(docs, numbers), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[row["term"]] = row["count"]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in found_in], np.int64)
    asked = [np.array(sorted(numbers[t] for t in said), np.int64) for _, said in items]
    item_ids = pa.array([item_id for item_id, _ in items], pa.int64())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        waiting: list[pa.RecordBatch] = []

        def visit() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            numpy = lambda name: table[name].combine_chunks().to_numpy(zero_copy_only=False)
            lists = table["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy(zero_copy_only=False))
            flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
            index = StratifiedIndex(numpy("doc_id"), numpy("m"), doc, flat("terms"), flat("tfs"), weights)
            for at, terms_ in enumerate(asked):
                found[at] = index.search(terms_, k, *found[at])

        for batch in batches:
            if len(batch):
                waiting.append(batch)
            if sum(len(b.column("terms").flatten()) for b in waiting) >= POSTINGS_AT_ONCE:
                visit()
        if waiting:
            visit()
        places = np.repeat(np.arange(len(items)), [len(ids) for ids, _ in found])
        columns = [item_ids.take(pa.array(places)), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    m = F.expr(f"{100 - BASE_PERCENT} + ({BASE_PERCENT} * n * {n_docs}L) div {max(1, n_terms)}L")
    parts = -(-n_docs // DOCS_PER_PART) or 1
    return (
        counted.where(F.size("terms") > 0)
        .select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), m.alias("m"), "terms", "tfs")
        .repartitionByRange(max(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "m", F.xxhash64("doc_id"))
        .sortWithinPartitions("m")
        .mapInArrow(search, "item_id long, doc_id long, score long")
    )


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``; all with a score above 0 if fewer.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are not read. Null texts have no terms.
    Queries that share an id are one query with the terms of all. Each row of ``docs`` is a document of its own, whatever its id.
    Equal scores go to the smaller ``doc_id``, null last.

    Postings are kept only for terms that some query has. Queries are taken in blocks of about ``TERMS_PER_BLOCK``
    terms, which bounds what is sent to every task.
    """
    asked = stored(query_terms(queries), "query-terms")
    blocks = -(-asked.count() // TERMS_PER_BLOCK)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        in_block: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block
        rows = asked.where(in_block).groupBy("item_id").agg(F.collect_list("term").alias("terms")).orderBy("item_id").collect()
        found = found.unionByName(search_block(docs, [(r.item_id, [bytes(t) for t in r.terms]) for r in rows], k))
    ranked = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"
    )
