"""Quality selection by importance resampling.

Two generative models of text are counted: one of target documents (labelled as
good), one of all documents. Both predict each byte from the bytes before it, with
hashed n-grams, and whether a word repeats the one before. A document's importance weight is
the ratio of its probabilities under the two. Documents are then drawn without
replacement in proportion to their weights: add Gumbel noise to the logarithms and
keep the highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.slices import text_slices
from hopscotch.llm.tables import stored

#: An n-gram of three bytes falls into one of these buckets, as does its beginning.
CLASS_BITS = 6
BUCKETS = 1 << 3 * CLASS_BITS
#: After the buckets: words that repeat the word before, and all other words.
REPEATED, OTHER = 2 * BUCKETS, 2 * BUCKETS + 1
SIZE = 2 * BUCKETS + 2
#: Observations added to each n-gram's count, and to that of each beginning, so that rare ones say little.
GRAM_PRIOR, BEGINNING_PRIOR = 5.0, 320.0
TOLERANCE = 0.08
ODD = np.uint64(0x9E3779B97F4A7C15)


def _byte_classes() -> np.ndarray:
    """A number below 64 for each byte: alike for all capitals, all digits, and some of the bytes beyond ASCII."""
    classes = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        if b >= 128:
            classes[b] = 56 + b % 8
        elif c.islower():
            classes[b] = 1 + b - ord("a")
        elif c.isupper() or c.isdigit():
            classes[b] = 27 + c.isdigit()
        elif b > 32:
            classes[b] = 29 + "!#$%&'()*+,-./:;<=>?@[]_{|}".find(c) % 27
        else:
            classes[b] = 0 if c == "\n" else 55
    return classes


BYTE_CLASSES = _byte_classes()


def events(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts end to end: buckets of n-grams, of their beginnings, and the text of each; word events, and the text of each."""
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # The hash of a word is a difference of running sums, shifted to the word's start by the inverse power.
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.concatenate(([True], owner[1:] != owner[:-1])) if len(data) else blank
    starts = np.flatnonzero(~blank & (edge | np.concatenate(([True], blank[:-1]))[: len(data)]))
    ends = np.flatnonzero(~blank & np.concatenate((blank[1:] | edge[1:], [True]))[: len(data)]) + 1
    powers = np.cumprod(np.full(len(data), ODD))
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(int(ODD), -1, 1 << 64))))
    upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)))
    words = (upto[ends] - upto[starts]) * inverse[starts]
    follows = owner[starts][1:] == owner[starts][:-1]
    again = np.concatenate((np.zeros(1, bool), (words[1:] == words[:-1]) & (owner[starts][1:] == owner[starts][:-1])))[: len(words)]
    # A repeated word is one event; its letters say nothing more.
    step = np.zeros(len(data) + 1, np.int8)
    step[starts[again]] += 1
    step[ends[again]] -= 1
    told = np.cumsum(step[:-1], dtype=np.int8) == 0
    classes = BYTE_CLASSES[data]
    inside = (owner[:-2] == owner[2:]) & told[2:]
    begun = ((classes[:-2] << CLASS_BITS) + classes[1:-1])[inside]
    grams, of = (begun << CLASS_BITS) + classes[2:][inside], owner[:-2][inside]
    return grams, BUCKETS + begun, of, np.where(again, REPEATED, OTHER), owner[starts]


@dataclass(frozen=True)
class ImportanceModel:
    """What each bucket of :func:`events` adds to the logarithm of a text's weight; beginnings count against it."""

    ratios: np.ndarray

    def log_weights(self, texts: pa.StringArray) -> np.ndarray:
        """Per text: the logarithm of its probability under the target model over that under the general one.

        The share of a language or a topic in the target is only known roughly, which adds up over a long text.
        So a text counts as fully likely if it falls short by less than ``TOLERANCE`` an event.
        """
        grams, begun, of, repeats, word_of = events(texts)
        n = len(texts)
        total = np.bincount(of, self.ratios[grams] - self.ratios[begun], n) + np.bincount(word_of, self.ratios[repeats], n)
        return np.minimum(0.0, total + TOLERANCE * (np.bincount(of, minlength=n) + np.bincount(word_of, minlength=n)))

    @classmethod
    def of(cls, good: np.ndarray, everything: np.ndarray) -> ImportanceModel:
        """The model from both counts. All text is scaled to as much as there is of the target."""
        if not good.any():
            return cls(np.zeros(SIZE))
        scaled = everything * (good[:BUCKETS].sum() / max(1.0, everything[:BUCKETS].sum()))
        prior = np.full(SIZE, GRAM_PRIOR)
        prior[BUCKETS:] = BEGINNING_PRIOR
        ratios = np.log((good + prior) / (scaled + prior))
        words = slice(REPEATED, SIZE)
        ratios[words] = np.log((good[words] + 1) / (good[words].sum() + 2) / (everything[words] + 1) * (everything[words].sum() + 2))
        return cls(ratios)


def fit(docs: DataFrame, target: DataFrame) -> ImportanceModel:
    """Count both models: ``docs`` (``doc_id``, ``text``) is all text, ``target`` (``doc_id``) names the good documents.

    ``target`` must be of bounded size, since it is sent to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SIZE))
        for batch in batches:
            for good in (False, True):
                for part in text_slices(batch.column("text").filter(pc.equal(batch.column("good"), good)), 500_000):
                    grams, begun, _, repeats, _ = events(part)
                    total[int(good)] += np.bincount(np.concatenate([grams, begun, repeats]), minlength=SIZE)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(total[0, at]), pa.array(total[1, at])], ["at", "rest", "good"])

    target = target.select("doc_id").distinct().withColumn("good", F.lit(True))
    marked = docs.join(F.broadcast(target), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counted = marked.mapInArrow(count, "at int, rest double, good double").groupBy("at").agg(F.sum("rest"), F.sum("good")).toPandas()
    good, everything = np.zeros(SIZE), np.zeros(SIZE)
    good[counted["at"]], everything[counted["at"]] = counted.iloc[:, 2], counted.iloc[:, 1] + counted.iloc[:, 2]
    return ImportanceModel.of(good, everything)


def log_weight(text: Column, model: ImportanceModel) -> Column:
    """The logarithm of a text's importance weight. At most 0."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.log_weights(p) for p in text_slices(texts, 500_000))]))

    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Noise with a standard Gumbel distribution that depends on ``key`` and ``seed`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_highest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The ``k``-th highest of the column ``value``, found by ever finer histograms; no sort, no large result."""
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k >= n:
        return float("-inf")
    while low < high:
        step = (high - low) / bins
        at = F.least(F.floor((F.col("value") - low) / step), F.lit(bins - 1))
        inside = values.where(F.col("value").between(low, high))
        found = inside.groupBy(at.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in found.orderBy(F.col("bin").desc()).toLocalIterator():
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 11, max_target: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns, as ``doc``, and their ``log_weight`` and ``priority``.

    The target model is counted from the documents that ``labels`` gives ``quality`` 1, at most ``max_target`` of
    them, picked by a hash of their id. As many documents are drawn as are no less likely under the target than under
    all text; one that is less likely counts with its weight. Without labels the weights are equal and all rows stay.
    Rows without any word are never drawn. Repeated rows are drawn together.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    model = fit(docs.select("doc_id", "text"), good.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_target))
    words = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    weighed = words.select(F.struct(*[words[c] for c in words.columns]).alias("doc"), log_weight(F.col("text"), model).alias("log_weight"))
    weighed = weighed.withColumn("priority", F.round(F.col("log_weight") + gumbel(F.col("doc.doc_id"), seed), 6))
    drawn = stored(weighed.select(F.col("priority").alias("value"), F.least(F.exp("log_weight"), F.lit(1.0)).alias("share")), "resampling-priorities")
    k = round(drawn.agg(F.sum("share")).first()[0] or 0)
    return weighed.where(F.col("priority") >= (kth_highest(drawn, k) if k else float("inf")))
