"""SimHash near-duplicates: fingerprints that differ in few bits, found by the generalised pigeonhole principle.

The 64 bits are grouped into partitions, bits that go together in the same
one. If two fingerprints differ in at most ``r`` bits and the partitions'
thresholds ``t`` satisfy ``sum(t + 1) = r + 1``, they differ in at most ``t``
bits in some partition. Thresholds are allocated by dynamic programming so that
the expected number of candidates is smallest. Then each fingerprint is
looked up under all values within the threshold, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.tables import stored
from hopscotch.operators.islands import connected_components

BITS = 64
SEED = 42
#: Groups of candidates up to this size are compared pair by pair; larger ones are divided first.
COMPARED_AT_ONCE = 2048
PAIRS_PER_PRINT = 8


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """A 64-bit fingerprint, as a signed number, in which alike texts differ in few bits.

    A-Z count as a-z. Words end at ASCII white space. A bit is set if more than
    half of the shingles' hashes have it. A text with fewer words than a shingle
    is one shingle; a null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for k, text in enumerate(texts):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower().split()
            if not words:
                continue
            n = max(1, len(words) - shingle_words + 1)
            shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if n > 1 else [words]
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
            out[k] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n, bitorder="little").view(np.uint64)[0]
        return pa.array(out.view(np.int64))

    return prints(text)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """How strongly each pair of bits goes together over all fingerprints (column ``print``), from 0 to 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["at", "n"])

    counted = prints.select("print").mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n")).collect()
    total = np.zeros((BITS + 1) ** 2)
    for at, n in counted:
        total[at] = n
    total = total.reshape(BITS + 1, -1) / max(1.0, total[-1])
    mean = total[-1, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return np.abs((total[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread))


def group_bits(correlation: np.ndarray, parts: int) -> list[int]:
    """``parts`` masks of about equally many bits, grown from one bit by those that go with it most."""
    left, masks = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: correlation[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: correlation[b, group].sum()))
        left = [b for b in left if b not in group]
        masks.append(sum(1 << b for b in group))
    return masks


def share_within(prints: DataFrame, masks: list[int], most: int) -> np.ndarray:
    """Per mask and threshold 0 .. ``most``: the share of pairs that differ in no more of the mask's bits.

    Each fingerprint is paired with a few others of the same batch, so all count and the cost is linear.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, pairs = np.zeros((len(masks), most + 1)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shift in range(1, min(len(values), PAIRS_PER_PRINT + 1)):
                apart = values ^ np.roll(values, shift * 7919 % len(values) or 1)
                pairs += len(values)
                for k, mask in enumerate(masks):
                    differ = np.bitwise_count(apart & np.uint64(mask))
                    found[k] += [(differ <= t).sum() for t in range(most + 1)]
        flat = np.append(found.ravel(), pairs)
        yield pa.record_batch([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat)], ["at", "n"])

    counted = dict(prints.select("print").mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n")).collect())
    pairs = max(1.0, counted.pop(len(masks) * (most + 1), 0.0))
    return np.array([[counted.get(k * (most + 1) + t, 0.0) / pairs for t in range(most + 1)] for k in range(len(masks))])


def allocate(costs: np.ndarray, budget: int) -> tuple[float, list[int]]:
    """Thresholds from -1 (partition unused) whose ``t + 1`` add up to ``budget`` at the least total cost.

    ``costs[k][t]`` is the cost of threshold ``t`` in partition ``k``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, min(len(row), budget - spent)):
                option = (cost + (row[t] if t >= 0 else 0.0), [*chosen, t])
                grown[spent + t + 1] = min(grown.get(spent + t + 1, option), option)
        best = grown
    return best[budget]


def choose_partitions(prints: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """Masks and thresholds for looking up fingerprints within ``max_bits``, the cheapest found for these."""
    n, correlation = prints.count(), bit_correlations(prints)
    options = [group_bits(correlation, parts) for parts in range(2, max_bits + 2)] or [[(1 << BITS) - 1]]
    shares = iter(share_within(prints, [m for masks in options for m in masks], max_bits))
    plans = []
    for masks in options:
        costs = []
        for mask in masks:
            width, within = mask.bit_count(), next(shares)
            lookups = np.cumsum([comb(width, t) for t in range(max_bits + 1)]) * float(n)
            by_chance = np.cumsum([comb(width, t) for t in range(max_bits + 1)]) / 2.0**width
            costs.append(10 * lookups + np.maximum(within, by_chance) * n * n / 2)
        cost, thresholds = allocate(np.array(costs), max_bits + 1)
        plans.append((cost, [(m, t) for m, t in zip(masks, thresholds, strict=True) if t >= 0]))
    return min(plans)[1]


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints: enough links to connect all that are connected by ``max_bits`` or fewer.

    A large group is divided by the values of ``max_bits + 1`` sets of its bits, of which linked
    fingerprints share one. So the cost doesn't grow with the square of the group.
    """
    varying = np.flatnonzero(np.ptp(_bits(prints), axis=0)) if len(prints) else []
    if len(prints) > COMPARED_AT_ONCE and len(varying) > max_bits:
        a, b = [], []
        for part in np.array_split(varying, max_bits + 1):
            values = prints & np.uint64(sum(1 << int(bit) for bit in part))
            order = np.argsort(values, kind="stable")
            cuts = np.flatnonzero(np.diff(values[order])) + 1
            for group in np.split(order, cuts):
                if len(group) > 1:
                    x, y = close_pairs(prints[group], max_bits)
                    a.append(group[x])
                    b.append(group[y])
        return np.concatenate(a or [[]]).astype(int), np.concatenate(b or [[]]).astype(int)
    a, b, open_ = [], [], np.arange(len(prints))
    frontier: list[int] = []
    while len(open_):
        if not frontier:
            frontier, open_ = [int(open_[0])], open_[1:]
        at = frontier.pop()
        near = np.bitwise_count(prints[open_] ^ prints[at]) <= max_bits
        found = open_[near]
        a += [at] * len(found)
        b += found.tolist()
        frontier += found.tolist()
        open_ = open_[~near]
    return np.array(a, int), np.array(b, int)


def link_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints (``print``, distinct) connected by at most ``max_bits`` bits.

    Fingerprints that differ in more bits are never linked. Not every close pair is listed: in a
    group of alike fingerprints there are about as many links as fingerprints.
    """
    looked_up = []
    for k, (mask, threshold) in enumerate(choose_partitions(prints, max_bits)):
        bits = [b for b in range(BITS) if mask >> b & 1]
        flips = [sum(1 << b for b in some) for t in range(threshold + 1) for some in combinations(bits, t)]
        flips = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        value = F.col("print").bitwiseAND(F.lit(signed))
        looked_up.append(
            prints.select(F.lit(k).alias("part"), "print", F.explode(F.array(*[value.bitwiseXOR(F.lit(f)) for f in flips])).alias("value"))
        )
    rows = looked_up[0]
    for more in looked_up[1:]:
        rows = rows.unionByName(more)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by partition and value, so equal ones lie together; a group may span batches."""
        kept = np.empty((0, 3), np.int64)
        for batch in batches:
            more = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            kept = np.concatenate([kept, more])
            cuts = np.flatnonzero(np.any(np.diff(kept[:, :2], axis=0), axis=1)) + 1
            if len(cuts):
                yield from links(kept[: cuts[-1]], cuts[:-1])
                kept = kept[cuts[-1] :]
        yield from links(kept, np.empty(0, int))

    def links(rows: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        values = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
        bounds = np.concatenate(([0], cuts, [len(rows)]))
        sizes = np.diff(bounds)
        small = np.repeat(sizes <= 16, sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        a, b = [], []
        for shift in range(1, 16):  # all small groups at once: each row against the next, the one after it ...
            at = np.flatnonzero(small[:-shift] & (group[:-shift] == group[shift:]))
            if not len(at):
                break
            at = at[np.bitwise_count(values[at] ^ values[at + shift]) <= max_bits]
            a.append(values[at])
            b.append(values[at + shift])
        for k in np.flatnonzero(sizes > 16):
            members = np.unique(values[bounds[k] : bounds[k + 1]])
            x, y = close_pairs(members, max_bits)
            a.append(members[x])
            b.append(members[y])
        if a:
            a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
            yield pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return (
        rows.select("part", "value", "print")
        .repartition("part", "value")
        .sortWithinPartitions("part", "value")
        .mapInArrow(verify, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, its ``fingerprint`` (16 hex digits) and ``component_id``; one row per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the
    smallest ``doc_id`` reachable over links. Texts without words share fingerprint 0 and are linked like
    any others. Copies count once in the search, however many there are. Of rows without an id,
    a component takes its id from the others.
    """
    printed = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")), "simhash-prints")
    first = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    component = connected_components(link_prints(first.select("print"), max_bits))
    joined = first.join(component, first.print == component.node, "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    joined = stored(joined, "simhash-components")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = joined.join(smallest, "component").select("print", "component_id")
    return printed.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
