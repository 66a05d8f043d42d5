"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the words are cut
into equal blocks. The mix is a sequence of slots; each slot takes the next
block of one source, starting over when the source is used up. Which source a
slot belongs to follows from the fractional part of its number times the golden
ratio, mapped through the sources' cumulative shares. So every stretch of the
mix, however short, holds the sources in nearly their target proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopscotch.llm.tables import before_each, stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CELLS = 1024
SLOTS_PER_PART = 10_000
ROWS_PER_PART = 10_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sized: DataFrame, most: int) -> DataFrame:
    """Per source (``key``, ``source``): ``source_size`` and the ``target`` number of words.

    ``sized`` has a row per document with ``key`` (the source, never null),
    ``source`` and ``size``. Sources weigh 1, 2, 3, repeating, in code point
    order with null last. A target above ``most`` times its source's size is cut
    to that, and the excess goes to the others by weight until none is above.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", (F.row_number().over(everything) - 1) % 3 + 1)
    # In the order in which sources reach their limit as the level (words for each unit of weight) rises.
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    limit = F.col("source_size") * most
    full = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - full) / open_weight
    sources = sources.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(whole)
    return sources.select(
        "key", "source", "source_size", F.least(limit.cast("double"), reached * F.col("weight")).alias("target")
    )


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``key`` of its source, ``block`` and how many ``words`` of it are taken.

    Every source gets as many slots as its target needs. Where the sequence of
    points gives it more, they are passed over; where it gives fewer, the
    missing ones follow at the end. The last block is cut so that the words taken
    equal the rounded target.
    """
    spark = sources.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round("target").cast("long")
    needs = sources.where("source_size > 0").select(
        "key",
        "source_size",
        quota.alias("quota"),
        blocks.alias("blocks"),
        (F.expr(f"cast(round(target) as bigint) div source_size") * blocks
         + F.ceil((quota % F.col("source_size")) / block_words)).alias("slots"),
    )
    upto = F.sum("slots").over(Window.orderBy("key"))
    total = F.sum("slots").over(Window.partitionBy())
    shares = stored(
        needs.withColumn("low", (upto - F.col("slots")) / total).withColumn("high", upto / total), "mix-shares"
    )
    n_slots = shares.agg(F.sum("slots")).first()[0] or 0
    cells = shares.where("slots > 0").select(
        "key", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")
    )
    point = F.pmod(F.col("id") * GOLDEN, F.lit(1.0))
    slots = (
        spark.range(n_slots)
        .select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * CELLS).alias("cell"))
        .join(cells, "cell")
        .where("point >= low and point < high")
        .select("slot", "key", F.expr(f"slot div {SLOTS_PER_PART}").alias("part"))
    )
    ranked = before_each(slots, ["key"], "part", [F.col("slot")], F.lit(1)).select("slot", "key", F.col("before").alias("turn"))
    given = slots.groupBy("key").agg(F.count(F.lit(1)).alias("given"))
    missing = (
        shares.join(given, "key", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < slots")
        .select("key", F.explode(F.expr("sequence(given, slots - 1)")).alias("turn"))
        .withColumn("slot", F.lit(n_slots) + F.col("turn"))
    )
    left = F.expr(f"quota - (turn div blocks) * source_size - (turn % blocks) * {block_words}")
    return (
        ranked.unionByName(missing)
        .join(shares, "key")
        .where("turn < slots")
        .select("slot", "key", (F.col("turn") % F.col("blocks")).alias("block"), F.least(left, F.lit(block_words)).alias("words"))
    )


def mix_documents(docs: DataFrame, most: int = 3, block_words: int = 1024, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``, its source's ``target`` and the words ``taken``.

    Words taken more than once count as often. No document is taken more than
    ``most`` times. Null texts have no words; a null source is a source of its
    own. Repeated rows are separate documents. Equal inputs give equal mixes.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"),
        ),
        "mix-sizes",
    )
    parts = max(1, sized.count() // ROWS_PER_PART)
    sized = sized.withColumn("part", F.pmod("shuffled", F.lit(parts)))
    order = [F.col("shuffled"), F.col("doc_id"), F.col("size")]
    number = F.row_number().over(Window.partitionBy("key", "part").orderBy(*order))
    placed = stored(before_each(sized, ["key"], "part", order, F.col("size")).withColumn("number", number), "mix-order")
    sources = stored(source_targets(sized, most), "mix-sources")
    first, last = F.expr(f"before div {block_words}"), F.expr(f"(before + size - 1) div {block_words}")
    start, end = F.col("block") * block_words, F.col("block") * block_words + F.col("words")
    overlap = F.least(end, F.col("before") + F.col("size")) - F.greatest(start, F.col("before"))
    taken = (
        placed.where("size > 0")
        .select("key", "part", "number", "before", "size", F.explode(F.sequence(first, last)).alias("block"))
        .join(schedule(sources, block_words), ["key", "block"])
        .groupBy("key", "part", "number")
        .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken"))
    )
    return (
        placed.join(taken, ["key", "part", "number"], "left")
        .join(sources.drop("source"), "key")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
