"""Document fingerprints as sums of wide vectors hashed from paragraphs.

The fingerprint of a text is the sum, modulo powers of two, of one vector per
paragraph. It does not depend on the order of paragraphs, and a paragraph can
be added or taken out by adding or subtracting its vector. The vector has two
sections:

- four hashes of the whole paragraph, summed modulo 2**62. They tell different
  multisets of paragraphs apart.
- for the run of five words at each word of the paragraph, one bit per lane,
  summed. Runs overlap, so a word added or taken out changes only the runs around
  it. Read as +1 and -1, the lanes of two fingerprints show how many runs the
  texts share, as random projections do.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopscotch.llm.tables import stored

RUN_WORDS = 5
EXACT_SUMS, EXACT_MASK = 4, (1 << 62) - 1
#: Two lanes of 32 bits share a number: more than a text can have runs, so no lane spills into the next.
LANE_BITS, LANE_NUMBERS = 32, 32
#: So many runs are first added up in lanes of 8 bits, which takes a quarter of the additions.
RUNS_AT_ONCE = 127
ONE_PER_BYTE = 0x0101010101010101
BYTE_PER_LANE = 0x000000FF000000FF
ROWS_PER_CELL, MAX_CELLS, BORDERS_PER_GROUP = 256, 65_536, 256


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of numbers: exact sums, number of runs, lanes. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def exact(k: int) -> Column:
        return F.aggregate(
            F.split(text, "\n"), F.lit(0).cast("long"), lambda a, p: (a + F.xxhash64(p, F.lit(k)).bitwiseAND(EXACT_MASK)).bitwiseAND(EXACT_MASK)
        )

    def lane_sums(numbers: Column, part: Callable[[Column], Column]) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + part(x))

    def lanes(runs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(runs), F.lit(1)), F.lit(RUNS_AT_ONCE))
        in_bytes = F.transform(
            F.transform(starts, lambda start: F.slice(runs, start, RUNS_AT_ONCE)),
            lambda some: F.transform(up_to(8), lambda j: lane_sums(some, lambda h: shifted(h, j).bitwiseAND(ONE_PER_BYTE))),
        )
        return F.transform(
            F.array(in_bytes),
            lambda sums: F.transform(
                up_to(LANE_NUMBERS),
                lambda k: lane_sums(sums, lambda s: shifted(s[shifted(k, F.lit(2))], k.bitwiseAND(3) * 8).bitwiseAND(BYTE_PER_LANE)),
            ),
        )[0]

    # One-element arrays bind hashes and sums, so that they are computed once.
    summed = F.transform(F.array(word_runs(text)), lambda r: F.concat(F.array(F.size(r).cast("long")), lanes(r)))[0]
    return F.concat(F.array(*[exact(k) for k in range(EXACT_SUMS)]), summed)


def up_to(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1))


def shifted(number: Column, places: Column) -> Column:
    return F.call_function("shiftright", number, places)


def word_runs(text: Column) -> Column:
    """Hashes of the runs of five words that start at each word of a line; of a shorter line, the hash of all its words."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - RUN_WORDS, F.lit(0)))
        # Words past the end are null, which leaves a hash as it is.
        return F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(RUN_WORDS)]))

    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_extract_all(line, F.lit(r"\S++"), F.lit(0)))
    return F.flatten(F.transform(F.filter(lines, lambda words: F.size(words) > 0), runs))


def fingerprint_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def signed_lanes(print_: Column) -> Column:
    """The lanes as sums of +1 and -1."""
    packed = F.slice(print_, EXACT_SUMS + 2, LANE_NUMBERS)
    count = F.element_at(print_, EXACT_SUMS + 1)
    lane = (1 << LANE_BITS) - 1

    def signed(start: int) -> Column:
        return F.transform(packed, lambda x: F.shiftright(x, start).bitwiseAND(lane) * 2 - count)

    return F.concat(signed(0), signed(LANE_BITS))


def likeness(a: Column, b: Column, lanes_a: Column, lanes_b: Column) -> Column:
    """About the share of word runs that two texts have in common, from 0 to 1; 1 for equal fingerprints."""

    def square_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v.cast("double") * v)

    apart = square_sum(F.zip_with(lanes_a, lanes_b, lambda x, y: x - y))
    both = square_sum(lanes_a) + square_sum(lanes_b)
    return F.when(a == b, 1.0).when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))


def in_cells(docs: DataFrame, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """``docs`` with their place in the order of ids, ``at``, and a ``cell`` of neighbours in that order.

    The borders between cells are counted, so cells are even whatever the ids are: one far from the
    others changes nothing, and rows that share an id are dealt into several cells, in the order of a hash
    of their text. There are at most about ``MAX_CELLS``; with very many documents the cells grow.
    """
    row = F.xxhash64(F.monotonically_increasing_id())
    docs = docs.withColumn("at", F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"), row.alias("row")))
    docs = stored(docs, "fingerprint-order")  # a row keeps its place however often it is read
    step = max(rows_per_cell, -(-docs.count() // MAX_CELLS))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = docs.select("at").repartitionByRange("at").sortWithinPartitions("at").withColumn("place", place)
    borders = sorted((tuple(r) for r in ordered.where(F.col("place") % step == 0).select("at.*").collect()), key=lambda b: (b[0] is not None, b))
    # Each document looks for its border among the first ones of groups, then in its group.
    groups = [borders[k : k + BORDERS_PER_GROUP] for k in range(0, len(borders), BORDERS_PER_GROUP)]
    kind = "array<struct<id: long, text: long, row: long>>"
    table = docs.sparkSession.createDataFrame([(k, g) for k, g in enumerate(groups, 1)], f"group int, borders {kind}")
    firsts = F.from_json(F.lit(json.dumps([dict(zip(("id", "text", "row"), g[0], strict=True)) for g in groups])), kind)
    before = lambda borders_: F.size(F.filter(borders_, lambda b: b <= F.col("at")))
    found = docs.withColumn("group", F.greatest(before(firsts), F.lit(1))).join(F.broadcast(table), "group")
    return found.withColumn("cell", F.col("group") * BORDERS_PER_GROUP + before(F.col("borders"))).drop("group", "borders")


def with_following(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in cells of neighbours, for looking at the next document.

    The first document of each cell is added to the cell before it (that of the
    very first cell to the last one) as a ``guest``, so the next document of every other
    row is in the same cell. Each text moves once.
    """
    docs = in_cells(docs)
    cells = stored(docs.groupBy("cell").agg(F.min("at").alias("at")), "fingerprint-cells")
    in_order = Window.orderBy("cell")  # over the cells only, which are few
    host = F.coalesce(F.lag("cell").over(in_order), F.max("cell").over(Window.partitionBy()))
    hosted = docs.join(F.broadcast(cells.select("at", host.alias("host"))), "at", "left")
    own, guest = F.struct("cell", F.lit(False).alias("guest")), F.struct(F.col("host").alias("cell"), F.lit(True).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return hosted.select("doc_id", "text", "at", F.explode(places).alias("place")).select("doc_id", "text", "at", "place.*")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike they are.

    The edited text has its last quarter of code points replaced by as many from
    the start of the next document, in order of ``doc_id``; the first follows the
    last. Null texts count as empty; null ids come first. Of repeated ids a hash of the
    text decides the order. One row per input row; other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("cell").orderBy("guest", "at")
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 4)"), F.expr("substring(next_text, 1, length(text) div 4)"))
    printed = (
        with_following(docs)
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("edited", edited)
        .select(
            "doc_id", "cell", "guest", "at", "text",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("own"),
            F.when(~F.col("guest"), fingerprint(F.col("edited"))).alias("changed"),
        )
        .withColumn("next", F.lead("own").over(order))
        .where(~F.col("guest"))
    )
    for name in ("own", "changed", "next"):
        printed = printed.withColumn(f"{name}_lanes", signed_lanes(F.col(name)))
    near = lambda other: likeness(F.col("own"), F.col(other), F.col("own_lanes"), F.col(f"{other}_lanes"))
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        near("changed").alias("near_edited"),
        near("next").alias("near_next"),
    )
