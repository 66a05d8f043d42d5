"""Transitive closure of a directed graph by iterated joins.

A pair ``(u, v)`` is in the closure when a path of one or more edges leads
from ``u`` to ``v``; ``(v, v)`` appears only for a vertex on a cycle or with a
self-loop. Four strategies give the same pair set and differ in cost:

``naive``
    every round extends every known pair by one edge;
``frontier``
    every round extends only the pairs first found in the previous round
    (semi-naive evaluation; the default);
``broadcast``
    ``frontier`` with the edge set sent whole to every executor, for edge
    sets that fit in memory (checked; beyond the limit it falls back to a
    shuffle join);
``doubling``
    every round joins the known pairs with themselves, so round ``r`` knows
    every pair within ``2**r`` hops. Only pairs that are new in the previous
    round are joined against the known set, which gives the same rounds with
    less work.

For the linear strategies a pair found in round ``r`` is exactly ``r + 1``
hops apart; ``doubling`` carries the hop count along (min over candidates),
so every strategy also yields the shortest hop count of each pair.

Each round is written as a Parquet table under a work folder in the session's
checkpoint folder. That cuts the lineage (the plan never grows with the number
of rounds), survives the loss of executors, and lets a stopped run resume from
its last completed round. The pairs are kept in buckets, so a round shuffles
only the pairs it extends or finds, and known pairs are checked in place. Optional key columns (``graph_id``, ``file_id``, ...)
close many graphs in one loop: every join and every anti-join includes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import count
from time import monotonic

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopscotch.operators.sizing import find_hot_keys
from hopscotch.operators.stored import BucketedTable, FinishedFolders
from hopscotch.session import scratch_path

STRATEGIES = ("naive", "frontier", "broadcast", "doubling")

# Default limit: 99 rounds after the edges themselves.
DEFAULT_MAX_ROUNDS = 99

# Largest edge set sent whole to every executor by the broadcast strategy. The
# driver builds its hash table first, at 100 to 150 bytes an edge with a key column.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Largest output of a step that other iterative jobs send whole to every
# executor. It is checked against an exact count, not an estimate.
DEFAULT_SMALL_ROUND_ROWS = 2_000_000

# Buckets of the stored pairs. Their number follows from the edges alone, so
# a resumed run finds the buckets it needs.
EDGES_PER_BUCKET = 500_000
MIN_BUCKETS = 8

# From a single start few pairs are found, in as many rounds. Larger buckets then save
# tasks, each of which reports to the driver.
EDGES_PER_BUCKET_FROM_ONE = 2_000_000

# A vertex that more edges lead to is a hub.
HUB_EDGES = 1_000_000


class RoundLimitExceeded(RuntimeError):
    """The closure did not converge within the allowed rounds."""


@dataclass
class Closure:
    """The outcome of a closure run.

    ``pairs`` has the key columns, ``src``, ``dst``, ``hops`` (shortest path
    length) and ``round`` (the round that found the pair; 0 for edges).
    """

    spark: SparkSession
    pairs: DataFrame
    keys: tuple[str, ...]
    strategy: str
    rounds: int
    converged: bool
    new_per_round: list[int]
    work_dir: str
    broadcast_used: bool = False
    notes: list[str] = field(default_factory=list)
    seconds_per_round: list[float] = field(default_factory=list)  # of the rounds run now, not resumed ones

    def per_round(self) -> DataFrame:
        """``(round, new_pairs, total_pairs)`` over all keys, one row per round run."""
        totals, rows, acc = [], [], 0
        for i, n in enumerate(self.new_per_round):
            acc += n
            totals.append(acc)
            if i > 0:
                rows.append((i, n, acc))
        schema = "round int, new_pairs long, total_pairs long"
        return self.spark.createDataFrame(rows, schema)

    def group_stats(self) -> DataFrame:
        """Per key: ``total_pairs``, ``rounds`` and ``converged``.

        ``rounds`` counts the final round that adds nothing: for the linear
        strategies it is the longest shortest path, for doubling
        ``ceil(log2 D) + 1``. A key still growing when the limit was hit gets
        ``rounds`` equal to the limit and ``converged`` false.
        """
        limit = self.rounds
        agg = self.pairs.groupBy(*self.keys).agg(
            F.count(F.lit(1)).alias("total_pairs"),
            F.max("round").alias("_last"),
            F.max("hops").alias("max_hops"),
        )
        done = F.col("_last") < F.lit(limit) if not self.converged else F.lit(True)
        return agg.select(
            *self.keys,
            "total_pairs",
            F.least(F.col("_last") + 1, F.lit(limit)).cast("int").alias("rounds"),
            done.alias("converged"),
            F.col("max_hops").cast("int").alias("max_hops"),
        )

    def trace(self) -> DataFrame:
        """Per key and round: pairs new in that round and pairs known after it.

        Rounds run from 1 to the key's ``rounds``; the last one adds nothing
        unless the key did not converge.
        """
        counts = self.pairs.groupBy(*self.keys, "round").agg(F.count(F.lit(1)).alias("n"))
        stats = self.group_stats().select(*self.keys, "rounds")
        grid = stats.select(*self.keys, F.explode(F.sequence(F.lit(0), F.col("rounds"))).alias("round"))
        joined = grid.join(counts, [*self.keys, "round"], "left").fillna(0, ["n"])
        w = Window.partitionBy(*self.keys).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
        return (
            joined.withColumn("total_pairs", F.sum("n").over(w))
            .where(F.col("round") >= 1)
            .select(
                *self.keys,
                F.col("round").cast("int").alias("round"),
                F.col("n").cast("long").alias("new_pairs"),
                F.col("total_pairs").cast("long").alias("total_pairs"),
            )
        )


def _pair_schema(edges: DataFrame, keys: Sequence[str]) -> T.StructType:
    by_name = {f.name: f for f in edges.schema.fields}
    fields = [T.StructField(k, by_name[k].dataType, True) for k in keys]
    fields += [
        T.StructField("src", T.LongType(), True),
        T.StructField("dst", T.LongType(), True),
        T.StructField("hops", T.IntegerType(), True),
        T.StructField("round", T.IntegerType(), True),
    ]
    return T.StructType(fields)


class _RoundStore:
    """The edges and the rounds of a closure as tables; finished rounds can be resumed."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.root = root
        self.finished = FinishedFolders(spark, root)
        self.folders: list[str] = []
        self.n_stored = 0
        self.schema = schema
        self.keys = list(keys)
        self.edge_schema = T.StructType([f for f in schema.fields if f.name not in ("hops", "round")])

    def read_rounds(self, upto: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{f}/pairs" for f in self.folders[: upto + 1]])

    def read_round(self, r: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folders[r]}/pairs")

    def read_edges(self) -> DataFrame:
        return self.spark.read.schema(self.edge_schema).parquet(f"{self.folders[0]}/edges")

    def write_edges(self, edges: DataFrame) -> int:
        """Store the edges beside round 0, and return their number."""
        self.folders = [self.finished.fresh(0)]
        seen = Observation()
        edges.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{self.folders[0]}/edges")
        return int(seen.get["n"])

    def write_round(self, df: DataFrame, r: int) -> int:
        if r == len(self.folders):
            self.folders.append(self.finished.fresh(r))
        return self.pairs.put(df, r, f"{self.folders[r]}/pairs")

    def attach(self, pairs: BucketedTable) -> None:
        """Go on with the rounds in ``pairs``, those stored so far included."""
        self.pairs = pairs
        for r, folder in enumerate(self.folders[: self.n_stored]):
            pairs.attach(r, f"{folder}/pairs")

    def log(self, r: int, n: int, strategy: str) -> None:
        self.finished.finish(r, self.folders[r], n, strategy)

    def resume(self, strategy: str, edges: DataFrame) -> list[int]:
        """The new pairs of each finished round; raises unless they come from this strategy and these edges."""

        def digest(df: DataFrame) -> tuple:
            return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*self.keys, "src", "dst"))).first())

        done = self.finished.steps()
        if not done:
            return []
        self.folders = [round_.folder for round_ in done]
        self.n_stored = len(done)
        if done[0].note != strategy or digest(self.read_edges()) != digest(edges):
            raise ValueError(
                f"{self.root} holds another run ({done[0].note}, or other edges); it cannot be resumed with these arguments"
            )
        return [round_.rows for round_ in done]


def distinct_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The edge set: distinct ``(keys, src, dst)`` with both ends non-null."""
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(*keys, F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
        .distinct()
    )


def transitive_closure(
    edges: DataFrame,
    strategy: str = "frontier",
    keys: Sequence[str] = (),
    max_rounds: int | None = DEFAULT_MAX_ROUNDS,
    allow_partial: bool = False,
    seeds: DataFrame | None = None,
    work_dir: str | None = None,
    resume: bool = False,
    resumable: bool = False,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    on_round: Callable[[int, DataFrame, int, int, float], None] | None = None,
) -> Closure:
    """Compute the closure of ``edges`` (columns ``keys``, ``src``, ``dst``).

    ``edges`` may be a bag with null ends; it is reduced to a set first.

    ``max_rounds`` bounds the rounds after the edges themselves (None: no
    bound; the closure of a finite graph always ends). When the
    limit is reached before a round adds nothing, :class:`RoundLimitExceeded`
    is raised unless ``allow_partial`` is set; then the pairs within
    ``max_rounds + 1`` hops (``2 ** max_rounds`` for doubling) are returned.

    ``seeds`` (columns ``keys`` and ``src``) restricts the result to pairs
    starting at those vertices; it is supported by the linear strategies.

    ``work_dir`` names the folder for the round tables; by default a fresh
    folder under the checkpoint folder. ``resumable`` records every completed
    round in a progress log; with ``resume`` a run continues after the last
    round logged in ``work_dir``.

    ``on_round`` is called when a round ends, with its number, its new pairs,
    how many these are, how many are known in total, and its wall time in seconds.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if seeds is not None and strategy == "doubling":
        raise ValueError("seeds need a linear strategy: doubling joins pairs of any start")
    if max_rounds is not None and max_rounds < 0:
        raise ValueError("max_rounds must be >= 0")
    keys = tuple(keys)
    spark = edges.sparkSession
    root = work_dir or scratch_path(spark, f"closure-{strategy}")
    schema = _pair_schema(edges.select(*keys, F.col("src").cast("long"), F.col("dst").cast("long")), keys)
    store = _RoundStore(spark, root, schema, keys)
    cols = [*keys, "src", "dst"]

    if resumable and not resume and store.finished.steps():
        raise ValueError(f"{root} holds the rounds of an earlier run; resume it or name another folder")
    done = f"{strategy} in buckets by start" if strategy == "doubling" else f"{strategy} in buckets"
    new_per_round = store.resume(done, distinct_edges(edges, keys)) if resume else []
    notes: list[str] = []
    edge_rows = store.read_edges().count() if new_per_round else store.write_edges(distinct_edges(edges, keys))
    use_broadcast = strategy == "broadcast" and edge_rows <= max_broadcast_rows
    if strategy == "broadcast" and not use_broadcast:
        notes.append(f"edge set of {edge_rows} rows exceeds {max_broadcast_rows}; used a shuffle join")

    seconds: list[float] = []
    from_one = seeds is not None and len(seeds.take(2)) < 2
    n_buckets = max(MIN_BUCKETS, -(-edge_rows // (EDGES_PER_BUCKET_FROM_ONE if from_one else EDGES_PER_BUCKET)))
    # ``onward`` tells whether an edge leaves the end of a pair: only then can the pair be extended.
    e = store.read_edges()
    leaving = e.select(*keys, F.col("src").alias("dst"), F.lit(True).alias("onward")).distinct()
    e = e.join(leaving, [*keys, "dst"], "left").select(*cols, F.coalesce("onward", F.lit(False)).alias("onward"))
    with ExitStack() as opened:
        def bucketed(schema: T.StructType, by: Sequence[str]) -> BucketedTable:
            table = BucketedTable(spark, root, schema, by, n_buckets)
            opened.callback(table.close)
            return table

        doubling = strategy == "doubling"
        if not doubling:
            by_start = bucketed(e.schema, [*keys, "src"])
            edge_folder = f"{root}/{by_start.name}/edges"
            by_start.put(by_start.dealt(e), 0, edge_folder)
            e = by_start.steps(0, 0)
        # Doubling joins the known pairs at their start, so they lie by that. For the others they are dealt out by
        # both ends: then the pairs of a vertex that reaches very many others don't meet in one bucket.
        pairs = bucketed(T.StructType([*schema.fields, e.schema["onward"]]), [*keys, "src"] if doubling else cols)
        store.attach(pairs)
        if not new_per_round:
            seeded = e if seeds is None else e.join(seeds.select(*keys, "src").distinct(), [*keys, "src"], "left_semi")
            n0 = store.write_round(pairs.dealt(seeded).withColumns({"hops": F.lit(1), "round": F.lit(0)}), 0)
            if resumable or resume:
                store.log(0, n0, done)
            new_per_round = [n0]
        start = len(new_per_round)
        converged = start > 1 and new_per_round[-1] == 0
        # Paths meet at a vertex that very many edges lead to. Joins can split its rows, but not within buckets.
        hubs = not doubling and edge_rows > HUB_EDGES and find_hot_keys(e.where("onward"), [*keys, "dst"], HUB_EDGES) is not None
        if hubs:
            e = spark.read.schema(e.schema).parquet(edge_folder)
        for r in () if converged else count(start) if max_rounds is None else range(start, max_rounds + 1):
            began = monotonic()
            known = pairs.steps(0, r - 1)
            last = pairs.steps(r - 1, r - 1)
            if doubling:
                longest = last.where(F.col("onward") & (F.col("hops") == 2 ** (r - 1)))
                new = _doubled(longest, known, pairs, keys).where(F.col("hops") > 2 ** (r - 1))
            else:
                left = (known if strategy == "naive" else last).where("onward")
                found = _extended(left, e, pairs, keys, use_broadcast, hubs).withColumn("hops", F.lit(r + 1))
                new = _not_in(known, found, cols)
            n = store.write_round(new.withColumn("round", F.lit(r)), r)
            if resumable or resume:
                store.log(r, n, done)
            new_per_round.append(n)
            seconds.append(monotonic() - began)
            if on_round:
                on_round(r, store.read_round(r), n, sum(new_per_round), seconds[-1])
            if n == 0:
                converged = True
                break
    rounds = len(new_per_round) - 1 if converged else max_rounds
    if not converged and not allow_partial:
        raise RoundLimitExceeded(
            f"closure ({strategy}) still adding pairs after {max_rounds} rounds; "
            "raise max_rounds or pass allow_partial=True"
        )
    upto = len(new_per_round) - 1
    pairs = store.read_rounds(upto)
    return Closure(
        spark=spark,
        pairs=pairs,
        keys=keys,
        strategy=strategy,
        rounds=rounds,
        converged=converged,
        new_per_round=new_per_round,
        work_dir=root,
        broadcast_used=use_broadcast,
        notes=notes,
        seconds_per_round=seconds,
    )


def _extended(left: DataFrame, e: DataFrame, known: BucketedTable, keys: Sequence[str], use_broadcast: bool, hubs: bool) -> DataFrame:
    """The pairs that are one edge longer than those of ``left``."""
    lhs = left.select(*keys, "src", F.col("dst").alias("via"))
    rhs = e.select(*keys, F.col("src").alias("via"), "dst", "onward")
    if use_broadcast:
        rhs = F.broadcast(rhs)
    elif not hubs:
        lhs, rhs = known.dealt(lhs, *keys, "via"), rhs.hint("shuffle_hash")
    return known.dealt(lhs.join(rhs, [*keys, "via"]).select(*keys, "src", "dst", "onward")).distinct()


def _not_in(known: DataFrame, found: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The pairs ``found`` that are not ``known``.

    Far more pairs are known than found in a round. So the found ones are kept in memory, bucket by
    bucket, and the known ones only read past them: a plain anti-join would sort all of these.
    """
    marked = known.select(*cols, F.lit(True).alias("_known"))
    return marked.join(found.hint("shuffle_hash"), list(cols), "right").where("_known is null").drop("_known")


def _doubled(longest: DataFrame, known: DataFrame, pairs: BucketedTable, keys: Sequence[str]) -> DataFrame:
    """Pairs up to twice as far apart as the known ones, with their hop counts; those known from the same starts are among them.

    ``known`` holds all pairs within ``n`` hops and ``longest`` those exactly
    ``n`` apart. A shortest path of more than ``n`` and at most ``2 n`` hops
    passes one vertex after exactly ``n``, so each is found at its first ``n`` hops.
    Known pairs lie by their start. There they are joined and grouped with the found ones, and never shuffled.
    """
    lhs = pairs.dealt(longest.select(*keys, "src", F.col("dst").alias("via"), F.col("hops").alias("h1")), *keys, "via")
    rhs = known.select(*keys, F.col("src").alias("via"), "dst", F.col("hops").alias("h2"), "onward")
    joined = lhs.join(rhs, [*keys, "via"]).select(*keys, "src", "dst", (F.col("h1") + F.col("h2")).alias("hops"), "onward")
    begun = known.join(longest.select(*keys, "src").hint("shuffle_hash"), [*keys, "src"], "left_semi")
    both = pairs.dealt(joined).unionByName(begun.select(joined.columns))
    return both.groupBy(*keys, "src", "dst", "onward").agg(F.min("hops").cast("int").alias("hops"))
