"""Reporting peers that fall silent, while sightings arrive in any order.

Sightings no further apart than the limit form a run. All that a peer's sightings say about its silences are the
first and last time of each run, and runs from different batches can be put together at any time. So
each micro-batch stores only its own runs. It then looks again at the peers that it saw and at those for which the
limit has just passed, and reports what changed. A late sighting thus corrects what was reported before.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopscotch.operators.stored import FinishedFolders

DEFAULT_LIMIT = timedelta(days=7)
RUNS = "peer long, first timestamp, last timestamp"
REPORTS = "peer long, silent_from timestamp, back_at timestamp, holds boolean, step long"


def joined_runs(runs: DataFrame, limit: timedelta) -> DataFrame:
    """Runs (``peer``, ``first``, ``last``) with those put together that are no further apart than ``limit``."""
    before = Window.partitionBy("peer").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first") > F.max("last").over(before) + F.lit(limit), F.lit(True))
    numbered = runs.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(Window.partitionBy("peer").orderBy("first", "last")))
    return numbered.groupBy("peer", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def sighted(links: DataFrame, limit: timedelta) -> DataFrame:
    """Runs of each peer in ``links`` (``src``, ``dst``, ``seen_at``), not yet joined. A null end doesn't spoil the other.

    Sightings in the same stretch of time as long as the limit always form a run. Grouping them first leaves few rows of a
    peer that is seen all the time.
    """
    seen = links.where("seen_at is not null").select(F.explode(F.array("src", "dst")).alias("peer"), "seen_at").where("peer is not null")
    stretch = F.floor(F.unix_micros("seen_at") / F.lit(limit // timedelta(microseconds=1)))
    return seen.groupBy("peer", stretch.alias("stretch")).agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last")).drop("stretch")


class SilenceReports:
    """Runs and reports kept under ``root``, one fresh folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, limit: timedelta = DEFAULT_LIMIT):
        self.spark = spark
        self.limit = limit
        self.batches = FinishedFolders(spark, root)

    def _written(self, table: str, schema: str) -> DataFrame:
        paths = [f"{batch.folder}/{table}" for batch in self.batches.steps()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def changes(self) -> DataFrame:
        """All that was ever reported, by ``step``. ``holds`` is false where a report was taken back."""
        return self._written("reports", REPORTS)

    def silences(self) -> DataFrame:
        """``(peer, silent_from, back_at)``: the silences known by now; ``back_at`` is null while one lasts."""
        latest = self.changes().groupBy("peer", "silent_from").agg(F.max_by(F.struct("back_at", "holds"), "step").alias("is"))
        return latest.where("is.holds").select("peer", "silent_from", "is.back_at")

    def add(self, links: DataFrame, step: int) -> None:
        """Take in the links of a micro-batch. One that was taken in before changes nothing."""
        done = self.batches.steps()
        if any(batch.step == step for batch in done):
            return
        folder = self.batches.fresh(step)
        earlier = self._written("runs", RUNS)
        joined_runs(sighted(links, self.limit), self.limit).write.parquet(f"{folder}/runs")
        new = self.spark.read.schema(RUNS).parquet(f"{folder}/runs")
        # The newest sighting of all rows, also of those that name no peer, in microseconds.
        times = [int(batch.note) for batch in done if batch.note]
        newest = links.agg(F.unix_micros(F.max("seen_at"))).first()[0]
        until, now = max(times, default=None), max([*times, *([] if newest is None else [newest])], default=None)
        overdue = lambda time: F.col("last") + F.lit(self.limit) < F.timestamp_micros(F.lit(time).cast("long"))
        just_passed = earlier.where(overdue(now) & ~F.coalesce(overdue(until), F.lit(False)))
        affected = new.select("peer").unionByName(just_passed.select("peer")).distinct()
        runs = joined_runs(earlier.unionByName(new).join(affected, "peer", "left_semi"), self.limit)
        back = runs.withColumn("back_at", F.lead("first").over(Window.partitionBy("peer").orderBy("first")))
        silent = back.where(F.col("back_at").isNotNull() | overdue(now)).select("peer", F.col("last").alias("silent_from"), "back_at", F.lit(True).alias("holds"))
        reported = self.silences().join(affected, "peer", "left_semi").select("peer", "silent_from", F.col("back_at").alias("was_back"), F.lit(True).alias("was"))
        both = silent.join(reported, ["peer", "silent_from"], "full").where("holds is null or was is null or not (back_at <=> was_back)")
        changed = both.select("peer", "silent_from", "back_at", F.coalesce("holds", F.lit(False)).alias("holds"), F.lit(step).cast("long").alias("step"))
        changed.write.parquet(f"{folder}/reports")
        self.batches.finish(step, folder, note="" if newest is None else str(newest))


def start_silence_reports(link_stream: DataFrame, reports: SilenceReports, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Take every micro-batch of links into ``reports``; a restart goes on where the last run stopped."""
    writer = link_stream.writeStream.foreachBatch(lambda batch, step: reports.add(batch, int(step)))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
