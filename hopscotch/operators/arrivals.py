"""When news can first arrive, if it only moves along contacts in the order of their times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.operators.sizing import join_counted
from hopscotch.operators.stored import StoredTables


def earliest_arrivals(contacts: DataFrame, start: int) -> DataFrame:
    """``(peer, arrived_at)`` for every peer that news from ``start`` can reach, ``start`` itself left out.

    ``contacts`` has ``src``, ``dst`` and ``seen_at``; rows with a null in one of them are ignored. A contact passes the
    news on if its ``src`` holds it by then. A round follows the contacts of only those peers whose
    earliest time improved in the round before, and ends when none does. A path of
    fewer hops may arrive later, so a peer can improve more than once.
    """
    tables = StoredTables(contacts.sparkSession, "arrivals")
    usable = contacts.where((F.col("dst") != start) & F.col("src").isNotNull() & F.col("seen_at").isNotNull())
    usable, _ = tables.put(usable.select("src", "dst", "seen_at").distinct())

    def first_time(arriving: DataFrame) -> DataFrame:
        return arriving.groupBy(F.col("dst").alias("peer")).agg(F.min("seen_at").alias("arrived_at"))

    moved, n = tables.put(first_time(usable.where(F.col("src") == start)), group="arrivals")
    onward = usable.withColumnRenamed("src", "peer")
    while n:
        known = tables.together("arrivals", moved.schema).groupBy("peer").agg(F.min("arrived_at").alias("known"))
        passed_on = join_counted(onward, moved, n, ["peer"]).where("seen_at >= arrived_at").drop("peer")
        better = first_time(passed_on).join(known, "peer", "left").where("known is null or arrived_at < known")
        moved, n = tables.put(better.select("peer", "arrived_at"), group="arrivals")
    return tables.together("arrivals", moved.schema).groupBy("peer").agg(F.min("arrived_at").alias("arrived_at"))
