"""Answering reach requests as they arrive, against a stored distance table.

The closure of the (static) links graph is computed once with shortest hop
counts and stored. Requests stream through a stream-static left join on
``(src, dst)`` into a Parquet sink; the sink and the checkpoint together
record which files were answered, so each request is answered once, also
across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopscotch.operators.closure import transitive_closure


def store_distances(links: DataFrame, path: str, strategy: str = "doubling") -> DataFrame:
    """Write ``(src, dst, hops)`` of the links graph to ``path`` and read it back."""
    spark = links.sparkSession
    closure = transitive_closure(links.select("src", "dst"), strategy=strategy)
    closure.pairs.select("src", "dst", "hops").write.parquet(path)
    return spark.read.parquet(path)


def answer(requests: DataFrame, distances: DataFrame) -> DataFrame:
    """``(request_id, reachable, hops)``: hops only within the request's limit (null: none)."""
    joined = requests.select("request_id", "src", "dst", "max_hops").join(distances, ["src", "dst"], "left")
    within = F.col("hops").isNotNull() & (F.col("max_hops").isNull() | (F.col("hops") <= F.col("max_hops")))
    hops = F.when(within, F.col("hops")).cast("int")
    return joined.select("request_id", hops.isNotNull().alias("reachable"), hops.alias("hops"))


def start_request_answers(
    request_stream: DataFrame,
    distances: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        answer(request_stream, distances)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def answers_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("request_id long, reachable boolean, hops int").parquet(out_dir)
