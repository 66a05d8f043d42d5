"""Streaming ingest of edge-list lines into the typed edge table.

Repeated deliveries of a ``(file_id, line_no)`` are dropped by streaming
deduplication, whose state lives in the query's checkpoint. Every micro-batch
is classified under its files' delimiters and written to a fresh folder, which
counts once all of it is there. A batch that runs again after a failure thus
loses no line and writes none twice. For very large state, configure the
RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopscotch.operators.stored import FinishedFolders
from hopscotch.sources import edge_lines as lines_mod


def start_edge_ingest(
    line_stream: DataFrame,
    crawl_files: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest into ``out_dir``; see :func:`ingested_edges` and :func:`quarantined_lines`."""
    batches = FinishedFolders(line_stream.sparkSession, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if any(done.step == batch_id for done in batches.steps()):
            return
        folder = batches.fresh(batch_id)
        with_delim = lines_mod.with_delimiter(batch, crawl_files)
        classified = lines_mod.classify(with_delim, F.col("delimiter")).persist()
        lines_mod.parsed_edges(classified).write.parquet(f"{folder}/edges")
        lines_mod.invalid_lines(classified).write.parquet(f"{folder}/quarantine")
        classified.unpersist()
        batches.finish(batch_id, folder)

    deduped = line_stream.dropDuplicates(["file_id", "line_no"])
    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _written(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    paths = [f"{batch.folder}/{table}" for batch in FinishedFolders(spark, out_dir).steps()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def ingested_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The edges of all finished micro-batches."""
    return _written(spark, out_dir, "edges", "file_id long, line_no long, src long, dst long")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of all finished micro-batches that hold no edge, with the reason."""
    return _written(spark, out_dir, "quarantine", "file_id long, line_no long, value string, reason string")
