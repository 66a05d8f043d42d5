"""From raw documents to token ids: select, deduplicate, redact, mix and encode.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables. Its result is stored as Parquet before the next one starts.
Documents without an id, or with the id of another, are documents like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscotch.llm.chunked_bpe import encode_documents
from hopscotch.llm.jobs import tokenizer_json
from hopscotch.llm.mixing import mix_documents
from hopscotch.llm.personal_data import fit, redacted
from hopscotch.llm.resampling import resample
from hopscotch.llm.simhash import near_duplicates
from hopscotch.llm.tables import stored
from hopscotch.session import table_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like those labelled as good."""
    return resample(docs, spark.read.parquet(table_path(sf_dir, "labels"))).select("doc.*")


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, stored, with a ``_key`` that no two rows share: in order of ``doc_id``, null last."""
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), name)
    return docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.

    One without an id stays if no other of its group has one. Documents that share
    an id but are not alike all stay.
    """
    keyed = with_row_key(docs, "rows-to-compare")
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    first = groups.where("doc_id._row = component_id._row").select("doc_id._row")
    return keyed.join(first, "_row", "left_semi").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = docs.withColumn("text", redacted(F.col("text"), fit(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    keyed = with_row_key(docs, "rows-to-mix")
    mixed = mix_documents(keyed.select(F.col("_key").alias("doc_id"), "source", "text"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    times = mixed.where("taken > 0").select("doc_id._row", times.alias("_times")).where("_times > 0")
    return keyed.join(times, "_row").withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    coded = encode_documents(docs, tokenizer_json())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
