"""Jobs over the corpus tables: each takes the session and the folder that holds them."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscotch.llm.chunked_bpe import encode_documents
from hopscotch.llm.divergence import judge_documents
from hopscotch.llm.fingerprints import fingerprint_documents
from hopscotch.llm.main_text import extract_pages
from hopscotch.llm.mixing import mix_documents
from hopscotch.llm.personal_data import find_personal_data, span_list
from hopscotch.llm.ranked_search import ranked_search
from hopscotch.llm.resampling import resample
from hopscotch.llm.simhash import near_duplicates
from hopscotch.llm.token_counts import count_tokens
from hopscotch.llm.top_k import top_k
from hopscotch.llm.url_rules import judge_urls
from hopscotch.session import table_path

WORD_TOKENIZER = "word_bpe_49k.json"

#: Which sites to crawl: host and path, and what to do there.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_json(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(_table(spark, tables, "documents"), tokenizer_json())


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's url judged by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    return judge_urls(_table(spark, tables, "pages"), rules)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of the same total size takes of every document."""
    return mix_documents(_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Order-independent fingerprints of every document and of an edited version of it."""
    return fingerprint_documents(_table(spark, tables, "documents"))


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the decoded text."""
    coded = encode_documents(_table(spark, tables, "documents"), tokenizer_json())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in 3 or fewer bits."""
    return near_duplicates(_table(spark, tables, "documents"), shingle_words=3, max_bits=3)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth id, the 20 embeddings with the highest inner product, in steps of 1/64 per component."""
    embeddings = _table(spark, tables, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # false for NaN, which is greatest
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_k(embeddings.where(usable).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0, k=20)


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(_table(spark, tables, "pages"))


def quality_sample(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that are kept for training: a sample in proportion to how much they read like good ones."""
    drawn = resample(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return drawn.select("doc.doc_id", "log_weight", "priority")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: how many of each fixed kind, a digest of these, and all spans."""
    data = find_personal_data(_table(spark, tables, "documents"))
    kinds = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return data.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_list(fixed), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth keeping by length, repetition and distance from their language, with the figures behind it."""
    return judge_documents(_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item: where its text may have leaked into the corpus."""
    return ranked_search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), k=50)
