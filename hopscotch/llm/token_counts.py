"""Token counts of whole documents, as a tokenizer's own library would give them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.bpe import encoder
from hopscotch.llm.slices import text_slices


def token_count(text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of a text, without begin, end or other added special tokens.

    ``tokenizer_json`` is the content of a tokenizer file, a few megabytes. Special
    strings inside a text count as the one token they stand for. A null or blank
    text has 0 tokens; texts of any length are counted whole.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        known = encoder(tokenizer_json)
        counts = []
        for part in text_slices(texts):
            pieces = pc.ascii_split_whitespace(part)
            at = known.look_up(pieces.values)
            upto = np.concatenate(([0], np.cumsum(known.lengths[at])))
            ends = pieces.offsets.to_numpy()
            counts.append(upto[ends[1:]] - upto[ends[:-1]])
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048) -> DataFrame:
    """``doc_id``, size in bytes, token count, and whether it exceeds ``max_tokens``; one row per input row.

    Other columns of ``docs`` are not read. Repeated rows give repeated results.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_json).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
