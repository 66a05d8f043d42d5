"""Token counts, ids and decoded texts against the tokenizer's own library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hopscotch.llm.chunked_bpe import encode_documents
from hopscotch.llm.token_counts import count_tokens

FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    parts = ["ab", "é", " ", "\n", "中", "<|endoftext|>", "!!", "Σ", "\x85", "9", "it's", "\x1c", "Ⱥ"]
    mixed = ["".join(rng.choices(parts, k=rng.randrange(2000))) for _ in range(60)]
    shared = " ".join(rng.choices(["river", "bridge,", "Mill", "42nd"], k=900))
    return [None, "", "  \n", "é" * 4000 + " x", "a" * 5000, shared, "Other start. " + shared + " end", shared, *mixed]


def test_same_as_library(spark, texts):
    library = Tokenizer.from_file(str(FILE))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counted = {r.doc_id: r for r in count_tokens(docs, FILE.read_text(), max_tokens=100).collect()}
    coded = {r.doc_id: r for r in encode_documents(docs, FILE.read_text()).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert coded[k].ids == ids
        assert coded[k].decoded == library.decode(ids, skip_special_tokens=False)
        assert (counted[k].n_tokens, counted[k].n_bytes) == (len(ids), len((text or "").encode()))
        assert counted[k].over_limit == (len(ids) > 100)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, FILE.read_text()).count() == encode_documents(docs, FILE.read_text()).count() == 0
