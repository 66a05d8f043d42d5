"""Corpus operators against brute force, on small made-up rows with nulls, empty texts, repeats and clashing columns."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, mix_sources
from hopscotch.llm.fingerprints import fingerprint, fingerprint_documents, in_cells, signed_lanes, word_runs
from hopscotch.llm.main_text import default_model, main_text
from hopscotch.llm.mixing import mix_documents
from hopscotch.llm.personal_data import find_personal_data, redacted, SpanModel
from hopscotch.llm.resampling import resample
from hopscotch.llm.simhash import allocate, close_pairs, near_duplicates
from hopscotch.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string, size long, key string"


def prose(rng, n):
    return " ".join(rng.choice(["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew", "rowan."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "one two", *(prose(rng, rng.randrange(1, 400)) for _ in range(60))]
    texts += [texts[10], texts[10], texts[11] + " last", "é" * 300]
    return [(7 * k, t, [None, "a", "b", "Z"][k % 4], -1, "x") for k, t in enumerate(texts)]


def test_urls(spark):
    urls = ["http://NET/", "https://a.example.net/en/1?x", "http://example.net/de/", "ftp://x.org/fr/a#b", "http://knet/", "http://net", "no host", None, "http://a..net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"), ("net/", "block")], "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, runs=3).collect()}
    assert got == {
        0: ("net", "/", "net/", "block"), 1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("x.org", "/fr/a", "org/fr/", "allow"), 4: ("knet", "/", None, "allow"), 5: ("net", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("a..net", "/x", "net/", "block"),
    }
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_mix(spark, rows):
    mixed = mix_documents(spark.createDataFrame(rows, DOCS), block_words=16).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    source = {r[0]: str(r[2]) for r in rows}
    by_source = mixed.groupby(mixed["doc_id"].map(source)).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert by_source["target"].sum() == pytest.approx(mixed["size"].sum())
    assert mix_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints(spark, rows):
    found = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, DOCS)).collect()}
    texts = [r[1] or "" for r in rows]
    for k, text in enumerate(texts):
        cut, row = len(text) // 4, found[7 * k]
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.near_edited == 1) >= (edited == text)
        assert 0 <= row.near_next <= 1
    prints = {t: found[7 * k].fingerprint for k, t in enumerate(texts)}
    assert len(set(prints.values())) == len(prints)
    turned = spark.createDataFrame([(1, "a b\nc d"), (2, "c d\na b")], "doc_id long, text string")
    assert len({r.fingerprint for r in fingerprint_documents(turned).collect()}) == 1
    assert fingerprint_documents(turned.limit(0)).count() == 0


def test_cells_stay_even(spark):
    ids = [*range(2000), 10**12, *[5] * 1500, *[None] * 300]
    docs = spark.createDataFrame([(i, "same" if k % 2 else f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    sizes = [r["count"] for r in in_cells(docs, rows_per_cell=100).groupBy("cell").count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) <= 200 and len(sizes) >= len(ids) / 100
    assert fingerprint_documents(docs).count() == len(ids)


def test_likeness_of_copies_with_a_word_more_or_less(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = [words, [*words[:3], "new", *words[3:]], words[1:], [f"v{k}" for k in range(300)]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    near = {r.doc_id: r.near_next for r in fingerprint_documents(docs).collect()}
    assert near[0] > 0.9 and near[1] > 0.9
    assert near[2] < 0.5 and near[3] < 0.5


def test_lanes_count_the_bits_of_all_runs(spark):
    text = " ".join(f"w{k % 700}" for k in range(1000)) + "\n\n two  words\n"
    got = spark.createDataFrame([(text,)], "text string").select(word_runs(F.col("text")).alias("runs"), fingerprint(F.col("text")).alias("print"))
    row = got.withColumn("lanes", signed_lanes(F.col("print"))).first()
    assert len(row.runs) == 997
    bits = [sum(1 if h >> b & 1 else -1 for h in row.runs) for b in range(64)]
    assert sorted(row.lanes) == sorted(bits)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(spark, rows):
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, DOCS), max_bits=8).collect()}
    prints = [plain_simhash(r[1]) for r in rows]
    assert [found[r[0]].fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [found[r[0]].component_id for r in rows] == [7 * g for g in components(prints, 8)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_pipeline_keeps_documents_without_an_id_of_their_own(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(200)) for _ in range(5)]
    ids = [(None, 0), (None, 1), (4, 2), (4, 3), (9, 4), (7, 4), (None, 4), (7, 4)]
    docs = spark.createDataFrame([(i, texts[k], "a") for i, k in ids], "doc_id long, text string, source string")
    kept = drop_near_duplicates(spark, docs, "")
    expected = sorted([(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (7, texts[4])], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == expected
    # The only source reaches its target with each document taken once.
    assert sorted(((r.doc_id, r.text) for r in mix_sources(spark, kept, "").collect()), key=str) == expected


def test_large_groups_lose_no_link():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 14, 6000).astype(np.uint64) * np.uint64(0x10001))
    a, b = close_pairs(prints, 3)
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 3).all()
    joined = {int(x) for x in a} | {int(x) for x in b}
    near = [(np.bitwise_count(prints ^ p) <= 3).sum() > 1 for p in prints]
    assert joined == set(np.flatnonzero(near).tolist())


def test_thresholds_add_up():
    cost, chosen = allocate(np.array([[1.0, 9, 99], [5.0, 6, 99], [50.0, 60, 99]]), 3)
    assert (cost, chosen) == (7.0, [0, 1, -1])


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    # Good text doesn't say a word twice in a row.
    good = [" ".join(w for w, _ in groupby(prose(rng, 120).split())) for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in prose(rng, 120).split()) for _ in range(40)] + ["oak " * 150] * 5
    docs = [(k, t) for k, t in enumerate([*good, *bad, None, ""])]
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(0, 345, 2)], "doc_id long, quality int")
    kept = {r.doc.doc_id for r in resample(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()}
    assert len([k for k in kept if k < 300]) >= 294
    assert len([k for k in kept if k >= 300]) <= 2


def test_personal_data(spark):
    secret = "9f3b" * 10  # made up for the test, like the addresses and numbers below
    texts = [f'mail a.b@c.example or 10.0.0.1, 300.1.1.1; token = "{secret}"', "card 4111 1111 1111 1111 or 4111111111111112, +41 44 555 01 02", None, "", "é@@x@y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.found] for r in find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("secret", secret)]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("phone", "+41 44 555 01 02")]
    assert found[2] == found[3] == found[4] == []
    clean = docs.select(redacted(F.col("text"), SpanModel(()))).collect()
    assert clean[1][0] == "card [CARD] or 4111111111111112, [PHONE]" and clean[2][0] is None


def test_main_text():
    page = """<body><div class="top-menu"><a href="/">Home</a></div><div class="entry-text"><h1>A &amp; B</h1><p>One<br>two<p>three
    </div><div class="reader-comments"><p>I agree with all of this.</p></div><script>var a = "<p>no</p>"</script></body>"""
    assert main_text(page, default_model()) == "A & B\nOne two\nthree"
    assert main_text("", default_model()) == ""
