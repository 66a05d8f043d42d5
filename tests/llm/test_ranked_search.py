"""Ranked search against scores computed one by one."""

import random
import re
from collections import Counter
from math import floor, log

from hopscotch.llm import ranked_search
from hopscotch.llm.ranked_search import StratifiedIndex, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ROWS = "doc_id long, text string, item_id long, score string"


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, queries, k):
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found_in = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(plain_terms(text))
    found = []
    for item, said in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            weight = lambda t: floor(1000 * log((2 * n_docs + 2) / (2 * found_in[t] + 1)))
            if score := sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in said if t in c):
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[:2], s[2] or 0))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return found


def test_same_as_plain_search(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(60)] + ["École", "ÉCOLE", "a-b", "x\x7fy", "日本", "Tea", "tea_cup"]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(words[: rng.choice([5, 67])]) for _ in range(n))
    docs = [(k, text(rng.choice([1, 3, 10, 80, 400]))) for k in range(500)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (7, docs[3][1]), (None, docs[3][1]), *((2000 + k, docs[4][1]) for k in range(80))]
    queries = [(k, text(rng.randrange(1, 12))) for k in range(25)] + [(3, "w1 w1 tea"), (30, None), (31, "unheard"), (None, "w2"), (32, docs[4][1])]
    df = spark.createDataFrame([(d, t, -1, "x") for d, t in docs], ROWS)
    asked = spark.createDataFrame([(-1, t, q, "x") for q, t in queries], ROWS)
    want = sorted(plain_search(docs, queries, 20), key=str)
    assert sorted((tuple(r) for r in ranked_search.ranked_search(df, asked, k=20).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "TERMS_PER_BLOCK", 60)  # several blocks of queries
    assert sorted((tuple(r) for r in ranked_search.ranked_search(df, asked, k=20).collect()), key=str) == want
    assert ranked_search.ranked_search(df.limit(0), asked).count() == 0
    assert ranked_search.ranked_search(df, asked.limit(0)).count() == 0


def test_strata_out_of_reach_are_not_visited():
    import numpy as np

    m = np.repeat(np.arange(50, 2050), 5)  # 2,000 strata of five documents, each with one posting
    size = len(m)
    index = StratifiedIndex(np.arange(size), m, np.arange(size), np.zeros(size, int), np.ones(size, int), np.array([1000]))
    visited = []
    index.doc = type("Seen", (), {"__getitem__": lambda self, at: visited.extend(at) or at})()
    ids, _ = index.search(np.array([0]), 10, np.empty(0, np.int64), np.empty(0, np.int64))
    assert ids.tolist() == list(range(10)) and len(visited) < size / 10


def test_terms():
    assert terms("Don't STOP été_9") == [b"don", b"t", b"stop", "été".encode(), b"9"]
