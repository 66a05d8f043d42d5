"""Quality rules against plain counts, and on texts that should stay or go. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from hopscotch.llm.divergence import COMMON_WORDS, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = "doc_id long, text string, lang string, n_words string, spoken int"


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def prose(rng, lang, n):
    common, rare = COMMON_WORDS[lang].split(), "abcdefghijklmnoprstuvwz"
    words = [rng.choice(common) if rng.random() < 0.35 else "".join(rng.choice(rare) for _ in range(rng.randrange(3, 9))) for _ in range(n)]
    return " ".join(w.capitalize() if k % 12 == 0 else w + "." * (k % 12 == 11) for k, w in enumerate(words))


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(2)
    good = [(k, prose(rng, lang, rng.randrange(60, 500)), lang) for k, lang in enumerate(["en", "de", "fr", "es"] * 40)]
    good += [(200, prose(rng, "de", 300), None), (201, prose(rng, "en", 300), "fi")]
    bad = [re.sub(r"\w+", lambda w: w[0] + "###", good[0][1] * 2), good[4][1].upper() + "!" * 40, " | ".join(f"entry{k}" for k in range(200)), "the " * 99]
    line = prose(rng, "en", 30)
    odd = [None, "", " \n ", "a b", "a b c a b c", "é\tê\x0bx", f"{line}\n{line}\n \n \n{line} ", f"{good[8][1]} {good[8][1][:90]}", "word " * 20_000]
    odd.append(" ".join(f"w{k % 300}" for k in range(900)))  # more repeated windows than are looked up one by one
    rows = [*good, *((300 + k, t, "en") for k, t in enumerate(bad)), *((400 + k, t, "en") for k, t in enumerate(odd)), (400, None, "en")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    return rows, judge_documents(df).collect(), df


def test_counts(judged):
    rows, found, _ = judged
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert got == sorted((i, *plain_counts(t)) for i, t, _ in rows)


def test_verdicts(judged):
    _, found, _ = judged
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[k] for k in kept if k < 300)
    assert not any(kept[k] for k in kept if 300 <= k < 400)


def test_nothing_to_compare_with(judged):
    _, _, df = judged
    assert judge_documents(df.limit(0)).count() == 0
    alone = judge_documents(df.where("doc_id = 201")).first()  # in a language that isn't listed
    assert alone.kept and alone.word_distance is None
