"""Quality rules for documents, by how far a text is from its language.

Two histograms describe a text: how its bytes spread over classes such as capitals,
digits and symbols, and how often it says each of the most common words of its language.
Both are compared with those of the whole corpus in that language, by Jensen-Shannon
distance. Navigation lists, shouting, texts cut up by symbols and endless repetition are
all far from it. A short text is far from anything by chance, so it may be farther away
the fewer words it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Characters counted one by one. White space, parts of characters beyond ASCII and all others are three more classes.
CLASSES = {"capitals": "[A-Z]", "digits": "[0-9]", "punctuation": "[.,;:!?'\"()-]", "n_symbols": "[#*$%&|<>]"}
#: Words that any longer text of a language says often.
COMMON_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and as at be by for from in is it of on or that the this to was with",
    "es": "a con de del el en es la las los no para por que se su un una y",
    "fr": "à dans de des du en est et il la le les ne pour que qui sur un une",
}
#: Each text adds its shares to the reference in whole steps, so sums don't depend on their order.
STEPS = 1_000_000
FEW = 16


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, n: s + n)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    return bound(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_)))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has more than once.

    Windows are compared by a hash of 64 bits. Most texts repeat none, as the number of distinct hashes
    shows, and others only a few, which are looked up. With more of them, the hashes are sorted with
    their places, so that equal ones meet as neighbours.
    """
    hashes = lambda h: F.transform(h, lambda x, at: F.xxhash64(x, F.get(h, at + 1), F.get(h, at + 2)))
    windows = F.slice(bound(F.transform(words, lambda w: F.xxhash64(w)), hashes), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    places = lambda all_: F.transform(all_, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
    covered = lambda found: F.size(F.array_distinct(F.flatten(F.transform(found, lambda w: F.sequence(w["at"], w["at"] + 2)))))
    twice = lambda ordered: F.array_distinct(F.filter(ordered, lambda h, at: F.coalesce(h == F.get(ordered, at - 1), F.lit(False))))

    def neighbours(ordered: Column) -> Column:
        same = lambda w, at: F.coalesce(F.get(ordered, at)["hash"] == w["hash"], F.lit(False))
        return F.filter(ordered, lambda w, at: same(w, at - 1) | same(w, at + 1))

    def count(all_: Column) -> Column:
        few = lambda again: F.filter(places(all_), lambda w: F.array_contains(again, w["hash"]))
        looked_up = lambda again: F.when(F.size(again) <= FEW, covered(few(again))).otherwise(covered(bound(F.sort_array(places(all_)), neighbours)))
        return F.when(F.size(F.array_distinct(all_)) == F.size(all_), 0).otherwise(bound(bound(F.sort_array(all_), twice), looked_up))

    return bound(windows, count)


def common_word_counts(words: Column, language: str) -> Column:
    """How often each common word of ``language`` is among ``words``, capitalised or not, and how many others there are."""
    listed = COMMON_WORDS[language].split()
    spelt = [*listed, *(w.capitalize() for w in listed)]
    said = F.transform(F.filter(words, lambda w: w.isin(spelt)), lambda w: F.lower(w))
    each = lambda found: F.transform(F.array(*map(F.lit, listed)), lambda word: F.size(F.filter(found, lambda w: w == word)).cast("long"))
    return bound(bound(said, each), lambda counts: F.concat(counts, F.array(F.size(words) - total(counts))))


def describe(docs: DataFrame) -> DataFrame:
    """The counts that the rules need of each text.

    ``classes`` counts its bytes by class. ``spoken`` counts its common words: those of its own
    language if that is listed, else those of every listed one.
    """
    words, text = F.col("words"), F.col("text")
    entry = lambda language: F.struct(F.lit(language).alias("language"), common_word_counts(words, language).alias("counts"))
    spoken = F.array(*map(entry, COMMON_WORDS))
    for language in COMMON_WORDS:
        spoken = F.when(F.col("lang") == language, F.array(entry(language))).otherwise(spoken)
    counted = docs.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).select(
        "doc_id", "lang",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words"),
        spoken.alias("spoken"),
        *[F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in CLASSES.items()],
        F.length(text).cast("long").alias("n_chars"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    listed = [*map(F.col, CLASSES), F.col("n_chars") - F.col("word_chars"), F.col("n_bytes") - F.col("n_chars")]
    return counted.withColumn("classes", F.array(*listed, F.col("n_bytes") - sum(listed[1:], listed[0])))


def shares(counts: Column) -> Column:
    return bound(F.greatest(total(counts), F.lit(1)).cast("double"), lambda all_: F.transform(counts, lambda n: n / all_))


def language_references(described: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Average shares of ``words`` and of ``classes`` over all ``described`` texts of each listed language."""
    in_steps = lambda counts: F.transform(shares(counts), lambda x: F.floor(x * STEPS))
    parts = {"words": F.get("spoken", F.lit(0))["counts"], "classes": F.col("classes")}
    known = described.where(F.col("lang").isin(*COMMON_WORDS))
    found: dict[str, dict[str, list[float]]] = {}
    for part, counts in parts.items():
        places = known.select("lang", F.posexplode(in_steps(counts)).alias("place", "steps"))
        summed = places.groupBy("lang", "place").agg(F.sum("steps").alias("steps")).orderBy("lang", "place").collect()
        for language in {row.lang for row in summed}:
            steps = [row.steps for row in summed if row.lang == language]
            found.setdefault(language, {})[part] = [s / max(1, sum(steps)) for s in steps]
    return found


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence of two lists of shares, from 0 to 1: the square of their distance."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda s, t: s + t) / 2


def judge_documents(
    docs: DataFrame,
    max_word_distance: float = 0.2,
    max_class_distance: float = 0.16,
    slack: float = 0.45,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Which documents to keep, with the figures that decide it; one row per input row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them in three-word windows
    that occur again in the text. Others are ``kept`` if both distances from their language are small enough:
    a squared distance may exceed the squared maximum by ``slack`` for each share compared beyond the first, over the number of words.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are not read. A null text has no words. A text whose
    language is null or not in ``COMMON_WORDS`` is compared with all of those and the nearest counts. If no text of any listed
    language is long enough to compare with, only the base rules decide. Distances are null where nothing was compared.
    """
    described = stored(describe(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")), "described-texts")
    references = language_references(described.where(F.col("n_words") >= min_words))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))

    def apart(spoken: Column) -> Column:
        """Both divergences from the language of ``spoken`` and the number of words compared; null without a reference."""
        distance = F.lit(None)
        for language, parts in references.items():
            words, classes = (F.array(*map(F.lit, parts[part])) for part in ("words", "classes"))
            compared = F.struct(
                divergence(shares(spoken["counts"]), words).alias("words"),
                divergence(shares(F.col("classes")), classes).alias("classes"),
                F.lit(len(parts["words"])).alias("compared"),
            )
            distance = F.when(spoken["language"] == language, compared).otherwise(distance)
        return distance

    nothing = F.lit(None).cast("struct<words: double, classes: double, compared: int>")
    nearest = F.when(~F.col("base_failed"), F.array_min(F.transform("spoken", apart))) if references else nothing
    allowed = lambda most, compared: most**2 + slack * (compared - 1) / F.col("n_words")
    near = (F.col("apart.words") <= allowed(max_word_distance, F.col("apart.compared"))) & (
        F.col("apart.classes") <= allowed(max_class_distance, F.size("classes"))
    )
    return described.withColumn("base_failed", failed).withColumn("apart", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"),
        F.sqrt(F.abs("apart.words")).alias("word_distance"),
        F.sqrt(F.abs("apart.classes")).alias("class_distance"),
    )
