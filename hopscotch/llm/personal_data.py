"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed rules.
Credentials have no fixed form. Three labelers vote on each long string with
digits: one looks at its form, one at the name it is assigned to, one at the
context. None is reliable by itself. Expectation-maximisation over the votes of
the whole corpus estimates how far each can be trusted and how likely each
pattern of votes means a credential. A classifier of spans is trained on that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
#: Names that credentials are assigned to.
CREDENTIAL_NAMES = frozenset("apikey api_key access_key auth credential key passwd password private_key pwd secret session token".split())

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a row of digits, so the look-behind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
STRING = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*[0-9])[A-Za-z0-9_/+-]{16,}+")
ASSIGNED = re.compile(r"""([A-Za-z_-]{2,40})["']?\s{0,3}(?:=|:)\s{0,3}(["']?)$""")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the first on, without overlaps; each ``@`` is looked at once."""
    end = at = -1
    while (at := text.find("@", previous := at + 1)) >= 0:
        before = text[max(end, previous) : at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if at >= end and local and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield at - local, end


def patterned(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card and phone numbers, by start and kind."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Strings that may be credentials: start, end, the labelers' votes (1, 0 or -1 for none), and traits.

    Traits are coarse, so that the corpus holds few different combinations.
    """
    for m in STRING.finditer(text):
        value = m[0]
        digits = sum(c.isdigit() for c in value)
        letters = sum(c.isalpha() for c in value)
        name = ASSIGNED.search(text, max(0, m.start() - 50), m.start())
        known = bool(name) and name[1].lower().replace("-", "_") in CREDENTIAL_NAMES
        form = int(digits >= 4 and letters >= 4 and len(value) >= 20)
        yield (
            m.start(),
            m.end(),
            (form, int(known) if name else -1, int(bool(name and name[2]))),
            (1, form, int(letters == 0), int(len(value) >= 32), int(bool(name)), int(known), int(bool(name and name[2]))),
        )


@dataclass(frozen=True)
class SpanModel:
    """Weights of the traits of a candidate; above 0 in total it is a credential."""

    weights: tuple[float, ...]

    def accepts(self, traits: tuple[int, ...]) -> bool:
        return sum(w * t for w, t in zip(self.weights, traits, strict=False)) > 0


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes means a credential, by expectation-maximisation.

    Every labeler has a rate of being right on credentials and one on other strings, first taken as
    0.8 and held near that by a few imagined observations.
    """
    cast = votes >= 0
    right = np.full((2, votes.shape[1]), 0.8)
    share = 0.5
    for _ in range(rounds):
        yes = np.log(share) + np.where(cast, np.log(np.where(votes == 1, right[1], 1 - right[1])), 0).sum(1)
        no = np.log(1 - share) + np.where(cast, np.log(np.where(votes == 0, right[0], 1 - right[0])), 0).sum(1)
        chance = 1 / (1 + np.exp(np.clip(no - yes, -50, 50)))
        for kind, weight in ((1, chance * counts), (0, (1 - chance) * counts)):
            right[kind] = ((weight[:, None] * (votes == kind)).sum(0) + 8) / ((weight[:, None] * cast).sum(0) + 10)
        share = (chance @ counts + 1) / (counts.sum() + 2)
    return chance


def train(traits: np.ndarray, chance: np.ndarray, counts: np.ndarray, rounds: int = 500) -> SpanModel:
    """Logistic regression on the traits, with the estimated chances as labels."""
    weights, share = np.zeros(traits.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        weights += 2 * ((chance - 1 / (1 + np.exp(-traits @ weights))) * share) @ traits - 1e-4 * weights
    return SpanModel(tuple(weights.tolist()))


def fit(docs: DataFrame) -> SpanModel:
    """The span classifier, from the votes on all candidates in all texts. Without any, it accepts nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*votes, *traits] for text in batch.column(0) if text.is_valid for *_, votes, traits in candidates(text.as_py())]
            if found:
                patterns, n = np.unique(np.array(found), axis=0, return_counts=True)
                yield pa.record_batch([pa.array(patterns.tolist(), pa.list_(pa.int64())), pa.array(n)], ["pattern", "n"])

    digits = docs.select("text").where(F.col("text").rlike("[0-9]"))
    rows = digits.mapInArrow(count, "pattern array<long>, n long").groupBy("pattern").agg(F.sum("n")).orderBy("pattern").collect()
    if not rows:
        return SpanModel(())
    patterns, counts = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    return train(patterns[:, 3:].astype(float), estimate(patterns[:, :3], counts), counts)


def spans(text: str, model: SpanModel) -> list[Span]:
    """All personal data in a text: what the fixed patterns find, and credentials that don't overlap with it."""
    if not any(c in text for c in "@0123456789"):
        return []
    base = patterned(text)
    more = [(a, 4, b) for a, b, _, traits in candidates(text) if model.accepts(traits)]
    return sorted(base + [s for s in more if not any(a < s[2] and s[0] < b for a, _, b in base)])


def found(text: Column, model: SpanModel) -> Column:
    """The personal data of a text as an array of ``kind``, ``start`` and ``end`` (code points; ``end`` exclusive)."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = (spans(t.as_py() or "", model) for t in texts)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in rows], kind)

    return find(text)


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with each piece of personal data replaced by its kind, like ``[EMAIL]``; overlapping ones by the first's."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for text in (t.as_py() for t in texts):
            parts, end, covered = [], 0, 0
            for a, k, b in spans(text or "", model):
                if a >= covered:
                    parts += [text[end:a], f"[{KINDS[k].upper()}]"]
                end = covered = max(covered, b)
            out.append("".join([*parts, text[end:]]) if parts else text)
        return pa.array(out, pa.string())

    return redact(text)


def span_list(found_spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``doc_id`` and its ``found`` spans; one row per row of ``docs``. Null and empty texts have none.

    The classifier of credentials is fitted on ``docs`` unless ``model`` is given. Other columns are not read.
    """
    return docs.select("doc_id", found(F.col("text"), model or fit(docs)).alias("found"))
