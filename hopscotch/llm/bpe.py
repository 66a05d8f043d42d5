"""Byte-pair encoding on ragged numpy arrays, for tokenizers that drop white space.

A text is cut at ASCII white space into pieces. White space never belongs to a
token of these tokenizers, so each distinct piece is encoded once and looked up
afterwards. The distinct pieces of a batch are merged together: their symbols
lie end to end in one array, and every round applies each sequence's
lowest-ranked pair to all sequences at the same time.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

NO_RANK = np.iinfo(np.int64).max
SLOT_BITS = 18

#: Text beyond this range is normalised and split by the tokenizer's library,
#: since Unicode tables differ between libraries.
BEYOND_SIMPLE = re.compile("[^\x00-\u012f]")


class MergeTable:
    """The merges of a vocabulary, looked up for whole arrays of symbol pairs."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end_of_word: str):
        self.size = max(vocab.values()) + 1
        self.slots = _hash_slots(np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64))
        self.made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        first_use: dict[str, int] = {}
        for rank, pair in enumerate(merges):
            for symbol in pair:
                first_use.setdefault(symbol, rank)
        #: Whether a merged symbol only takes part in later merges. Then all
        #: occurrences of a pair can be merged at once, otherwise one by one.
        self.in_order = all(first_use.get(a + b, rank + 1) > rank for rank, (a, b) in enumerate(merges))
        shown = byte_symbols()
        self.inner = np.array([vocab[c] for c in shown], dtype=np.int64)
        self.last = np.array([vocab[c + end_of_word] for c in shown], dtype=np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        out = np.full(len(wanted), NO_RANK)
        for factor, keys, ranks in self.slots:
            slot = _slot(wanted, factor)
            hit = np.flatnonzero(keys[slot] == wanted)
            out[hit] = ranks[slot[hit]]
        return out

    def encode(self, letters: np.ndarray, lengths: np.ndarray, fixed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that lie end to end in ``letters`` (bytes), and how many each has.

        No word is empty. ``fixed`` maps positions of one-byte words to the id they stand for.
        """
        ends = np.cumsum(lengths) - 1
        ids = self.inner[letters]
        ids[ends] = self.last[letters[ends]]
        ids[list(fixed)] = list(fixed.values())
        place = ends - lengths + 1  # where each unfinished word's ids go when it is done
        result, left = np.full(len(ids), -1), lengths
        while len(left):
            starts = np.cumsum(left) - left
            ranks = np.full(len(ids), NO_RANK)
            ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
            ranks[starts + left - 1] = NO_RANK
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            of = np.repeat(np.arange(len(left)), left)
            over = done[of]
            result[(place - starts)[of[over]] + np.flatnonzero(over)] = ids[over]
            at = np.flatnonzero((ranks == lowest[of]) & ~over)
            if self.in_order:
                at = at[~_overlaps(at)]
            elif len(at):
                at = at[np.concatenate(([True], np.diff(of[at]) > 0))]
            ids[at] = self.made[ranks[at]]
            keep = ~over
            keep[at + 1] = False
            left = (left - np.bincount(of[at], minlength=len(left)))[~done]
            ids, place = ids[keep], place[~done]
        used = result >= 0
        return result[used], np.add.reduceat(used, ends - lengths + 1, dtype=np.int64)


def _slot(keys: np.ndarray, factor: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)


def _hash_slots(keys: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Hash tables (factor, keys, ranks) that together hold each key once; few keys need the later ones."""
    tables, left = [], np.arange(len(keys))
    for factor in range(0x9E3779B97F4A7C15, 1 << 64, 0x1234567890ABCDE):
        slot = _slot(keys[left], factor)
        _, first = np.unique(slot, return_index=True)
        held, ranks = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, np.int64)
        held[slot[first]], ranks[slot[first]] = keys[left[first]], left[first]
        tables.append((factor, held, ranks))
        left = np.delete(left, first)
        if not len(left):
            break
    return tables


def _overlaps(at: np.ndarray) -> np.ndarray:
    """In each run of neighbouring positions (as in "aaaa"), every second one."""
    if not len(at):
        return np.zeros(0, bool)
    new_run = np.concatenate(([True], np.diff(at) != 1))
    run_start = np.maximum.accumulate(np.where(new_run, at, 0))
    return (at - run_start) % 2 == 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as Latin-1 characters stand for themselves; the others
    take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PieceEncoder:
    """Encodes pieces without ASCII white space exactly as the tokenizer's library does.

    ``remembered`` bounds the number of pieces whose ids are kept; beyond it
    the memory is emptied and pieces are encoded again.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 200_000):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            raise ValueError("this encoder needs a BPE tokenizer with an end-of-word suffix")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.table = MergeTable(model["vocab"], merges, model["end_of_word_suffix"])
        self.library = Tokenizer.from_str(tokenizer_json)
        added = spec["added_tokens"]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match the raw text as they stand")
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        parts = [self.library.encode(w, add_special_tokens=False).ids for w in ("a b\nc", "a", "b", "c")]
        if parts[0] != parts[1] + parts[2] + parts[3]:
            raise ValueError("this encoder needs a tokenizer that drops white space")
        self.split = _split_pattern(spec)
        #: The tokens by id, if decoding just joins them with spaces, as it does without a decoder.
        self.plain_tokens = None
        if not spec.get("decoder"):
            self.plain_tokens = pa.array([self.library.id_to_token(k) for k in range(self.library.get_vocab_size())], pa.string())
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def look_up(self, pieces: pa.StringArray) -> np.ndarray:
        """The position of each piece in ``starts`` and ``lengths``, valid until the next call."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return at[coded.indices.to_numpy(zero_copy_only=False)]

    def gather(self, at: np.ndarray) -> np.ndarray:
        """The ids of the looked-up pieces, end to end."""
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def _learn(self, pieces: list[str]) -> None:
        simple, other = pieces, []
        joined = "\n".join(pieces)
        if not self.split or BEYOND_SIMPLE.search(joined) or self.added_pattern.search(joined):
            simple = [p for p in pieces if self.split and not BEYOND_SIMPLE.search(p) and not self.added_pattern.search(p)]
            other = list(set(pieces).difference(simple))
            joined = "\n".join(simple)
        # A line break closes each piece; it becomes a word of one id, which is skipped below.
        words = self.split.findall(joined.lower() + "\n") if simple else []
        fixed: dict[int, int] = {}
        for text in other:
            for part in self.added_pattern.split(text):
                if part in self.added:
                    fixed[len(words)] = self.added[part]
                    words.append(" ")
                elif part:
                    words += self._library_words(part)
            words.append("\n")
        chars = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        first = np.cumsum(chars) - chars
        sizes = np.add.reduceat(widths, first, dtype=np.int64)
        at = np.cumsum(sizes) - sizes
        ids, counts = self.table.encode(
            np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), sizes, {int(at[k]): v for k, v in fixed.items()}
        )
        token_ends = np.cumsum(counts)
        breaks = token_ends[points[first] == 10]
        starts = np.concatenate(([0], breaks[:-1]))
        base = len(self.lengths)
        self.known.update((piece, base + k) for k, piece in enumerate(simple + other))
        self.starts = np.concatenate((self.starts, starts + len(self.ids)))
        self.lengths = np.concatenate((self.lengths, breaks - 1 - starts))
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))

    def _library_words(self, text: str) -> list[str]:
        """The pre-tokens as the library makes them, back from byte symbols to text."""
        back = symbol_bytes()
        shown = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(back[c] for c in word).decode("utf-8") for word, _ in shown]


def _split_pattern(spec: dict) -> re.Pattern | None:
    """The pre-tokenizer's pattern for simple text, if it is the one known here, or a line break."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    known = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    if len(steps) != 2 or steps[0].get("pattern", {}).get("Regex") != known or not steps[0].get("invert"):
        return None
    letters = "".join(c for c in map(chr, range(0x130)) if c.isalpha())
    numbers = "".join(c for c in map(chr, range(0x130)) if c.isnumeric())
    spaces = " \t-\r\x85\xa0"
    return re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{spaces}{letters}{numbers}]+")


@lru_cache(maxsize=1)
def symbol_bytes() -> dict[str, int]:
    return {c: b for b, c in enumerate(byte_symbols())}


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    return PieceEncoder(tokenizer_json)
