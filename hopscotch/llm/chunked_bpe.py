"""BPE encoding and decoding that encodes passages shared between documents once.

Texts are cut into chunks where a rolling hash of the last bytes hits a fixed
pattern, so equal passages give equal chunks wherever they stand. A worker
keeps the ids of the chunks it has met and only encodes new ones. The joins
are then repaired: the text between the last white space before a join and the
first one after it is encoded again as one piece. Where a chunk holds no white
space, the repair runs on into the next chunk until white space ends it. No
token of the supported tokenizers crosses white space, so from there on both
sides agree exactly with an encoding of the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.bpe import PieceEncoder, encoder
from hopscotch.llm.slices import text_slices

WINDOW = 16
BLANKS = b" \t\n\r\x0b\x0c"


def chunk_bounds(data: np.ndarray, starts: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Where chunks begin in texts that lie end to end in ``data``; ``starts``: where texts begin.

    ``mean_bytes`` must be a power of two. A cut depends on the ``WINDOW`` bytes before it alone.
    """
    hashed = (np.arange(1, 257, dtype=np.uint32) * np.uint32(0x9E3779B1))[data]
    hashed ^= hashed >> np.uint32(15)
    for shift in (1, 2, 4, 8):
        hashed[shift:] = hashed[shift:] + (hashed[:-shift] << np.uint32(shift))
    cuts = np.flatnonzero((hashed >> np.uint32(8)) & np.uint32(mean_bytes - 1) == 0) + 1
    text = np.searchsorted(starts, cuts, side="right") - 1
    cuts = cuts[(cuts - starts[text] >= WINDOW) & (cuts < len(data))]
    return np.union1d(starts, cuts)


class ChunkEncoder:
    """Encodes texts by chunks and keeps the chunks' ids, up to ``max_bytes`` of them."""

    def __init__(self, pieces: PieceEncoder, mean_bytes: int = 512, max_bytes: int = 32_000_000):
        self.pieces, self.mean_bytes, self.max_bytes = pieces, mean_bytes, max_bytes
        #: Of each chunk: what stands before its first white space, the ids of what
        #: stands between that and its last white space, and the rest. Ids are None
        #: in a chunk without white space.
        self.known: dict[bytes, tuple[bytes, np.ndarray | None, bytes]] = {}
        self.held = 0

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each has."""
        data = b"".join(t.as_buffer() for t in texts)
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        full = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[full]
        bounds = chunk_bounds(np.frombuffer(data, np.uint8), starts, self.mean_bytes) if len(starts) else starts
        chunks = [data[a:b] for a, b in zip(bounds, [*bounds[1:], len(data)], strict=True)] if len(starts) else []
        self._learn(set(chunks))
        parts: list[np.ndarray | None] = []  # None where a repaired join belongs
        joins: list[bytes] = []
        ends: list[int] = []  # the number of parts up to the end of each text
        join = b""
        for chunk, last in zip(chunks, np.isin([*bounds[1:], len(data)], [*starts[1:], len(data)]), strict=True):
            head, ids, tail = self.known[chunk]
            join += head
            if ids is not None:
                joins.append(join)
                parts += [None, ids]
                join = tail
            if last:
                joins.append(join)
                parts.append(None)
                ends.append(len(parts))
                join = b""
        repaired = iter(self._encode_all(joins))
        parts = [next(repaired) if p is None else p for p in parts]
        upto = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        counts = np.zeros(len(texts), np.int64)
        counts[full] = np.diff(upto[[0, *ends]])
        return (np.concatenate(parts) if parts else np.empty(0, np.int32)), counts

    def _learn(self, chunks: set[bytes]) -> None:
        new = [c for c in chunks if c not in self.known]
        if self.held > self.max_bytes:
            self.known.clear()
            self.held, new = 0, list(chunks)
        inner, cut = [], []
        for chunk in new:
            words = chunk.split(None, 1)
            head = b"" if chunk[:1] in BLANKS else words[0]
            if len(head) == len(chunk):
                self.known[chunk] = (chunk, None, b"")
                continue
            tail = b"" if chunk[-1:] in BLANKS else chunk.rsplit(None, 1)[-1]
            inner.append(chunk[len(head) : len(chunk) - len(tail)])
            cut.append((chunk, head, tail))
        for (chunk, head, tail), ids in zip(cut, self._encode_all(inner), strict=True):
            self.known[chunk] = (head, ids.copy(), tail)
        self.held += sum(len(c) * 2 + 300 for c in new)

    def _encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        if not texts:
            return []
        pieces = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
        at = self.pieces.look_up(pieces.values)
        ids = self.pieces.gather(at)
        upto = np.concatenate(([0], np.cumsum(self.pieces.lengths[at])))[pieces.offsets.to_numpy()].tolist()
        return [ids[a:b] for a, b in zip(upto, upto[1:], strict=False)]


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder, with the chunks it has met, for all tasks of a worker process."""
    return ChunkEncoder(encoder(tokenizer_json))


def encoded(text: Column, tokenizer_json: str) -> Column:
    """The token ids of a whole text: no special tokens are added, nothing is cut or padded.

    A null or blank text has none.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known, ids, counts = chunk_encoder(tokenizer_json), [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for part in text_slices(texts):
            more, lengths = known.encode(part)
            ids.append(more)
            counts.append(lengths)
        offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))

    return encode(text)


def decoded(ids: Column, tokenizer_json: str) -> Column:
    """The text that the tokenizer's library gives for token ids, special tokens kept. Null stays null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        known = encoder(tokenizer_json)
        if known.plain_tokens is not None:
            joined = pc.binary_join(pa.ListArray.from_arrays(rows.offsets, known.plain_tokens.take(rows.values)), " ")
            return pc.if_else(rows.is_null(), None, joined)
        texts = [pa.array([], pa.string())]
        for start in range(0, len(rows), 100):
            part = [ids or [] for ids in rows.slice(start, 100).to_pylist()]
            texts.append(pa.array(known.library.decode_batch(part, skip_special_tokens=False), pa.string()))
        return pc.if_else(rows.is_null(), None, pa.concat_arrays(texts))

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, its token ``ids`` and the ``decoded`` text; one row per input row.

    Other columns of ``docs`` are not read. Repeated rows give repeated results.
    """
    ids = docs.select("doc_id", encoded(F.col("text"), tokenizer_json).alias("ids"))
    return ids.withColumn("decoded", decoded(F.col("ids"), tokenizer_json))
