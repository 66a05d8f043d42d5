"""Arrow batches of texts, cut so that the work on one part stays small in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[pa.StringArray]:
    """Consecutive parts of ``texts`` of about ``max_bytes`` each, nulls as empty texts.

    A text longer than that is a part of its own.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end > start:
            yield pa.concat_arrays([texts.slice(start, end - start)])
