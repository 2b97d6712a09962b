"""Sets of five-word shingles of texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitrine.llm.text import mix, words

WIDTH = 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles in ascending order, texts one after another, and the offsets at
    which each text's begin and the last end. A text of fewer words has one shingle, the whole
    sequence; a text without words has none."""
    w = words(column)
    count = w.per_doc
    if not len(w.start):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    first = np.cumsum(count) - count
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.append(0, np.cumsum(n))
    at = np.repeat(first - offsets[:-1], n) + np.arange(offsets[-1])
    size = np.repeat(np.minimum(count, width), n)
    rolled = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = k < size
        rolled[inside] = (rolled[inside] + w.hash[at[inside] + k]) * _STEP
    rolled = mix(rolled + size.astype(np.uint64))
    sets = [np.unique(rolled[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


def overlaps(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common elements of two ascending arrays without repetitions."""
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(a, b)
    return int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))
