"""Words of a whole Arrow column at once, as numpy arrays over its UTF-8 bytes.

The text operators work on millions of words per task. Python strings per word would dominate
their cost, so words are found and hashed directly in the column's byte buffer: a word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[list(SPACES)] = 0
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept between calls while not too long."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """Words of some texts: first and past-the-end byte, number of the text, 64-bit hash of the
    word with A-Z in lower case. `data` holds the texts' bytes, `bounds` where each text starts."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray

    @property
    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=len(self.bounds) - 1)


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large_string array with empty text in place of null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a `text_column` and the offsets at which each starts and the last ends."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in runs of rows whose texts hold about `limit` bytes (a longer text stands alone),
    each with its text column, so that working arrays stay small however long the texts are."""
    column = text_column(batch.column(batch.schema.names.index(text)))
    _, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first), column.slice(first, last - first)
        first = last
    del column
    pa.default_memory_pool().release_unused()


def words(column: pa.Array) -> Words:
    """All words of a `text_column`."""
    data, bounds = text_bytes(column)
    space = IS_SPACE[data]
    first = np.ones(len(data) + 1, bool)  # a word may start here: after white space or at a text's start
    first[1:] = space
    first[bounds] = True
    start = np.flatnonzero(~space & first[:-1])
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, bounds, none, none, none, none.astype(np.uint64))
    stop = np.ones(len(data), bool)
    stop[:-1] = space[1:]
    inner = bounds[(bounds > 0) & (bounds <= len(data))]
    stop[inner - 1] = True
    end = np.flatnonzero(~space & stop) + 1
    doc = np.searchsorted(bounds, start, "right") - 1
    return Words(data, bounds, start, end, doc, _hashes(data, start))


def _hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next, white space left out."""
    values = _BYTE_VALUES[LOWER[data]] * _power(_BASE, len(data))
    return mix(np.add.reduceat(values, start) * _power(_BASE_INVERSE, len(data))[start])


def split_unspaced(w: Words) -> Words:
    """`w` with every character of a script that puts no spaces between words as a word of its own:
    Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese."""
    lead = np.flatnonzero(w.data >= 0xE0)
    if not len(lead):
        return w
    first, second = w.data[lead], np.append(w.data, np.uint8(0))[lead + 1]
    south = (first == 0xE0) & (second >= 0xB8) | (first == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    east = (first >= 0xE3) & (first <= 0xE9) | (first == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
    lead = lead[south | east]
    if not len(lead):
        return w
    cuts = np.union1d(lead, lead + np.where(w.data[lead] == 0xF0, 4, 3))
    owner = np.searchsorted(w.start, cuts, "right") - 1
    start = np.union1d(w.start, cuts[cuts < w.end[owner]])
    owner = np.searchsorted(w.start, start, "right") - 1
    end = np.minimum(w.end[owner], np.append(start[1:], len(w.data)))
    return Words(w.data, w.bounds, start, end, w.doc[owner], _hashes(w.data, start))


def affix_hash(w: Words, n: int, last: bool) -> np.ndarray:
    """Hash of each word's first (or last) `n` bytes, A-Z in lower case; shorter words count whole."""
    out = np.full(len(w.start), (2 * n + last) * 0x51ED27, np.uint64)
    low = LOWER
    for k in range(n):
        at = w.end - 1 - k if last else w.start + k
        inside = (at >= w.start) & (at < w.end)
        value = np.where(inside, low[w.data[np.where(inside, at, w.start)]], 0).astype(np.uint64)
        out = (out + value + np.uint64(1)) * np.uint64(_BASE)
    return mix(out)


def sums(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Sum of `values` for each of `n` texts."""
    return np.bincount(doc, weights=values, minlength=n)
