"""Benchmark items that leaked into documents, found by embedding edit distance into Hamming distance.

The CGK embedding walks through a text and writes down, at every step, the character it stands on; a
random bit that depends on the step and the character says whether it moves on. Two texts that differ
in a few edits fall into step again after each. A walk begins at every character; what it writes down
at some of its steps is a key. Even where every fourth character is edited, some walks of an item
and of its copy share a key. An alignment of the characters around it shows whether it met by chance,
and then the exact edit distance between the whole item and the best fitting part decides.

Items with too few characters for that are also found as they are, character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.tables import read
from vitrine.llm.text import IS_SPACE, LOWER, mix, slices, text_bytes, text_column

#: Steps of each walk, and those whose character is left out of its key.
STEPS = 16
SKIPPED = ((5, 11), (8, 13), (4, 10))
#: Walks of an item that see fewer characters make no key: too much other text shares them. Short items
#: have few walks and so may use more of them.
SEEN, SEEN_SHORT = 8, 5
#: Characters aligned around a shared key, how far the copy may be shifted there, and the edits allowed.
PIECE, SHIFT, PIECE_EDITS = 64, 16, 0.375
#: Shorter items are also looked up as they are.
SHORT = 64
ITEMS_AT_ONCE = 5_000
BLOCK, CHUNK = 1 << 15, 1 << 13
_STEP = np.uint32(0x9E3779B1)


@dataclass
class Characters:
    """Characters of some texts, A-Z in lower case and white space as one space: a code and a 32-bit
    hash of each, and where each text starts."""

    code: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def characters(column: pa.Array) -> Characters:
    """All characters of a `text_column`."""
    raw, bounds = text_bytes(column)
    data, space = LOWER[raw], IS_SPACE[raw]
    data[space] = 32
    keep = (data & 0xC0) != 0x80
    keep[1:] &= ~(space[1:] & space[:-1])
    padded = np.append(data, np.zeros(3, np.uint8))
    at = np.flatnonzero(keep)
    code = data[at].astype(np.uint32)
    wide = np.flatnonzero(code >= 0xC0)
    more = np.ones(len(wide), bool)
    for k in (1, 2, 3):
        following = padded[at[wide] + k]
        more &= (following & 0xC0) == 0x80
        code[wide] |= np.where(more, following, 0).astype(np.uint32) << np.uint32(8 * k)
    hashed = (code + np.uint32(1)) * np.uint32(0x85EBCA6B)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0xC2B2AE35)
    hashed ^= hashed >> np.uint32(13)
    return Characters(code, hashed, np.searchsorted(at, bounds))


def embedding_keys(hashed: np.ndarray, walk: int) -> np.ndarray:
    """Key of the walk that begins at each character. The last step is taken first: what a walk writes
    down from some step on depends only on that step and on where it stands."""
    if len(hashed) > BLOCK + STEPS:  # in blocks that stay in the processor's cache
        parts = [embedding_keys(hashed[a : a + BLOCK + STEPS], walk)[:BLOCK] for a in range(0, len(hashed), BLOCK)]
        return np.concatenate(parts)
    hashed = hashed * np.uint32(2 * walk + 1)
    bits = hashed ^ (hashed >> np.uint32(14))
    key = np.zeros(len(hashed) + 1, np.uint32)
    for step in range(STEPS - 1, -1, -1):
        moves = -(bits >> np.uint32(step) & np.uint32(1))  # all bits set, or none
        ahead = (key[1:] ^ key[:-1]) & moves
        ahead ^= key[:-1]
        if step not in SKIPPED[walk]:
            ahead *= _STEP
            ahead += hashed
        key[:-1] = ahead
    key ^= key >> np.uint32(15)
    return key[:-1] * np.uint32(0x2C1B3C6D) + np.uint32(walk)


def _seen(hashed: np.ndarray, walk: int) -> np.ndarray:
    """Number of characters that the walk from each character stands on."""
    hashed = hashed * np.uint32(2 * walk + 1)
    bits = hashed ^ (hashed >> np.uint32(14))
    last = np.arange(len(hashed) + 1)
    for step in range(STEPS - 2, -1, -1):
        last[:-1] = np.where((bits & np.uint32(1 << step)) != 0, last[1:], last[:-1])
    return last[:-1] - np.arange(len(hashed)) + 1


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """Least number of insertions, deletions and replacements that turn `item` into a part of `text`.
    Differences between neighbours in a column of the distance table are kept as bits (Myers)."""
    size = len(item)
    places: dict[int, int] = {}
    for i, c in enumerate(item.tolist()):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, distance, best = full, 0, size, size
    for c in text.tolist():
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        best = min(best, distance)
        more, less, equal = more << 1 & full, less << 1 & full, equal | down
        up, down = less | (full & ~(equal | more)), more & equal
    return best


@dataclass
class Items:
    """Benchmark items ready for look-up, their characters all in a row.

    `keys` are those of their walks in ascending order, `begin` the character at which each walk
    begins. For alignment, characters are in 64 classes, and `piece_bits` says for each piece and class
    which of the piece's characters are of it. `exact` has the short items' digests by their length.
    """

    ids: list
    code: np.ndarray
    start: np.ndarray
    size: np.ndarray
    keys: np.ndarray
    begin: np.ndarray
    flags: np.ndarray
    classes: np.ndarray
    first_piece: np.ndarray
    piece_start: np.ndarray
    piece_size: np.ndarray
    piece_bits: np.ndarray
    exact: dict[int, tuple[np.ndarray, np.ndarray]]


def _digests(hashed: np.ndarray, size: int) -> np.ndarray:
    """Digest of the `size` characters from each one on that has as many."""
    out, done = np.zeros(max(0, len(hashed) - size + 1), np.uint64), 0
    power, width = mix(hashed.astype(np.uint64)), 1
    while width <= size:  # `power` digests `width` characters, a power of two
        if size & width:
            out = mix(out + power[done : done + len(out)])
            done += width
        power = mix(power[: len(power) - width] * np.uint64(3) + power[width:]) if len(power) > width else power[:0]
        width *= 2
    return out


def prepare(ids: list, texts: list[str | None]) -> Items:
    plain = [b" ".join((t or "").encode("utf-8", "replace").split()).decode("utf-8", "replace") for t in texts]
    ids, plain = [i for i, t in zip(ids, plain, strict=True) if t], [t for t in plain if t]
    c = characters(text_column(pa.array([t + "\0" for t in plain], pa.string())))
    start, size = c.bounds[:-1], np.diff(c.bounds) - 1
    ends = start + size
    c.hash[ends] = 0x5BD1E995
    item = np.repeat(np.arange(len(plain)), size + 1)
    keys, begin = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for walk in range(len(SKIPPED)):
        seen = _seen(c.hash, walk)
        at = np.flatnonzero((seen >= np.where(size < SHORT, SEEN_SHORT, SEEN)[item]) & (np.arange(len(item)) + seen <= ends[item]))
        keys.append(embedding_keys(c.hash, walk)[at])
        begin.append(at)
    keys, begin = np.concatenate(keys), np.concatenate(begin)
    order = np.argsort(keys, kind="stable")
    flags = np.zeros(1 << 22, bool)
    flags[keys >> np.uint32(10)] = True
    # The most frequent characters have a class each, the others share one; class 0 is in no item.
    classes = np.zeros(1 << 16, np.uint8)
    found, n = np.unique(c.hash >> np.uint32(16), return_counts=True)
    classes[found[np.argsort(-n, kind="stable")]] = np.minimum(np.arange(len(found)) + 1, 63)
    pieces = np.maximum(0, -(-(size - PIECE) // (PIECE // 2))) + 1
    first_piece = np.append(0, np.cumsum(pieces))
    of = np.repeat(np.arange(len(plain)), pieces)
    shift = np.minimum((np.arange(len(of)) - first_piece[of]) * (PIECE // 2), np.maximum(size[of] - PIECE, 0))
    piece_start, piece_size = start[of] + shift, np.minimum(size[of], PIECE)
    # A shorter piece stands in the upper bits; those below it match everything.
    free = (PIECE - piece_size).astype(np.uint64)
    bits = np.repeat(((np.uint64(1) << free) - np.uint64(1))[:, None], 64, axis=1)
    kind = classes[c.hash >> np.uint32(16)]
    for k in range(PIECE):
        some = np.flatnonzero(k < piece_size)
        bits[some, kind[piece_start[some] + k]] |= np.uint64(1) << (free[some] + np.uint64(k))
    exact = {}
    for length in np.unique(size[size < SHORT]).tolist():
        these = np.flatnonzero(size == length)
        digests = _digests(c.hash, length)[start[these]]
        by = np.argsort(digests)
        exact[length] = digests[by], these[by]
    return Items(ids, c.code, start, size, keys[order], begin[order], flags, classes, first_piece, piece_start, piece_size, bits.ravel(), exact)


def _met(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of places in `wanted` and in the ordered `keys` that hold the same key."""
    low = np.searchsorted(keys, wanted, "left")
    some = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == wanted) if len(keys) else np.zeros(0, np.int64)
    low = low[some]
    size = np.searchsorted(keys, wanted[some], "right") - low
    return np.repeat(some, size), np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


def _piece_edits(kind: np.ndarray, begin: np.ndarray, piece: np.ndarray, items: Items, steps: int) -> np.ndarray:
    """Edit distance between each piece and the best fitting part of the `steps` characters from `begin`
    on, for all pairs at once; characters of one class count as equal."""
    size = items.piece_size[piece]
    up = ~((np.uint64(1) << (PIECE - size).astype(np.uint64)) - np.uint64(1))
    down = np.zeros(len(piece), np.uint64)
    distance, best, row = size.astype(np.uint64), size.astype(np.uint64), piece * 64
    text = kind[np.arange(steps)[:, None] + begin] + row
    one, top = np.uint64(1), np.uint64(63)
    across, more, less, bit = (np.empty_like(up) for _ in range(4))
    for signs in text:
        equal = items.piece_bits[signs]
        np.bitwise_and(equal, up, out=across)
        across += up
        across ^= up
        across |= equal
        np.bitwise_and(up, across, out=less)
        np.bitwise_or(across, up, out=more)
        np.invert(more, out=more)
        more |= down
        distance += np.right_shift(more, top, out=bit)
        distance -= np.right_shift(less, top, out=bit)
        np.minimum(best, distance, out=best)
        equal |= down
        more <<= one
        less <<= one
        np.bitwise_or(equal, more, out=up)
        np.invert(up, out=up)
        up |= less
        np.bitwise_and(more, equal, out=down)
    return best


def _candidates(c: Characters, items: Items) -> np.ndarray:
    """Text number, item number and character at which the item may begin, in steps of `SHIFT`, for all
    shared keys around which the characters can be aligned."""
    met = []
    for walk in range(len(SKIPPED)):
        keys = embedding_keys(c.hash, walk)
        at = np.flatnonzero(items.flags[keys >> np.uint32(10)])
        of, match = _met(items.keys, keys[at])
        begin, at = items.begin[match], at[of]
        item = np.searchsorted(items.start, begin, "right") - 1
        first, last = items.first_piece[item], items.first_piece[item + 1] - 1
        piece = np.clip(first + (begin - items.start[item] - PIECE // 4) // (PIECE // 2), first, last)
        met.append(piece << 36 | (at - begin + items.piece_start[piece] + PIECE + 4) // 8)
    met = np.sort(np.concatenate(met))
    met = met[np.append(True, met[1:] != met[:-1])] if len(met) else met
    piece, place = met >> 36, (met & (1 << 36) - 1) * 8 - PIECE
    steps = PIECE + 2 * SHIFT + 8
    kind = np.concatenate([np.zeros(PIECE + SHIFT + 4, np.uint8), items.classes[c.hash >> np.uint32(16)], np.zeros(steps + PIECE, np.uint8)])
    near = [np.zeros(0, bool)]
    for a in range(0, len(piece), CHUNK):
        part = piece[a : a + CHUNK]
        edits = _piece_edits(kind, place[a : a + CHUNK] + PIECE, part, items, steps)
        near.append(edits <= PIECE_EDITS * items.piece_size[part])
    near = np.concatenate(near)
    piece, place = piece[near], place[near]
    item = np.searchsorted(items.first_piece, piece, "right") - 1
    doc = np.searchsorted(c.bounds, np.clip(place + items.piece_size[piece] // 2, 0, len(c.code) - 1), "right") - 1
    begin = place - (items.piece_start[piece] - items.start[item])
    return np.unique(np.stack([doc, item, begin // SHIFT * SHIFT], axis=1), axis=0)


def _exact(c: Characters, items: Items) -> Iterator[tuple[int, int]]:
    """Text number and item number for each short item that stands in a text as it is, not within a
    longer word. Signs of scripts without spaces between words need none around them."""
    if not items.exact:
        return
    letter = np.isin(c.code, [*range(48, 58), *range(97, 123)]) | ((c.code & 0xFF >= 0xC3) & (c.code & 0xFF < 0xE0))
    joined = np.append(False, letter[1:] & letter[:-1])
    joined[c.bounds[:-1][c.bounds[:-1] < len(joined)]] = False
    joined = np.append(joined, False)
    for length, (digests, item) in items.exact.items():
        found = _digests(c.hash, length)
        at = np.flatnonzero(np.isin(found, digests))
        doc = np.searchsorted(c.bounds, at, "right") - 1
        whole = (at + length <= c.bounds[doc + 1]) & ~joined[at] & ~joined[at + length]
        of, match = _met(digests, found[at[whole]])
        yield from set(zip(doc[whole][of].tolist(), item[match].tolist(), strict=True))


def leaks_in(column: pa.Array, items: Items, max_distance: float) -> list[tuple[int, int, float]]:
    """Text number, item number and edit distance per character of the item, for each leak."""
    c = characters(column)
    if not len(c.code) or not len(items.ids):
        return []
    best = dict.fromkeys(_exact(c, items), 0.0)
    for doc, item, begin in _candidates(c, items).tolist():
        if best.get((doc, item)) == 0:
            continue
        size = int(items.size[item])
        slack = int(max_distance * size) + SHIFT
        text = c.code[max(c.bounds[doc], begin - slack) : min(c.bounds[doc + 1], begin + size + slack + SHIFT)]
        distance = edit_distance_within(items.code[items.start[item] : items.start[item] + size], text) / size
        if distance <= max_distance:
            best[doc, item] = min(distance, best.get((doc, item), 1.0))
    return [(doc, item, distance) for (doc, item), distance in best.items()]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", max_distance: float = 0.25
) -> DataFrame:
    """Returns `key`, `item_id` and `distance` for each document and item (`item_id`, `text`) such that
    some part of the document is within `max_distance` edits per character of the item; upper and
    lower case of A-Z and the kind of white space don't count.

    Null and empty texts leak nothing. Repeated rows give repeated results. Items of any length are found
    where they stand as they are; an edited one is found if it shares a key, so a few that are short and
    close to `max_distance` stay unfound. The items are the query set: they are looked up in blocks
    of 5,000, one pass over the documents each, so what is sent to the tasks is bounded.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"key {kinds[0]}, item_id {kinds[1]}, distance double"
    out = spark.createDataFrame([], schema)
    block: list = []

    def search(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, column in slices(batch):
                    leaks = leaks_in(column, shared.value, max_distance)
                    at = pa.array([x[0] for x in leaks], pa.int64())
                    ids = pa.array([shared.value.ids[x[1]] for x in leaks], ids_type)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(at), ids, pa.array([x[2] for x in leaks], pa.float64())], ["key", "item_id", "distance"])

        return rows.mapInArrow(found, schema)

    ids_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            out = out.unionByName(search(prepare([r[0] for r in block], [r[1] for r in block])))
            block = []
    if block:
        out = out.unionByName(search(prepare([r[0] for r in block], [r[1] for r in block])))
    return out.withColumnRenamed("key", key)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, word for word or edited, with the item."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
