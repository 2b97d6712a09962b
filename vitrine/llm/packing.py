"""Packing documents into sequences of a fixed number of tokens, with as few sequences as it can.

Every task packs its pieces as they come, by best fit with a bounded number of open sequences: a piece
goes where the least space is left after it, and if it fits nowhere while all are open, the fullest
closes. Open sequences are counted by their free space, and the bits of one number tell which free spaces
occur, so that the best fit is the lowest set bit from the piece's length on.

What is still open when a task ends would waste space. These sequences, few for each task, are packed
again as pieces of their own, in fewer and fewer tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vitrine.llm.bpe import byte_level_definition, codec
from vitrine.llm.tables import read, written
from vitrine.llm.text import slices

OPEN = 1024
#: Open sequences left by earlier tasks that one task of the next round takes, in units of OPEN.
MERGED = 16


class Shelf:
    """Up to `most` open sequences of `capacity` tokens, numbered from `first`."""

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by free space
        self.occurring = 0  # bit f: some open sequence has f tokens free
        self.count = 0

    def _take(self, free: int) -> int:
        taken = self.bins[free].pop()
        if not self.bins[free]:
            self.occurring ^= 1 << free
        self.count -= 1
        return taken

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of `size` tokens, and its offset there."""
        fitting = self.occurring >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.occurring & -self.occurring).bit_length() - 1)
            chosen, free = self.next, self.capacity
            self.next += 1
        left = free - size
        if left:
            self.bins[left].append(chosen)
            self.occurring |= 1 << left
            self.count += 1
        return chosen, self.capacity - free

    def place_all(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of many pieces. Of each OPEN in a row the longest go first, which leaves less space free."""
        chosen, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int32)
        for at in range(0, len(sizes), OPEN):
            for i in (at + np.argsort(-sizes[at : at + OPEN], kind="stable")).tolist():
                chosen[i], offset[i] = self.place(int(sizes[i]))
        return chosen, offset

    def still_open(self) -> list[tuple[int, int]]:
        """Each open sequence with the tokens it holds."""
        return [(b, self.capacity - free) for free, bins in enumerate(self.bins) for b in bins]


def _packed(items: DataFrame, size: str, capacity: int, step: int) -> DataFrame:
    """`row` (all columns of `items`), `bin` and `offset`; and one row for each sequence left open, whose
    `row` is null and whose `offset` is the number of its tokens."""
    rows = items.select(F.struct("*").alias("row"), F.col(size).cast("long").alias("size"))
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("bin", LongType()), StructField("offset", IntegerType())])
    types = to_arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf = Shelf(capacity, OPEN, step << 58 | TaskContext.get().partitionId() << 32)
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            if len(sizes) and sizes.max() > capacity:
                raise ValueError(f"a piece of {sizes.max()} tokens is longer than a sequence")
            chosen, offset = shelf.place_all(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen), pa.array(offset)], ["row", "bin", "offset"])
        left = shelf.still_open()
        columns = [pa.nulls(len(left), types.field("row").type), pa.array([b for b, _ in left], pa.int64()), pa.array([n for _, n in left], pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "bin", "offset"])

    return written(rows.mapInArrow(place, schema), "packed")


def pack(items: DataFrame, size: str, capacity: int) -> DataFrame:
    """`items` with `sequence_id` and `offset`: rows with one id lie side by side from offset 0 on and
    take up `capacity` at most, by their column `size`. Each row is placed for itself, repeated ones too. A size above
    `capacity` is an error; a null one too."""
    packed = _packed(items, size, capacity, 0)
    places = packed.filter("row is not null")
    left = packed.filter("row is null").select("bin", F.col("offset").alias("held"))
    moved, step = None, 0
    while True:
        step += 1
        tasks = -(-left.count() // (OPEN * MERGED))
        again = _packed(left.repartition(max(1, tasks)), "held", capacity, step)
        to = again.filter("row is not null").select(F.col("row.bin").alias("old"), F.col("bin").alias("new"), F.col("offset").alias("shift"))
        if moved is None:
            moved = to
        else:
            later = to.select(F.col("old").alias("new"), F.col("new").alias("newer"), F.col("shift").alias("more"))
            moved = written(moved.join(later, "new", "left").select(
                "old", F.coalesce("newer", "new").alias("new"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            ), "moved")
        if tasks <= 1:
            break
        left = again.filter("row is null").select("bin", F.col("offset").alias("held"))
    found = places.join(moved, F.col("bin") == F.col("old"), "left")
    given = [c for c in items.columns if c not in ("sequence_id", "offset")]
    return found.select(
        *[F.col("row")[c].alias(c) for c in given], F.coalesce("new", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).cast("long").alias("offset"),
    )


def token_pieces(docs: DataFrame, definition: str, capacity: int, end: int, key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Every document's ids, closed by the id `end`, in pieces of `capacity` at most: `key`, `piece` (from 0),
    `start` (ids before it), `length`, `ids_crc32` (of the ids as little-endian 32-bit numbers) and `ids` (null
    unless `with_ids`). Only a longer document is cut; its first piece takes what is left over.

    A null text counts as empty, so that its only id is `end`. Rows with equal keys are cut each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = ["key", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(shared.value).encoding.encode_to_numpy
        for batch in batches:
            for part, column in slices(batch):
                out = []
                for i, t in enumerate(column.to_pylist()):
                    ids = np.append(encode(t, allowed_special="all"), end).astype("<u4")
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for piece, stop in enumerate(ends):
                        start = max(0, stop - capacity) if piece else 0
                        cut_out = ids[start:stop]
                        out.append((i, piece, start, stop - start, zlib.crc32(cut_out.tobytes()), cut_out.astype(np.int32) if with_ids else None))
                row, *columns = zip(*out, strict=True)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                keys = part.column(0).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns, kinds)], names)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>").withColumnRenamed("key", key)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, each document closed by the id 2."""
    pieces = token_pieces(read(spark, folder, "documents"), byte_level_definition(), 1024, 2, with_ids=False).drop("ids")
    return pack(pieces, "length", 1024)
