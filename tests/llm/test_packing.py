"""Packed sequences: gapless, never too long, hardly more than needed. All rows are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import packing
from vitrine.llm.bpe import byte_level_definition


def check(rows, capacity, size="length"):
    """Sequences without gaps; returns how many there are."""
    found = {}
    for row in rows:
        found.setdefault(row["sequence_id"], []).append((row["offset"], row[size]))
    for places in found.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= capacity
    return len(found)


def test_documents_are_cut_and_packed(spark):
    from tokenizers import Tokenizer

    definition = byte_level_definition()
    library = Tokenizer.from_str(definition)
    r = random.Random(4)
    texts = [None, "", "a", "<|endoftext|> b", "word " * 63, "word " * 64, "the cat " * 500, *("dog é " * r.randint(0, 30) for _ in range(200))]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("offset", F.lit("x"))
    pieces = packing.token_pieces(docs, definition, 64, 2)
    rows = packing.pack(pieces, "length", 64).collect()
    found = sorted((x["doc_id"], x["piece"], x["start"], x["length"], tuple(x["ids"]), x["ids_crc32"]) for x in rows)
    expected = []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected.append((i // 2, piece, a, b - a, tuple(ids[a:b]), zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert found == sorted(expected)
    assert check(rows, 64) <= 1.05 * sum(x["length"] for x in rows) / 64 + 1


@pytest.mark.parametrize("most", [4, 1024])
def test_rounds_leave_little_space(spark, monkeypatch, most):
    monkeypatch.setattr(packing, "OPEN", most)
    monkeypatch.setattr(packing, "MERGED", 4)
    r = random.Random(6)
    items = spark.createDataFrame([(i, r.randint(1, 100)) for i in range(4000)], "id long, n int").repartition(13)
    rows = packing.pack(items, "n", 100).collect()
    assert sorted(x["id"] for x in rows) == list(range(4000))
    # Four open sequences find few good fits; what counts there is that several rounds go right.
    assert check(rows, 100, "n") <= (1.4 if most == 4 else 1.05) * sum(x["n"] for x in rows) / 100 + 1


def test_best_fit_and_closing():
    shelf = packing.Shelf(10, 2, 0)
    assert [shelf.place(n) for n in (7, 5, 3, 9, 6, 5)] == [(0, 0), (1, 0), (0, 7), (2, 0), (3, 0), (1, 5)]
    assert shelf.still_open() == [(3, 6)]


def test_nothing_and_too_long(spark):
    assert packing.pack(spark.createDataFrame([], "n int"), "n", 10).count() == 0
    with pytest.raises(Exception, match="longer than a sequence"):
        packing.pack(spark.createDataFrame([(11,)], "n int"), "n", 10)
