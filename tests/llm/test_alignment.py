"""Aligned tokens of two tokenizers against a plain walk over their bytes. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import alignment as al
from vitrine.llm.bpe import byte_level_definition

PARTS = ["a", "the ", "'s", "  ", "\n", "漢字", "é", "😀", "<|endoftext|>", "<s>", "</s>", "123", "!?", " ", "\t", "house", " unbelievably"]


def token_bytes(symbols):
    """Byte-level symbols as bytes: printable ones stand for themselves, the rest are numbered from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = iter(range(256, 512))
    table = {chr(b): b for b in plain} | {chr(next(rest)): b for b in range(256) if b not in plain}
    return bytes(table[c] for c in symbols)


def walk(text, library, model):
    """The groups of a text, found one byte position at a time."""
    if not text:
        return []
    a = [(i, len(token_bytes(library.id_to_token(i)))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in b) != (" " + text).encode():
        return []
    groups, at_a, at_b, ids_a, ids_b = [], 0, 0, [], []
    b = [(i, len(x)) for i, x in b]
    while a or b:
        if at_a <= at_b and a:
            i, n = a.pop(0)
            at_a += n
            ids_a.append(i)
        else:
            i, n = b.pop(0)
            at_b += n
            ids_b.append(i)
        if at_a == at_b:
            groups.append((ids_a, ids_b))
            ids_a, ids_b = [], []
    return groups


def test_groups_and_counts_equal_a_plain_walk(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    definition, proto = byte_level_definition(), al.piece_model()
    library, model = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=proto)
    library.encode_special_tokens = True
    r = random.Random(5)
    texts = [None, "", " ", "a▁b", "x" * 3000, "the house", "the house", *("".join(r.choice(PARTS) for _ in range(r.randint(1, 80))) for _ in range(80))]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("n_a", F.lit("x"))
    aligned = al.align_documents(docs, definition, proto)
    found = al.with_link_counts(aligned, al.link_counts(aligned, model.get_piece_size())).collect()
    assert len(found) == len(texts)

    expected = [walk(t, library, model) for t in texts]
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for i, groups in enumerate(expected):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        rows.append((
            i // 2, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            hashlib.sha256(written.encode()).hexdigest() if written else "", written,
            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
        ))
    assert sorted(map(tuple, found)) == sorted(rows)
    assert rows[3][1] == 0 and rows[5][1] > 0
    assert len(counts) <= al.aligner(definition, proto).most_pairs() < 1_000_000


def test_overlapping_ranges():
    a, b = np.array([3, 5, 9]), np.array([1, 5, 6, 9])
    one, other = al.overlaps(a, b)
    brute = [(i, j) for i in range(3) for j in range(4) if max(([0, *a])[i], ([0, *b])[j]) < min(a[i], b[j])]
    assert list(zip(one, other)) == brute
    group = al.coalesce(np.array([0, 3, 5, 0, 1, 5, 6]), np.array([3, 5, 9, 1, 5, 6, 9]))
    assert group.tolist() == [0, 0, 1, 0, 0, 1, 1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = al.align_documents(docs, byte_level_definition(), al.piece_model())
    assert al.with_link_counts(aligned, al.link_counts(aligned, 32_000)).count() == 0
