"""Aligning two tokenizers' tokens of the same texts, and how often each pair of ids goes together.

Both tokenizers cut a text's bytes into adjoining ranges. All ranges of a run of texts are put in
order of their starts; where a start reaches the greatest end so far, no range crosses, and a new
group begins. Within a group, every place where a range ends gives the two tokens that overlap just
before it; pairs that end at the same place are links.

Links are counted over all texts. Two tokens that end together have the same last bytes, so that the
shorter one is a suffix of the longer. The vocabularies alone therefore bound the number of different
pairs (`Aligner.most_pairs`), however many texts there are, and the counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.bpe import byte_level_definition, codec
from vitrine.llm.tables import read, written
from vitrine.llm.text import slices

TOKENS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, links array<long>"


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each range: ranges that overlap, directly or through others, share one. Groups are
    numbered from 0 in order of place."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    return group


def overlaps(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every overlapping pair of ranges, as places in `a_end` and in `b_end`, when both are the ends of
    adjoining ranges that cover the same bytes: each end closes the overlap of one pair."""
    ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
    return np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)


class Aligner:
    """Byte-level vocabulary A, given as JSON text, against the sentencepiece model B, given as bytes."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.a, self.b = codec(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = self.a.bytes_of, piece_bytes(self.b)
        self.length_a = np.array([len(t) for t in self.bytes_a])
        self.length_b = np.array([len(t) for t in self.bytes_b])
        # Each id's text with what follows it: another id of its side, the other side, the next group.
        self.text_a = np.array([[f"{i}," for i in range(len(self.bytes_a))], [f"{i}|" for i in range(len(self.bytes_a))]], object)
        self.text_b = np.array([[f"{i}," for i in range(len(self.bytes_b))], [f"{i};" for i in range(len(self.bytes_b))]], object)

    def most_pairs(self) -> int:
        """The number of pairs of ids of which one's bytes are the last bytes of the other's."""
        def suffixes(tokens: list[bytes], others: dict[bytes, int], whole: int) -> int:
            return sum(others.get(t[i:], 0) for t in tokens for i in range(whole, len(t)))

        count_a, count_b = ({t: 0 for t in x} for x in (self.bytes_a, self.bytes_b))
        for tokens, count in ((self.bytes_a, count_a), (self.bytes_b, count_b)):
            for t in tokens:
                count[t] += 1
        return suffixes(self.bytes_a, count_b, 0) + suffixes(self.bytes_b, count_a, 1)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by A and by B; none where their bytes are not those of a space and the text."""
        none = np.zeros(0, np.int64)
        ids_a, ids_b = [none] * len(texts), [none] * len(texts)
        encode, at_a, at_b = self.a.encoding.encode_ordinary, self.bytes_a.__getitem__, self.bytes_b.__getitem__
        for i, (text, b) in enumerate(zip(texts, self.b.encode(texts, num_threads=1), strict=True)):
            if text:
                spaced = " " + text
                a, whole = encode(spaced), spaced.encode()
                if b"".join(map(at_b, b)) == whole and b"".join(map(at_a, a)) == whole:
                    ids_a[i], ids_b[i] = np.array(a, np.int64), np.array(b, np.int64)
        return ids_a, ids_b

    def rows(self, texts: list[str], with_groups: bool) -> list[pa.Array]:
        """The columns of TOKENS for some texts."""
        ids_a, ids_b = self.tokens(texts)
        n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        a_end, b_end = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        group = coalesce(
            np.concatenate([a_end - self.length_a[a], b_end - self.length_b[b]]), np.concatenate([a_end, b_end])
        )
        group_a, group_b = group[: len(a)], group[len(a) :]

        one, other = overlaps(a_end, b_end)
        together = a_end[one] == b_end[other]
        links = a[one[together]] * len(self.bytes_b) + b[other[together]]
        doc = np.repeat(np.arange(len(texts)), n_a)
        per_doc = np.bincount(doc[one[together]], minlength=len(texts))
        last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
        last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
        groups = np.bincount(doc[last_a], minlength=len(texts))

        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        parts = np.concatenate([self.text_a[last_a.astype(np.int8), a], self.text_b[last_b.astype(np.int8), b]])[order].tolist()
        bounds = np.append(0, np.cumsum(n_a + n_b)).tolist()
        written_out = ["".join(parts[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in written_out]
        offsets = pa.array(np.append(0, np.cumsum(per_doc)), pa.int32())
        return [
            *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups, per_doc)), pa.array(digests, pa.string()),
            pa.array(written_out if with_groups else [None] * len(texts), pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(links, pa.int64())),
        ]


_aligners: dict[tuple[str, bytes], Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, made once in each Python process."""
    if (definition, model) not in _aligners:
        _aligners.clear()
        _aligners[definition, model] = Aligner(definition, model)
    return _aligners[definition, model]


def align_documents(
    docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text", with_groups: bool = True
) -> DataFrame:
    """Align every row's whole text. Returns `key`, the numbers of A's tokens, B's tokens, groups and
    links (`n_a`, `n_b`, `n_groups`, `n_links`), the groups as text such as `1,2|7;3|8,9` (A's ids, B's
    ids; null unless `with_groups`), their digest, and `links`, one number a * (size of B) + b each.

    A null or empty text, and one that either tokenizer does not give back byte for byte, has no
    tokens: zeros, and empty text for the digest. Strings of special tokens are plain text. Rows with
    equal keys are aligned each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = ["key", *(c.split()[0] for c in TOKENS.split(", "))]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        for batch in batches:
            for part, column in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), *both.rows(column.to_pylist(), with_groups)], names)

    return rows.mapInArrow(aligned, f"key {rows.schema['key'].dataType.simpleString()}, {TOKENS}").withColumnRenamed("key", key)


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many links of all texts hold each pair (`pair`, `times`), and whether no other pair of its B
    id has more (`best`)."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("times"))
    counts = written(counts, "link-counts")
    most = counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("times").alias("most"))
    return counts.join(most, F.col("pair") % size_b == F.col("b")).select("pair", "times", (F.col("times") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` with `n_best`, the links whose pair is its B id's most frequent one, ties included, and
    `count_sum`, the sum of all links' counts, in place of `links`."""
    table = counts.toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "times", "best")])
    kept = [f for f in aligned.schema.fields if f.name != "links"]
    names = [*(f.name for f in kept), "n_best", "count_sum"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for batch in batches:
            links = batch.column(len(kept))
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.append(0, np.cumsum(links.value_lengths().fill_null(0).to_numpy()))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64))[ends] for x in (best, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *(pa.array(np.diff(x)) for x in sums)], names)

    return aligned.select(*(f.name for f in kept), "links").mapInArrow(counted, schema)


def piece_model(folder: str | None = None) -> bytes:
    """The sentencepiece model from `folder`, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how its tokens by the byte-level vocabulary and by the sentencepiece model
    correspond, and how usual its links are among all documents."""
    definition, model = byte_level_definition(), piece_model()
    aligned = written(align_documents(read(spark, folder, "documents"), definition, model, with_groups=False).drop("groups"), "aligned")
    counts = link_counts(aligned, len(aligner(definition, model).bytes_b))
    return with_link_counts(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
