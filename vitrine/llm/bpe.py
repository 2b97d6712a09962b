"""Byte-pair encoding of whole texts by tree concatenation, and decoding.

Texts up to `piece_chars` long are encoded where they are read. A longer text is cut into pieces at
fixed places, wherever they fall; the pieces are spread over tasks and encoded in parallel, and
neighbours are then joined pairwise, as in a tree. A piece's ids are right except near its ends, so
a join encodes a window around the cut again and grows it until, on both sides, the outer half of
the window's ids equals the ids already there. The joined ids are those of the whole text: merges
depend only on neighbouring ids, and both sides agree on more ids than the longest special token or
word split can reach over.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import read
from vitrine.llm.text import slices

OUT = "n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
FIRST_WINDOW = 16


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in
    order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


#: How byte-level tokenizers cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """A byte-level BPE vocabulary given as the JSON text of a tokenizer definition. Its ids must
    follow the order of its merges, as in all vocabularies written by training."""

    def __init__(self, definition: str):
        import tiktoken

        parsed = json.loads(definition)
        vocabulary, special = parsed["model"]["vocab"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        made = [vocabulary["".join(p)] for p in pairs]
        if parsed["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
            raise ValueError("not a byte-level vocabulary whose ids follow the order of its merges")
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.bytes_of[i] = token
        self.text_of = [str(i) for i in range(len(self.bytes_of))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode(t, allowed_special="all") for t in texts]

    def decode(self, ids: list[int]) -> str:
        of = self.bytes_of
        return b"".join([of[i] for i in ids]).decode("utf-8", "replace")

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the text whose first part has the ids `left` and whose rest has the ids `right`."""
        size = FIRST_WINDOW
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            while a > 0 and self._inside_character(left, a):
                a -= 1
            while b < len(right) and self._inside_character(right, b):
                b += 1
            window = self.encode([self.decode(left[a:] + right[:b])])[0]
            keep_a, keep_b = (len(left) - a) // 2, b // 2
            if (a == 0 or window[:keep_a] == left[a : a + keep_a]) and (
                b == len(right) or window[len(window) - keep_b :] == right[b - keep_b : b]
            ):
                return left[:a] + window + right[b:]
            size *= 2

    def _inside_character(self, ids: list[int], at: int) -> bool:
        """Whether the bytes of ids[at] begin within a character."""
        return self.bytes_of[ids[at]][0] & 0xC0 == 0x80

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """Join neighbours pairwise until one list is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0] if parts else []

    def row(self, ids: list[int], with_ids: bool) -> tuple:
        text = self.text_of
        joined = ",".join([text[i] for i in ids])
        return (
            len(ids),
            hashlib.sha256(joined.encode()).hexdigest(),
            hashlib.sha256(self.decode(ids).encode()).hexdigest(),
            ids if with_ids else None,
        )


_codecs: dict[str, Codec] = {}


def codec(definition: str) -> Codec:
    """The codec of a definition, made once in each Python process."""
    if definition not in _codecs:
        _codecs.clear()
        _codecs[definition] = Codec(definition)
    return _codecs[definition]


def encode_documents(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", piece_chars: int = 1 << 16, with_ids: bool = True
) -> DataFrame:
    """Encode and decode every row's whole text. Returns `key`, `n_tokens`, `ids_sha256` (of the
    decimal ids joined by commas), `decoded_sha256` (of the decoded text) and `ids` (null unless
    `with_ids`).

    A null text counts as empty: no ids. Rows with equal keys are encoded each for itself. Special
    tokens' strings within a text are encoded as those tokens, as the tokenizer does by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, {OUT}"

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)
        for batch in batches:
            for part, column in slices(batch):
                out = [c.row(ids, with_ids) for ids in c.encode(column.to_pylist())]
                yield _batch(part.column(0), out)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)
        for batch in batches:
            for part, column in slices(batch):
                ids = pa.array(c.encode(column.to_pylist()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), ids], ["row", "key", "at", "ids"])

    def joined(group: pa.Table) -> pa.Table:
        c = codec(shared.value)
        group = group.sort_by("at")
        ids = c.join_all(group["ids"].to_pylist())
        return pa.Table.from_batches([_batch(group["key"].combine_chunks().slice(0, 1), [c.row(ids, with_ids)])])

    is_long = F.length("text") > piece_chars
    cut = F.expr(
        f"transform(sequence(0, cast((length(text) - 1) div {piece_chars} as int)),"
        f" i -> substring(text, i * {piece_chars} + 1, {piece_chars}))"
    )
    long = (
        rows.filter(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "key", F.posexplode(cut).alias("at", "text"))
        .repartition("row", "at")
        .mapInArrow(pieces, f"row long, key {kind}, at int, ids array<int>")
        .groupBy("row")
        .applyInArrow(joined, schema)
    )
    done = rows.filter(~is_long).mapInArrow(short, schema)
    return done.unionByName(long).withColumnRenamed("key", key)


def _batch(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    count, ids_hash, text_hash, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [
            keys,
            pa.array(count, pa.int64()),
            pa.array(ids_hash, pa.string()),
            pa.array(text_hash, pa.string()),
            pa.array(ids, pa.list_(pa.int32())),
        ],
        ["key", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
    )


def byte_level_definition(folder: str | None = None) -> str:
    """The byte-level vocabulary's definition from `folder`, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return encode_documents(read(spark, folder, "documents"), byte_level_definition(), with_ids=False).drop("ids")
