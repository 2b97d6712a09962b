"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Every word of a text votes with its hash: for a bit that is set with its weight, against it
otherwise. The signs of the 64 sums are the fingerprint, so texts that share most of their words
differ in few bits. Everything here is DataFrame operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LANES = 0x0000000100000001


def _weight(word: Column) -> Column:
    """Longer words say more about a text than the short ones that all texts share."""
    return F.least(F.greatest(F.length(word) - 3, F.lit(1)), F.lit(8)).cast("long")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """`keys` and `fingerprint` (16 hexadecimal digits), one row for each different combination of
    keys; texts of rows whose keys are all equal count as one text.

    Words are runs of characters other than white space, with A-Z in lower case. A null text, or one
    without words, has the fingerprint 0000000000000000. Two of the 64 counters share each sum, in
    32 bits each, which is enough for texts of 500 million words.
    """
    word = F.explode_outer(F.split(F.translate(text, UPPER, LOWER), r"[ \t\n\x0B\f\r]+")).alias("word")
    votes = texts.select(*keys, word).select(
        *keys,
        F.when(F.col("word") != "", F.xxhash64("word")).otherwise(F.lit(0).cast("long")).alias("h"),
        F.when(F.col("word") != "", _weight(F.col("word"))).otherwise(F.lit(0).cast("long")).alias("w"),
    )
    lanes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES)) * F.col("w")).alias(f"s{i}") for i in range(32)]
    sums = votes.groupBy(*keys).agg(F.sum("w").alias("total"), *lanes)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"s{i}", 32)
        bits = bits.bitwiseOR(F.when(low * 2 > F.col("total"), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
        top = (1 << (i + 32)) - (1 << 64 if i == 31 else 0)
        bits = bits.bitwiseOR(F.when(high * 2 > F.col("total"), F.lit(top)).otherwise(F.lit(0)).cast("long"))
    return sums.select(*keys, F.lower(F.lpad(F.hex(bits), 16, "0")).alias("fingerprint"))


def as_bits(fingerprint: str | Column) -> Column:
    """A fingerprint's 64 bits as a long."""
    column = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    halves = [F.conv(F.substring(column, at, 8), 16, 10).cast("long") for at in (1, 9)]
    return F.shiftleft(halves[0], 32).bitwiseOR(halves[1])


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(as_bits(a).bitwiseXOR(as_bits(b))) / 64


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs `query`, `fingerprint`, `distance` of different fingerprints at most `radius` bits apart.

    Both inputs have a column `fingerprint`; equal ones count once, nulls never. The 64 bits are cut
    into radius + 2 blocks. Fingerprints that close agree on at least two whole blocks, so one table
    for each pair of blocks, keyed by these blocks' bits, finds them all.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        bits = rows.select(F.col("fingerprint").alias(name)).dropna().distinct().withColumn(f"{name}_bits", as_bits(name))
        keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col(f"{name}_bits").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(signed)])
        return bits.select(name, f"{name}_bits", F.explode(keys).alias("key")).select(name, f"{name}_bits", "key.t", "key.k")

    distance = F.bit_count(F.col("query_bits").bitwiseXOR(F.col("fingerprint_bits")))
    return (
        tables(queries, "query")
        .join(tables(fingerprints, "fingerprint"), ["t", "k"])
        .select("query", "fingerprint", distance.alias("distance"))
        .filter((F.col("distance") <= radius) & (F.col("query") != F.col("fingerprint")))
        .distinct()
    )
