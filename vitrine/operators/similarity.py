"""Exact set-similarity join (Jaccard) of word shingle sets, by prefix filtering.

Every shingle is a 64-bit hash. Shingles are ranked rarest first across all sets; two sets whose
Jaccard similarity is at least `t` must share a shingle among the first `n - ceil(t * n) + 1` of
each set (its prefix), and their sizes can differ by at most the factor `t`. Candidate pairs are
therefore generated only from shared prefix shingles, which are the rare ones, and every candidate
is verified with the exact Jaccard of the full sets. The result holds exactly the pairs at or
above the threshold: no sampling, no banding, no cap on candidates.

A shingle shared by many sets is ranked late and stays out of most prefixes; it is in a prefix
only when a set is made almost entirely of common shingles, and such sets are near copies of each
other, so their pairs are part of the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shingle_sets(docs: DataFrame, key: str, text: str, width: int = 5) -> DataFrame:
    """(key, toks, n): the distinct hashed `width`-word shingles of each text split on single
    spaces. Texts with fewer than `width` words have no shingle and are left out."""
    # The word array is its own column: inside the lambda, an inline split would be evaluated
    # again for every shingle position.
    split = docs.select(F.col(key).alias("key"), F.split(F.col(text), " ").alias("words"))
    words = F.col("words")
    # Guarded inside the expression, not only by the filter: Spark may evaluate the projection
    # before the filter, and a text shorter than `width` has no valid shingle start.
    toks = F.when(
        F.size(words) >= width,
        F.array_distinct(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - width),
                lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, width), " ")),
            )
        ),
    )
    # Filter on the word count, not on `toks`: a filter is pushed below the projection, and one
    # on `toks` would carry the whole shingle expression (with its split inlined) into the scan.
    return (
        split.filter(F.size(words) >= width)
        .select("key", toks.alias("toks"))
        .withColumn("n", F.size("toks"))
    )


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """(key_a, key_b, similarity) for every pair of sets with key_a < key_b and Jaccard similarity
    at least `threshold` (0 < threshold <= 1)."""
    exploded = sets.select("key", "n", F.explode("toks").alias("tok"))
    freq = exploded.groupBy("tok").agg(F.count(F.lit(1)).alias("f"))
    # Shingles of one set only are the rarest and lead to no pair: they are counted, not moved.
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("key"))
    rank = alone + F.row_number().over(Window.partitionBy("key").orderBy("f", "tok"))
    prefix_len = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")) + 1
    prefix = (
        exploded.join(freq.filter(F.col("f") > 1), "tok")
        .withColumn("r", rank)
        .filter(F.col("r") <= prefix_len)
        .select("tok", "key", "n")
    )
    a, b = prefix.alias("a"), prefix.alias("b")
    candidates = (
        a.join(b, "tok")
        .filter(
            (F.col("a.key") < F.col("b.key"))
            & (F.col("b.n") >= F.ceil(F.lit(threshold) * F.col("a.n")))
            & (F.col("a.n") >= F.ceil(F.lit(threshold) * F.col("b.n")))
        )
        .select(F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"))
        .distinct()
    )
    sa = sets.select(F.col("key").alias("key_a"), F.col("toks").alias("ta"), F.col("n").alias("na"))
    sb = sets.select(F.col("key").alias("key_b"), F.col("toks").alias("tb"), F.col("n").alias("nb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    sim = (inter / (F.col("na") + F.col("nb") - inter)).cast("double")
    return (
        candidates.join(sa, "key_a").join(sb, "key_b")
        .select("key_a", "key_b", sim.alias("similarity"))
        .filter(F.col("similarity") >= F.lit(threshold))
    )
