"""Groups of near-duplicate texts, by MinHash with tensored banding.

Two texts are linked when their sets of five-word shingles overlap by at least `similarity`, as
Jaccard measures it. Tables of MinHash keys find the pairs to look at. The keys come from two small
collections: a table's key is one key of the first together with one of the second, so `KEYS` keys
in each make KEYS * KEYS tables for about the square root of the usual number of MinHash values.

Texts with equal sets stand for each other from the start. In each table, texts of equal keys are
paired with the least and the greatest of them, not with each other, and full shingle sets confirm
or refute every pair. That leaves texts which met in a larger bucket, were not compared and are not
in one group yet, such as documents around a passage that very many share. An exact search among
these, by their rarest shingles, finds the links that are still missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.shingles import overlaps, shingle_sets
from vitrine.llm.tables import read, written
from vitrine.llm.text import mix, slices
from vitrine.operators.graph import connected_components

KEYS, PER_KEY = 10, 2
_SEEDS = mix(np.arange(1, 2 * KEYS * PER_KEY + 1, dtype=np.uint64))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's shingle set, and the keys of both collections."""
    for batch in batches:
        for part, column in slices(batch):
            shingles, offsets = shingle_sets(column)
            size = np.diff(offsets)
            some = np.flatnonzero(size)
            keys = np.zeros((len(part), 2 * KEYS), np.uint64)
            digest = np.zeros((len(part), 2), np.uint64)
            if len(some):
                at = offsets[some]
                digest[some, 0] = np.add.reduceat(shingles, at)
                digest[some, 1] = np.add.reduceat(mix(shingles + np.uint64(7)), at)
                for i, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), at)
                    keys[some, i // PER_KEY] = mix(keys[some, i // PER_KEY] + least + np.uint64(i))
            ends = np.arange(len(part) + 1, dtype=np.int32) * KEYS
            halves = [pa.ListArray.from_arrays(ends, pa.array(keys[:, h].ravel().view(np.int64))) for h in (slice(KEYS), slice(KEYS, None))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size), *(pa.array(digest[:, i].view(np.int64)) for i in (0, 1)), *halves],
                ["id", "n_shingles", "d1", "d2", "a", "b"],
            )


def _confirm(percent: int):
    """For each pair of texts, whether their sets overlap by `percent` at least."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, "src_text"):
                names = part.schema.names
                one, at = shingle_sets(column)
                keep = np.zeros(len(part), bool)
                row = 0
                for other, texts in slices(part, "dst_text"):
                    two, to = shingle_sets(texts)
                    for i in range(len(other)):
                        a, b = one[at[row] : at[row + 1]], two[to[i] : to[i + 1]]
                        common = overlaps(a, b)
                        keep[row] = 100 * common >= percent * (len(a) + len(b) - common)
                        row += 1
                yield pa.RecordBatch.from_arrays([part.column(names.index(c)) for c in ("src", "dst")] + [pa.array(keep)], ["src", "dst", "linked"])

    return linked


def _compare(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (`src`, `dst`) whose full shingle sets confirm the link."""
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    texts = docs.join(wanted, "id", "left_semi")
    both = pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("src_text")), "src").join(
        texts.select(F.col("id").alias("dst"), F.col("text").alias("dst_text")), "dst"
    )
    kind = docs.schema["id"].dataType.simpleString()
    checked = both.select("src", "dst", "src_text", "dst_text").mapInArrow(_confirm(percent), f"src {kind}, dst {kind}, linked boolean")
    return checked.filter("linked").select("src", "dst")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, column in slices(batch):
            shingles, offsets = shingle_sets(column)
            size = np.diff(offsets)
            of = pa.array(np.repeat(np.arange(len(part)), size))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(of), part.column(1).take(of), pa.array(np.repeat(size, size)), pa.array(shingles.view(np.int64))],
                ["id", "label", "size", "shingle"],
            )


def _rest(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (`src`, `dst`) of `members` (`id`, `label`) with different labels that may be linked.

    With each set ordered from the rarest shingle on, two sets that overlap enough share a shingle
    within their first parts, and have enough shingles left after it. Passages that many texts share
    come last in this order, so they alone bring no pairs together.
    """
    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.join(members, "id").select("id", "label", "text")
    sets = rows.mapInArrow(_sets, f"id {kind}, label {kind}, size long, shingle long")
    ranked = sets.join(sets.groupBy("shingle").count(), "shingle").withColumn(
        "place", F.row_number().over(Window.partitionBy("id").orderBy("count", "shingle"))
    )
    first = written(ranked.filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).drop("count"), "rare-shingles")
    x, y = first.alias("x"), first.alias("y")
    left = 1 + F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = left * (100 + percent) >= percent * (F.col("x.size") + F.col("y.size"))
    met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.label") != F.col("y.label"))
    return x.join(y, met & enough).select(F.col("x.id").alias("src"), F.col("y.id").alias("dst")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """Returns for every row `key`, `n_shingles` (the size of its set), `component_id` (the least key
    that links lead to, its own included) and `kept` (whether that is its own key).

    Texts of fewer than five words have one shingle, their whole sequence of words. A text that is
    null or has no words has none and is linked with nothing. Rows with equal keys are one document,
    with all their texts' links. A null key is never a group's least; alone it has a null group.
    """
    spark, percent = docs.sparkSession, round(100 * similarity)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, d1 long, d2 long, a array<long>, b array<long>"
    marks = written(rows.mapInArrow(_marks, schema), "minhash")
    digest = ["d1", "d2", "n_shingles"]
    equal = written(marks.filter("n_shingles > 0 and id is not null").groupBy(*digest).agg(F.min("id").alias("id")), "equal-sets")
    tables = F.flatten(F.transform("a", lambda x, i: F.transform("b", lambda y, j: F.xxhash64(i, j, x, y))))
    keyed = written(marks.join(equal, [*digest, "id"], "left_semi").select("id", F.explode(tables).alias("key")), "tables")
    buckets = keyed.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("greatest"), F.count("*").alias("n"))
    buckets = written(buckets.filter("least < greatest"), "buckets")
    ends = keyed.join(buckets, "key").select("id", F.explode(F.array("least", "greatest")).alias("end")).filter("id != end")
    pairs = written(ends.select(F.greatest("id", "end").alias("src"), F.least("id", "end").alias("dst")).distinct(), "pairs")
    links = written(_compare(rows, pairs, percent), "links")
    nodes = equal.select(F.col("id").alias("node"))
    groups = written(connected_components(spark, nodes, links), "groups")
    # In buckets of up to three texts, all pairs have been compared.
    labelled = keyed.join(buckets.filter("n > 3").select("key"), "key").join(groups.withColumnRenamed("node", "id"), "id")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("one"), F.max("label").alias("other")).filter("one != other")
    members = written(labelled.join(mixed, "key", "left_semi").select("id", "label").distinct(), "members")
    more = _compare(rows, _rest(rows, members, percent).join(pairs, ["src", "dst"], "left_anti"), percent)
    groups = written(connected_components(spark, nodes, written(links.unionByName(more), "all-links")), "all-groups")
    found = equal.join(groups.withColumnRenamed("node", "id"), "id").select(*digest, "label")
    out = marks.select("id", *digest).join(found, digest, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("label", "id").alias("component_id")
    )
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it stands for it."""
    return near_duplicate_groups(read(spark, folder, "documents"))
