"""Quality grades of texts by ordinal cumulative-link regression.

Ratings have an order but no distances. The model gives every text one score, a weighted sum of
hashed text features shared by all grades, and ordered thresholds on that score: the chance of a
grade up to k is sigmoid(threshold[k] - score). From these follow the expected grade and the chance
of at least a wanted grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import read, sample_by_label
from vitrine.llm.text import affix_hash, mix, slices, words

BUCKETS = 1 << 18
POOR, TOXIC, GOOD = 0, 1, 2


@dataclass
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Chance of at least grade 1, 2, ... for each score; one column a threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of some texts: number of the text, bucket, value.

    Each word counts as itself, by its first bytes, and by its form: how it begins and ends, whether
    its second letter is a capital, and whether it repeats the word before it. Values are damped
    counts, scaled to length 1 for each text, plus a constant feature for the text's length.
    """
    w = words(column)
    n = len(column)
    count = w.per_doc
    if len(w.start):
        upper = (w.data >= 65) & (w.data <= 90)
        second = np.minimum(w.start + 1, w.end - 1)
        repeats = np.append(False, (w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1]))
        last = w.data[w.end - 1]
        ending = np.where((last >= 97) & (last <= 122) | (last >= 128), 97, last).astype(np.uint64)
        form = ending * np.uint64(8) + upper[w.start] * np.uint64(4) + upper[second] * np.uint64(2) + repeats
        hashes = [w.hash, affix_hash(w, 6, last=False), mix(form + np.uint64(1 << 50))]
        bucket = np.concatenate([h % np.uint64(BUCKETS - 32) for h in hashes]).astype(np.int64) + 32
        pair, times = np.unique(np.tile(w.doc, len(hashes)) * BUCKETS + bucket, return_counts=True)
        doc, bucket, value = pair // BUCKETS, pair % BUCKETS, np.log1p(times)
        value /= np.sqrt(np.bincount(doc, value**2, n))[doc]
    else:
        doc, bucket, value = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    length = np.minimum(np.log2(count + 1).astype(np.int64), 31)
    return np.append(doc, np.arange(n)), np.append(bucket, length), np.append(value, np.full(n, 0.3))


def fit(first: np.ndarray, bucket: np.ndarray, value: np.ndarray, grade: np.ndarray, times: np.ndarray, rounds: int = 20, least_steps: int = 400, rate: float = 0.5) -> Grader:
    """Maximum likelihood by gradient ascent with per-weight steps, over batches of 256 texts,
    for so many rounds or, with few texts, steps. `first` has where each text's
    features begin and the last ones end; `times` says how many texts each stands for. The thresholds are a first one plus positive gaps, so they stay in order."""
    k = int(grade.max(initial=1))
    n = len(grade)
    weight = times / max(times.mean(), 1e-9) if n else times
    share = [(weight[grade < g].sum() + 1) / (n + 2) for g in range(1, k + 1)]
    start = np.log(share) - np.log1p(-np.array(share))
    raw = np.append(start[0], np.log(np.maximum(np.diff(start), 0.1)))
    weights, seen, seen_raw = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), np.full(k, 1e-8)
    random = np.random.default_rng(1)
    for _ in range(max(rounds, least_steps // max(1, n // 256))):
        for chosen in np.array_split(random.permutation(n), max(1, n // 256)):
            size = first[chosen + 1] - first[chosen]
            at = np.repeat(first[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
            of = np.repeat(np.arange(len(chosen)), size)
            score = np.bincount(of, weights[bucket[at]] * value[at], len(chosen))
            thresholds = np.cumsum(np.append(raw[0], np.exp(raw[1:])))
            below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -50, 50)))
            edges = np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
            slope = edges * (1 - edges)
            rows, g = np.arange(len(chosen)), grade[chosen]
            chance = np.maximum(edges[rows, g + 1] - edges[rows, g], 1e-12)
            chance = chance / weight[chosen]
            up = (slope[rows, g] - slope[rows, g + 1]) / chance
            by_threshold = np.zeros((len(chosen), k + 2))
            by_threshold[rows, g + 1] += slope[rows, g + 1] / chance
            by_threshold[rows, g] -= slope[rows, g] / chance
            pull = by_threshold[:, 1:-1].mean(axis=0)
            pull = np.append(pull.sum(), pull[::-1].cumsum()[::-1][1:] * np.exp(raw[1:]))
            seen_raw += pull**2
            raw += 0.1 * pull / np.sqrt(seen_raw)
            grad = np.bincount(bucket[at], up[of] * value[at], BUCKETS) / len(chosen)
            touched = np.flatnonzero(grad)
            grad = grad[touched] - 1e-6 * weights[touched]
            seen[touched] += grad**2
            weights[touched] += rate * grad / np.sqrt(seen[touched])
    return Grader(weights.astype(np.float32), np.cumsum(np.append(raw[0], np.exp(raw[1:]))))


def train(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", per_grade: int = 2000) -> Grader:
    """Fit on about `per_grade` texts of each grade, chosen by a hash of `key`. `ratings` has `key` and
    `grade`, a whole number from 0; of several for one key the lowest counts, and nulls don't.

    The ratings are sampled before they meet the texts, so the sample is small enough to be sent to
    all tasks. Features are computed where the texts are read; only these come to the driver.
    """
    chosen = sample_by_label(ratings, key, F.col("grade"), per_grade).groupBy(key).agg(F.min(F.struct(F.col("label").alias("grade"), "times")).alias("rating"))
    rows = docs.select(key, text).filter(F.col(text).isNotNull()).join(F.broadcast(chosen), key).select("rating.*", text)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch):
                doc, bucket, value = features(column)
                order = np.argsort(doc, kind="stable")
                ends = np.searchsorted(doc[order], np.arange(len(part) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (bucket.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], ["grade", "times", "bucket", "value"])

    table = (
        rows.select(F.col("grade").cast("int"), "times", F.col(text).alias("text"))
        .mapInArrow(sparse, "grade int, times double, bucket array<int>, value array<float>")
        .toArrow()
        .combine_chunks()
    )
    grades = np.asarray(table["grade"], np.int64)
    bucket, value = table["bucket"].combine_chunks(), table["value"].combine_chunks()
    first = np.append(0, np.cumsum(np.asarray(pc.list_value_length(bucket), np.int64)))
    return fit(first, np.asarray(bucket.flatten()), np.asarray(value.flatten()), grades, np.asarray(table["times"]))


def grade_documents(docs: DataFrame, grader: Grader, text: str = "text") -> DataFrame:
    """`docs` with `expected_grade` and `at_least` (chances of grade 1, 2, ... or better) in place of
    any columns of these names.

    A null or empty text is graded by its length alone, as a text without words. Repeated rows are
    graded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grader)
    keep = [c for c in docs.columns if c not in ("expected_grade", "at_least")]
    rows = docs.select(*keep)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, expected_grade double, at_least array<double>"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = shared.value
        for batch in batches:
            for part, column in slices(batch, text):
                doc, bucket, value = features(column)
                chance = g.at_least(np.bincount(doc, g.weights[bucket] * value, len(part)))
                ends = np.arange(len(part) + 1, dtype=np.int32) * chance.shape[1]
                lists = pa.ListArray.from_arrays(ends, pa.array(chance.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance.sum(axis=1)), lists], [*keep, "expected_grade", "at_least"])

    return rows.mapInArrow(judge, schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Labels as grades: poor writing, then well written but toxic, then good. An incomplete label has
    no grade."""
    grade = F.when(F.col("quality") == 0, POOR).when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, GOOD)
    return labels.select("doc_id", F.when(F.col("quality").isNotNull(), grade).alias("grade"))


def good(threshold: float = 0.5) -> Column:
    """Whether a graded document is good at least with this chance."""
    return F.col("at_least")[GOOD - 1] >= threshold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of being at least acceptable and of being good, and the decision to
    keep, for every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    grader = train(docs, label_grades(read(spark, folder, "labels")))
    graded = grade_documents(docs, grader)
    return graded.select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_poor"), F.col("at_least")[1].alias("p_good"), good().alias("kept")
    )
