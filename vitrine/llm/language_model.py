"""Log probabilities of texts under a hashed maximum-entropy model.

The words are the leaves of a tree of classes. The chance of a word is the product of the choices on
the way to its leaf, and every choice is a softmax over few branches: the branches' shares in the
training texts, weighed by hashed features of the words before (the last one, two and three words
back, pairs, endings), each together with the place in the tree. Frequent words have leaves of their
own, so that context decides between them to the last. All others share leaves by their endings, and
within a leaf a word has its smoothed relative frequency.

Leaves and features grow with the square root of the training tokens. Training is distributed: in each
round every task takes gradient steps through its part of the training texts, starting from the same
weights, and the tasks' weights are averaged, feature by feature. Every training text is used once.
Word counts cover all training texts too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import read, residue, written
from vitrine.llm.text import affix_hash, mix, slices, sums, words

#: Each choice in the tree is between 2 ** BITS branches.
BITS = 3
BRANCHES = 1 << BITS
ROUNDS = 2
BATCH = 8192
#: Words with at least this share of all tokens are sent to every task: at most its inverse in number.
FREQUENT = 1 / 400_000
END = np.uint64(0x1F83D9ABFB41BD6B)
_STEP = np.uint64(0xA0761D6478BD642F)
_PLACE = np.uint64(0xE7037ED1A0B428DB)


@dataclass
class Tokens:
    """Tokens of some texts, each text's words and then one end: hash, hash of the ending, text, and the
    place in the text."""

    hash: np.ndarray
    ending: np.ndarray
    doc: np.ndarray
    place: np.ndarray


@dataclass
class Model:
    """Frequent words in ascending order with their counts and own leaves (-1: none), each leaf's total,
    the branches' log shares at every inner node (level by level), and the weights of the features."""

    tokens: int
    types: int
    depth: int
    frequent: np.ndarray
    count: np.ndarray
    own: np.ndarray
    total: np.ndarray
    shares: np.ndarray
    weights: np.ndarray


def tree_depth(tokens: int) -> int:
    """Choices down to a leaf, for about as many leaves as the square root of the tokens."""
    return max(2, round(math.log2(tokens + 1) / 2 / BITS))


def feature_buckets(tokens: int) -> int:
    """A power of two of about 16 times the square root of the tokens."""
    return 1 << max(12, round(math.log2(tokens + 1) / 2) + 4)


def tokens(column: pa.Array) -> Tokens:
    w = words(column)
    n = len(column)
    per_doc = w.per_doc
    ends = np.cumsum(per_doc + 1) - 1
    at = np.arange(len(w.start)) + w.doc
    size = len(w.start) + n

    def with_ends(values: np.ndarray, end: int) -> np.ndarray:
        out = np.full(size, end, values.dtype)
        out[at] = values
        return out

    ending = affix_hash(w, 3, last=True) >> np.uint64(40) if len(w.start) else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(n), per_doc + 1)
    place = np.arange(size) - np.repeat(ends - per_doc, per_doc + 1)
    return Tokens(with_ends(w.hash, int(END)), with_ends(ending, 0), doc, place)


def _find(t: Tokens, m: Model) -> np.ndarray:
    """Each token's place among the frequent words, or -1."""
    if not len(m.frequent):
        return np.full(len(t.hash), -1)
    at = np.minimum(np.searchsorted(m.frequent, t.hash), len(m.frequent) - 1)
    return np.where(m.frequent[at] == t.hash, at, -1)


def _leaves(t: Tokens, found: np.ndarray, m: Model) -> np.ndarray:
    """Each token's leaf: the first half are those of single words, the others those of endings."""
    half = len(m.total) // 2
    own = np.where(found >= 0, m.own[found] if len(m.own) else -1, -1)
    return np.where(own >= 0, own, half + (t.ending % np.uint64(half)).astype(np.int64))


def _context(t: Tokens) -> np.ndarray:
    """Hashes of what stands before each token, one row a feature."""

    def back(values: np.ndarray, k: int) -> np.ndarray:
        """The value `k` tokens before in the same text, or a fixed one before its first."""
        moved = np.full(len(values), 99, np.uint64)
        moved[k:] = values[:-k]
        moved[t.place < k] = 99
        return moved

    one, two = back(t.hash, 1), back(t.hash, 2)
    hashed = [one, one * _STEP + two, two, back(t.hash, 3), back(t.ending, 1) * _STEP + back(t.ending, 2)]
    return np.stack([mix(h + np.uint64(i << 20)) for i, h in enumerate(hashed)])


def _choices(context: np.ndarray, leaf: np.ndarray, m: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All choices on the way to the tokens' leaves, level by level: the buckets of their features (one row
    a feature), the branch taken, and the chances of all branches."""
    level = np.arange(m.depth)[:, None]
    node = (leaf >> (BITS * (m.depth - level))) + ((1 << BITS * level) - 1) // (BRANCHES - 1)
    branch = (leaf >> (BITS * (m.depth - 1 - level))) & (BRANCHES - 1)
    shift = np.uint64(65 - len(m.weights).bit_length())
    place = node.astype(np.uint64) * _PLACE
    buckets = (((context[:, None, :] ^ place) * _STEP) >> shift).astype(np.int64).reshape(len(context), -1)
    scores = m.shares.take(node.ravel(), axis=0)
    one = np.empty_like(scores)
    for row in buckets:
        scores += m.weights.take(row, axis=0, out=one, mode="clip")
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    scores /= np.einsum("ij->i", scores)[:, None]
    return buckets, branch.ravel(), scores


def log_chances(context: np.ndarray, leaf: np.ndarray, m: Model) -> np.ndarray:
    """Log10 of the chance of each token's leaf."""
    out = np.empty(len(leaf))
    for a in range(0, len(leaf), BATCH):
        _, branch, chances = _choices(context[:, a : a + BATCH], leaf[a : a + BATCH], m)
        taken = np.log10(chances[np.arange(len(branch)), branch])
        out[a : a + BATCH] = taken.reshape(m.depth, -1).sum(axis=0, dtype=np.float64)
    return out


def _sums_of_runs(values: np.ndarray, order: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` over runs of `order` with their starts and lengths. Most runs are of one
    row and only taken over; the others are summed two columns at a time, as complex numbers."""
    pairs = values.view(np.complex64)
    out = pairs.take(order.take(first), axis=0)
    several = n > 1
    length = n[several].astype(np.int64)
    if len(length):
        rows = pairs.take(order[np.repeat(several, n.astype(np.int64))], axis=0)
        out[several] = np.add.reduceat(rows, np.cumsum(length) - length, axis=0)
    return out.view(np.float32)


def descend(m: Model, seen: np.ndarray, used: np.ndarray, context: np.ndarray, leaf: np.ndarray, rate: float) -> None:
    """Take gradient steps through the tokens, changing the model's weights, the features' mean squares
    `seen`, summed over steps, and their numbers of uses in place."""
    for a in range(0, len(leaf), BATCH):
        buckets, branch, gap = _choices(context[:, a : a + BATCH], leaf[a : a + BATCH], m)
        np.negative(gap, out=gap)
        gap[np.arange(len(branch)), branch] += 1
        # Uses of one bucket are brought together by sorting bucket and choice as one number.
        bits = len(branch).bit_length()
        small = bits + len(seen).bit_length() <= 32
        order = ((buckets << bits) + np.arange(len(branch))).ravel().astype(np.uint32 if small else np.uint64)
        order.sort()
        bucket = order >> bits
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        rows, n = bucket[first].astype(np.int64), np.diff(first, append=len(bucket)).astype(np.float32)
        grad = _sums_of_runs(gap, order & ((1 << bits) - 1), first, n)
        squares = seen.take(rows) + np.einsum("ij,ij->i", grad, grad) / n / BRANCHES
        seen[rows] = squares
        grad *= (np.float32(rate) / np.sqrt(n * squares))[:, None]
        grad += m.weights.take(rows, axis=0)
        m.weights[rows] = grad
        used[rows] += n


def _counts(docs: DataFrame) -> DataFrame:
    """`hash`, `ending` and `n` of every different token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, column in slices(batch):
                t = tokens(column)
                found, first, n = np.unique(t.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(t.ending[first].astype(np.int32)), pa.array(n)], ["hash", "ending", "n"]
                )

    rows = docs.select("text").mapInArrow(count, "hash long, ending int, n long")
    return written(rows.groupBy("hash", "ending").agg(F.sum("n").alias("n")), "word-counts")


def _round(docs: DataFrame, model: Model, rate: float) -> np.ndarray:
    """Average of the weights that the tasks reach from the model's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"w{i}" for i in range(BRANCHES)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value.weights
        m = replace(shared.value, weights=start.copy())
        seen, used = np.ones(len(start), np.float32), np.zeros(len(start), np.float32)
        for batch in batches:
            for _, column in slices(batch):
                t = tokens(column)
                descend(m, seen, used, _context(t), _leaves(t, _find(t, m), m), rate)
        rows = np.flatnonzero(used)
        moved = (m.weights[rows] - start[rows]) * used[rows, None]
        columns = [pa.array(rows.astype(np.int32)), pa.array(used[rows]), *(pa.array(moved[:, i]) for i in range(BRANCHES))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "used", *names])

    schema = "bucket int, used float, " + ", ".join(f"{n} float" for n in names)
    summed = docs.select("text").mapInArrow(learn, schema).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("used", *names)])
    moves = summed.select("bucket", *[(F.col(n) / F.col("used")).cast("float").alias(n) for n in names]).toArrow()
    weights = model.weights.copy()
    if len(moves):
        weights[np.asarray(moves["bucket"])] += np.stack([np.asarray(moves[n]) for n in names], axis=1)
    return weights


def _log_shares(total: np.ndarray, depth: int) -> np.ndarray:
    """Log share of every branch at every inner node, from the root down, by the leaves' totals."""
    levels = [total.reshape(-1, BRANCHES)]
    for _ in range(depth - 1):
        levels.append(levels[-1].sum(axis=1).reshape(-1, BRANCHES))
    return np.concatenate([np.log(x / x.sum(axis=1, keepdims=True)) for x in reversed(levels)]).astype(np.float32)


def train(docs: DataFrame, key: str = "doc_id", rate: float = 0.1) -> tuple[Model, DataFrame]:
    """Learn from all texts of `docs` (`key`, `text`). Returns the model and the table of all words'
    counts, which stays distributed."""
    counts = _counts(docs)
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter(F.col("n") >= F.lit(size[0] * FREQUENT)).toArrow().combine_chunks()
    hashed, n, ending = (np.asarray(frequent[c]) for c in ("hash", "n", "ending"))
    order = np.argsort(hashed.view(np.uint64))
    hashed, n, ending = hashed.view(np.uint64)[order], n[order], ending[order]
    depth = tree_depth(size[0])
    half = BRANCHES**depth // 2
    top = np.lexsort((hashed, -n))[:half]
    own = np.full(len(n), -1)
    own[top] = np.arange(len(top))
    # Every leaf has one unit for a word never seen.
    total = np.ones(2 * half)
    by_ending = counts.groupBy((F.col("ending") % half).alias("leaf")).agg((F.sum("n") + F.count("*")).alias("n")).toArrow()
    total[half + np.asarray(by_ending["leaf"], np.int64)] += np.asarray(by_ending["n"], np.float64)
    np.subtract.at(total, half + ending[top] % half, n[top] + 1)
    total[: len(top)] = n[top] + 1
    model = Model(size[0], size[1], depth, hashed, n, own, total, _log_shares(total, depth), np.zeros((feature_buckets(size[0]), BRANCHES), np.float32))
    for i in range(ROUNDS):
        part = docs.filter(F.pmod(F.xxhash64(key), F.lit(ROUNDS)) == i)
        model = replace(model, weights=_round(part, model, rate / (i + 1)))
    return model, counts


def score(docs: DataFrame, model: Model, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Returns `key`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability by word frequency alone) and `score` (by the model).

    A null or empty text is one token, the end. Rows with equal keys count as one document, whose
    values are their sums. A word never seen has the chance of one unseen word of its leaf.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        chance = np.log10(m.count + 1.0)
        total = np.log10(m.total)
        for batch in batches:
            for part, column in slices(batch):
                n = len(part)
                t = tokens(column)
                found = _find(t, m)
                leaf = _leaves(t, found, m)
                gain = log_chances(_context(t), leaf, m) - total[leaf]
                hit = found >= 0
                by_count = np.zeros(len(leaf))
                by_count[hit] = chance[found[hit]]
                rest = np.flatnonzero(~hit)
                none = np.zeros(len(rest))
                # A text's own row has a hash too, so that such rows are spread over the join's tasks.
                own = mix(np.arange(n, dtype=np.uint64) + t.hash[np.searchsorted(t.doc, np.arange(n))])
                keys = pa.concat_arrays([part.column(0), part.column(0).take(pa.array(t.doc[rest]))])
                columns = [
                    np.append(own, t.hash[rest]).view(np.int64),
                    np.append(np.zeros(n, bool), np.ones(len(rest), bool)),
                    np.append(np.bincount(t.doc, minlength=n), none.astype(np.int64)),
                    np.append(np.bincount(t.doc[hit], minlength=n), none.astype(np.int64)),
                    np.append(sums(by_count, t.doc, n), none),
                    np.append(sums(gain, t.doc, n), none),
                ]
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], ["key", "hash", "rare", "n_tokens", "n_known", "by_count", "by_leaf"])

    frequent = F.col("n") >= F.lit(model.tokens * FREQUENT)
    schema = f"key {kind}, hash long, rare boolean, n_tokens long, n_known long, by_count double, by_leaf double"
    found = F.col("rare") & F.col("n").isNotNull()
    parts = (
        rows.mapInArrow(judge, schema)
        .join(counts.filter(~frequent).select("hash", "n"), "hash", "left")
        .withColumn("n_known", F.when(found, 1).otherwise(F.col("n_known")))
        .withColumn("by_count", F.when(found, F.log10(F.col("n") + 1.0)).otherwise(F.col("by_count")))
    )
    summed = parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "by_count", "by_leaf")])
    all_tokens = float(np.log10(model.tokens + model.types + 1))
    return summed.select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("by_count") - F.col("n_tokens") * all_tokens).alias("base_score"),
        (F.col("by_count") + F.col("by_leaf")).alias("score"),
    )


def held_out(key: str = "doc_id") -> Column:
    """The seventh of all documents that the model doesn't learn from."""
    return residue(key, 7) == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, by a model of the documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model, counts = train(docs.filter(~held_out()))
    scored = score(docs, model, counts)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
