"""Language of each word and of each text, by a linear-chain conditional random field.

A word's score for a language is a sum of learned weights: of the word itself (the lexicon), of its
beginnings and endings (affixes) and of its three-byte sequences. Learned transitions say how likely
the language changes from one word to the next, and forward-backward turns both into each word's
probabilities, given its whole text. The model is fitted on texts of known language; runs of words
from different texts are put one after another, so that it also learns to follow code-switching.
In scripts without spaces between words, every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import read, residue, sample_by_label
from vitrine.llm.text import LOWER, SLICE_BYTES, Words, affix_hash, mix, slices, split_unspaced, sums, text_column, words

BUCKETS = 1 << 16
RUN, STEPS = 16, 64
UNDETERMINED = "und"


@dataclass
class Crf:
    """`weights[bucket, label]`, `change[from, to]` (log scores) and the labels' names."""

    labels: list[str]
    weights: np.ndarray
    change: np.ndarray


def _buckets(h: np.ndarray) -> np.ndarray:
    return (h % np.uint64(BUCKETS)).astype(np.int32)


def _word_features(w: Words) -> np.ndarray:
    """Buckets of each word's lexicon and affix features, one row a word."""
    kinds = [w.hash, *(affix_hash(w, n, last) for n in (1, 2, 3, 4) for last in (False, True))]
    return np.stack([_buckets(h) for h in kinds], axis=1)


def _inner_features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-byte sequences within words, and the word that each belongs to."""
    low = LOWER[w.data].astype(np.uint64)
    n = np.maximum(w.end - w.start - 2, 0)
    owner = np.repeat(np.arange(len(n)), n)
    at = np.repeat(w.start - np.cumsum(n) + n, n) + np.arange(len(owner))
    code = low[at] << np.uint64(16) | low[at + 1] << np.uint64(8) | low[at + 2] if len(at) else np.zeros(0, np.uint64)
    return _buckets(mix(code + np.uint64(1 << 40))), owner


def word_scores(w: Words, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each label."""
    features = _word_features(w)
    out = weights[features[:, 0]].copy()
    for k in range(1, features.shape[1]):
        out += weights[features[:, k]]
    inner, owner = _inner_features(w)
    share = 1.0 / np.maximum(w.end - w.start - 2, 1)
    for label in range(weights.shape[1]):
        out[:, label] += np.bincount(owner, weights[inner, label], len(w.start)) * share
    return out


def marginals(scores: np.ndarray, begins: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Forward-backward over texts laid end to end: each word's label probabilities.

    `begins` is true where a text starts; there the chain starts anew. The words are cut into blocks
    of `STEPS`; all blocks advance together, first as products of transition matrices, which give
    the state on entering each block, then from that state. The result is the exact one.
    """
    n, k = scores.shape
    blocks = -(-n // STEPS)
    emit = np.ones((blocks * STEPS, k))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    starts = np.ones(blocks * STEPS, bool)
    starts[:n] = begins
    emit, starts = emit.reshape(blocks, STEPS, k), starts.reshape(blocks, STEPS)
    step = np.exp(change - change.max())
    anew = np.full((k, k), 1.0 / k)

    def moves(t: int) -> np.ndarray:
        return np.where(starts[:, t, None, None], anew, step)

    product = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(STEPS):
        product = product @ moves(t) * emit[:, t, None, :]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.empty((blocks, k)), np.empty((blocks, k))
    state = np.full(k, 1.0 / k)
    for b in range(blocks):
        enter[b] = state
        state = state @ product[b]
        state = state / state.sum()
    state = np.ones(k)
    for b in range(blocks - 1, -1, -1):
        leave[b] = state
        state = product[b] @ state
        state = state / state.sum()
    forward = np.empty((blocks, STEPS, k))
    state = enter
    for t in range(STEPS):
        state = (state[:, None, :] @ moves(t))[:, 0] * emit[:, t]
        state = state / state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    state = leave
    out = np.empty((blocks, STEPS, k))
    for t in range(STEPS - 1, -1, -1):
        both = forward[:, t] * state
        out[:, t] = both / both.sum(axis=1, keepdims=True)
        state = (moves(t) @ (emit[:, t] * state)[:, :, None])[:, :, 0]
        state = state / state.sum(axis=1, keepdims=True)
    return out.reshape(-1, k)[:n]


def fit(texts: pa.Array, languages: list[str], rounds: int = 4, rate: float = 0.3, seed: int = 1) -> Crf:
    """Fit on texts and their languages: gradient ascent (with per-weight steps) on the chains'
    likelihood, over runs of up to `RUN` words put together at random into chains of `STEPS` words."""
    labels = sorted(set(languages))
    k = len(labels)
    weights, change = np.zeros((BUCKETS, k)), np.zeros((k, k))
    model = Crf(labels, weights, change)
    w = split_unspaced(words(text_column(texts)))
    place = np.arange(len(w.start)) - np.searchsorted(w.doc, w.doc, "left")
    count = w.per_doc[w.doc]
    run_start = np.flatnonzero(place % RUN == 0)
    run_size = np.minimum(RUN, (count - place)[run_start])
    number = {x: i for i, x in enumerate(labels)}
    target = np.array([number[x] for x in languages])
    if k < 2 or not len(run_start):
        return model
    features = _word_features(w)
    inner, owner = _inner_features(w)
    inner_first = np.searchsorted(owner, np.arange(len(w.start) + 1))
    random = np.random.default_rng(seed)
    seen, seen_change = np.full(weights.shape, 1e-6), np.full((k, k), 1e-6)
    chains = max(1, 512 * 32**2 // max(32, k) ** 2)  # fewer at once where there are many languages
    for _ in range(rounds):
        order = random.permutation(len(run_start))
        size = run_size[order]
        line = np.repeat(run_start[order] - np.cumsum(size) + size, size) + np.arange(size.sum())
        line = np.resize(line, (-(-len(line) // STEPS), STEPS))  # the last chain is filled up from the beginning
        for part in np.array_split(line, max(1, len(line) // chains)):
            at = part.reshape(-1)
            spans = inner_first[at + 1] - inner_first[at]
            of = np.repeat(np.arange(len(at)), spans)
            pieces = inner[np.repeat(inner_first[at] - np.cumsum(spans) + spans, spans) + np.arange(len(of))]
            share = 1.0 / np.maximum(spans, 1)
            scores = weights[features[at]].sum(axis=1)
            for label in range(k):
                scores[:, label] += np.bincount(of, weights[pieces, label], len(at)) * share
            begins = np.arange(len(at)) % STEPS == 0
            truth = target[w.doc[at]]
            gap = -marginals(scores, begins, change)
            pairs = _pair_sums(scores, begins, change)
            gap[np.arange(len(at)), truth] += 1
            follows = ~begins[1:]
            want = np.bincount(truth[:-1][follows] * k + truth[1:][follows], minlength=k * k).reshape(k, k)
            step = (want - pairs) / len(at)
            seen_change += step**2
            change += rate * step / np.sqrt(seen_change)
            for label in range(k):
                grad = np.bincount(features[at].ravel(), np.repeat(gap[:, label], features.shape[1]), BUCKETS)
                grad += np.bincount(pieces, (gap[:, label] * share)[of], BUCKETS)
                grad = grad / len(at) ** 0.5 - 1e-5 * weights[:, label]
                seen[:, label] += grad**2
                weights[:, label] += rate * grad / np.sqrt(seen[:, label])
    model.weights = weights.astype(np.float32)
    return model


def _pair_sums(scores: np.ndarray, begins: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Expected number of each transition, over all words that follow another in their text."""
    k = scores.shape[1]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(-1, STEPS, k)
    step = np.exp(change - change.max())
    forward = np.empty_like(emit)
    state = emit[:, 0]
    for t in range(STEPS):
        state = emit[:, t] if t == 0 else (state @ step) * emit[:, t]
        state = state / state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    total, state = np.zeros((k, k)), np.ones((len(emit), k))
    for t in range(STEPS - 1, 0, -1):
        ahead = emit[:, t] * state
        joint = forward[:, t - 1, :, None] * step * ahead[:, None, :]
        total += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = ahead @ step.T
        state = state / state.sum(axis=1, keepdims=True)
    return total


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = 300) -> Crf:
    """Fit on about `per_language` rows of each language, chosen by a hash of `key`; rows without a
    text or language are left out. These rows, and nothing else, come to the driver."""
    rows = sample_by_label(docs.filter(F.col(text).isNotNull()), key, F.col(language), per_language)
    table = rows.select(F.col(text).alias("text"), "label").toArrow()
    return fit(table["text"], table["label"].to_pylist())


def predict(docs: DataFrame, model: Crf, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score` in place of any columns of these names: the language with the
    greatest share of the text's words, each counted by its probabilities, and that share.

    A text that is null or has no letter is `und` with score 0, and so is every text when the model
    knows no language. Repeated rows are judged each for itself; other columns don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names_in = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*names_in)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, lang_pred string, score double"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        limit = SLICE_BYTES * 32**2 // max(32, len(m.labels)) ** 2
        for batch in batches:
            for part, column in slices(batch, text, limit):
                n = len(part)
                letters = np.asarray(pc.match_substring_regex(column, r"\p{L}"))
                w = split_unspaced(words(column))
                share = np.zeros((n, max(1, len(m.labels))))
                if len(w.start) and m.labels:
                    begins = np.append(True, w.doc[1:] != w.doc[:-1])
                    found = marginals(word_scores(w, m.weights), begins, m.change)
                    share = np.stack([sums(found[:, i], w.doc, n) for i in range(len(m.labels))], axis=1)
                    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
                known = letters & bool(m.labels)
                best = share.argmax(axis=1)
                names = [m.labels[b] if ok else UNDETERMINED for b, ok in zip(best, known, strict=True)]
                score = np.where(known, np.clip(share[np.arange(n), best], 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(score)], [*names_in, "lang_pred", "score"])

    return rows.mapInArrow(judge, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a language."""
    docs = read(spark, folder, "documents")
    held_out = residue("doc_id", 4) == 2
    model = train(docs.filter(~held_out))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
