"""Words, shingles, chains and trees against plain Python versions."""

import itertools
import re

import numpy as np
import pyarrow as pa

from vitrine.llm import html_tree, language_id, main_text
from vitrine.llm.shingles import shingle_sets
from vitrine.llm.text import text_column, words

TEXTS = ["The cat  sat\n", None, "", "é À\tx\x0b漢字", " a", "b ", "x" * 5, " \r\f ", "one two three four five six", "\u00a0 b"]


def test_words_are_runs_between_ascii_white_space():
    w = words(text_column(pa.array(TEXTS)))
    found = [[] for _ in TEXTS]
    for a, b, doc in zip(w.start, w.end, w.doc, strict=True):
        found[doc].append(bytes(w.data[a:b]).decode())
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    lower = [x.encode().lower() for t in found for x in t]
    assert len(set(w.hash.tolist())) == len(set(lower))


def test_shingle_sets_count_different_five_word_runs():
    texts = ["a b c d e f a b c d e", "A B C D E f", "a b", "b a", "", "a b c d e"]
    sets, offsets = shingle_sets(text_column(pa.array(texts)))
    parts = [set(sets[a:b].tolist()) for a, b in itertools.pairwise(offsets)]
    assert [len(p) for p in parts] == [6, 2, 1, 1, 0, 1]
    assert parts[1] < parts[0] and parts[5] < parts[0] and parts[2] != parts[3]


def test_chain_marginals_equal_the_sum_over_all_labellings():
    random = np.random.default_rng(0)
    scores, change = random.normal(size=(7, 2)), random.normal(size=(2, 2))
    begins = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    want, total = np.zeros((7, 2)), 0.0
    for labels in itertools.product((0, 1), repeat=7):
        log = sum(scores[i, s] for i, s in enumerate(labels))
        log += sum(change[labels[i - 1], labels[i]] for i in range(7) if not begins[i])
        total += np.exp(log)
        want[np.arange(7), labels] += np.exp(log)
    assert np.allclose(language_id.marginals(scores, begins, change), want / total)


def test_long_chains_cross_blocks_exactly():
    random = np.random.default_rng(1)
    n = 3 * language_id.STEPS + 5
    scores, change, begins = random.normal(size=(n, 3)), random.normal(size=(3, 3)), np.arange(n) % 50 == 0
    whole = language_id.marginals(scores, begins, change)
    for a in range(0, n, 50):
        assert np.allclose(whole[a : a + 50], language_id.marginals(scores[a : a + 50], begins[a : a + 50], change))


def test_tree_marginals_equal_the_sum_over_all_states():
    tree = html_tree.parse("<div class=x>a<p>b</p><p>c<b>d</b></p></div><nav>e</nav>")
    nodes = main_text.lay_out([tree])
    random = np.random.default_rng(2)
    model = main_text.TreeModel(random.normal(size=main_text.BUCKETS), random.normal(size=(2, 2)))
    own = np.bincount(nodes.owner, model.weights[nodes.bucket], len(nodes.parent))
    want, total = np.zeros(len(own)), 0.0
    for states in itertools.product((0, 1), repeat=len(own)):
        log = own @ states + sum(model.pair[states[p], s] for p, s in zip(nodes.parent, states, strict=True) if p >= 0)
        total += np.exp(log)
        want += np.exp(log) * np.array(states)
    assert np.allclose(main_text.marginals(nodes, model)[0], want / total)
