"""Main text of web pages, by a tree-structured graphical model of their elements.

Every element of a page is either part of the article or not. How it looks (its tag, the words in
its class and id, how much text and how many links it holds) speaks for one or the other, and
potentials between parent and child say how often both agree. Messages passed up the tree and down
again give every element's exact chance, given the whole page; text in elements that are more likely
part of the article is kept. Weights and potentials are learned from labelled pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.html_tree import Tree, parse
from vitrine.llm.tables import read

BUCKETS = 1 << 14
LINKS = frozenset(("a", "button"))
MARK = "data-article"


@dataclass
class Nodes:
    """Elements of some pages laid end to end: parent's number (-1 for a page's root), depth, and
    their features as (element, bucket) pairs."""

    parent: np.ndarray
    depth: np.ndarray
    owner: np.ndarray
    bucket: np.ndarray


@dataclass
class TreeModel:
    """Weights for "part of the article", and log potentials by parent's and child's state."""

    weights: np.ndarray
    pair: np.ndarray


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


_known: dict[str, int] = {}


def _features(t: Tree) -> list[list[int]]:
    """Each element's feature buckets."""
    n = len(t.tag)
    chars, linked, stops = [0] * n, [0] * n, [0] * n
    for node, _, text in t.pieces:
        size = len(text.strip())
        chars[node] += size
        stops[node] += text.count(".") + text.count(",")
    own = chars[:]
    for i in range(n - 1, 0, -1):
        p = t.parent[i]
        if t.tag[i] in LINKS:
            linked[i] = chars[i]
        chars[p] += chars[i]
        linked[p] += linked[i]
        stops[p] += stops[i]
    out = []
    for i in range(n):
        size = chars[i]
        share = 0 if not size else 1 + 4 * linked[i] // size
        names = [
            f"tag {t.tag[i]}",
            f"size {size.bit_length() // 2}",
            f"own {own[i].bit_length() // 2}",
            f"links {share}",
            f"stops {min(3, 200 * stops[i] // size) if size else -1}",
            f"links and size {share} {size.bit_length() // 3}",
            *(f"word {w}" for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", t.attributes[i]).lower())),
        ]
        row = []
        for name in names:
            if name not in _known:
                if len(_known) > 200_000:
                    _known.clear()
                _known[name] = _bucket(name)
            row.append(_known[name])
        out.append(row)
    return out


def lay_out(trees: list[Tree]) -> Nodes:
    parent, depth, owner, bucket = [], [], [], []
    for t in trees:
        first = len(parent)
        parent += [p + first if p >= 0 else -1 for p in t.parent]
        depth += t.depth
        for i, row in enumerate(_features(t), first):
            owner += [i] * len(row)
            bucket += row
    return Nodes(*(np.array(x, np.int64) for x in (parent, depth, owner, bucket)))


def marginals(nodes: Nodes, model: TreeModel) -> tuple[np.ndarray, np.ndarray]:
    """Each element's chance of being part of the article, and the summed chances of the states of
    all parents and children, by sum-product: messages from the leaves up, then from the roots down."""
    n = len(nodes.parent)
    up = np.zeros((n, 2))
    up[:, 1] = np.bincount(nodes.owner, model.weights[nodes.bucket], n)
    order = np.argsort(nodes.depth, kind="stable")
    ends = np.searchsorted(nodes.depth[order], np.arange(nodes.depth.max(initial=0) + 2))
    sent = np.zeros((n, 2))
    levels = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    for level in reversed(levels[1:]):
        message = np.logaddexp(model.pair[:, 0] + up[level, 0, None], model.pair[:, 1] + up[level, 1, None])
        sent[level] = message
        np.add.at(up, nodes.parent[level], message)
    all_of = up.copy()
    pairs = np.zeros((2, 2))
    for level in levels[1:]:
        above = all_of[nodes.parent[level]] - sent[level]
        joint = above[:, :, None] + model.pair + up[level][:, None, :]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        chance = np.exp(joint)
        pairs += (chance / chance.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        all_of[level] = up[level] + np.logaddexp(above[:, 0, None] + model.pair[0], above[:, 1, None] + model.pair[1])
        all_of[level] -= all_of[level].max(axis=1, keepdims=True)
    return 1 / (1 + np.exp(np.clip(all_of[:, 0] - all_of[:, 1], -500, 500))), pairs


def fit(trees: list[Tree], labels: list[np.ndarray], rounds: int = 80, rate: float = 0.3) -> TreeModel:
    """Maximum likelihood of the labelled trees by gradient ascent with per-weight steps."""
    nodes, truth = lay_out(trees), np.concatenate(labels).astype(np.int64)
    model = TreeModel(np.zeros(BUCKETS), np.zeros((2, 2)))
    seen, seen_pair = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    child = np.flatnonzero(nodes.parent >= 0)
    want = np.bincount(truth[nodes.parent[child]] * 2 + truth[child], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        chance, pairs = marginals(nodes, model)
        grad = np.bincount(nodes.bucket, (truth - chance)[nodes.owner], BUCKETS) / len(truth) - 1e-5 * model.weights
        step = (want - pairs) / len(truth)
        seen += grad**2
        seen_pair += step**2
        model.weights += rate * grad / np.sqrt(seen)
        model.pair += rate * step / np.sqrt(seen_pair)
    return model


#: Elements that hold articles, and elements that don't, as sites commonly write them.
ARTICLE = """article|main|div class="content"|div class="post-content"|div class="entry-content"|section id="story"|div id="article-body"
div class="article text"|div role="main"|article class="post"|section class="main-text"|div|section|div id="main"|div class="body copy\"""".replace("\n", "|").split("|")
AROUND = """nav|header|footer|aside|form|div class="ad"|div class="ads banner"|div class="advert"|div class="advertisement"|div class="sponsored promo"
div id="comments"|section class="comments"|div class="comment reply"|ol class="comment-list"|div class="user-comment"|div class="cookie-notice"|div class="cookie consent banner"
div class="notice"|div class="alert"|div class="popup modal overlay"|div class="newsletter subscribe signup"|div class="sidebar"|div id="sidebar"|aside class="widget"
div class="related"|section class="related-posts recommended"|div class="share social"|ul class="menu"|div class="menu navigation navbar"|div role="navigation"|div class="breadcrumb"
div class="site-header masthead"|div class="footer copyright legal"|div id="footer"|div id="header"|div class="login search"|div class="author tags meta"|div class="discussion responses"|dialog""".replace("\n", "|").split("|")


def labelled_pages(n: int = 400, seed: int = 1) -> list[str]:
    """Made-up pages in which `data-article` marks the elements of the article: articles and their
    surroundings in many usual forms and orders, with text of no meaning."""
    r = random.Random(seed)
    styles = (("",), ("", "", "", "", "", ",", "."), ("!!",), (" |", "", "."))
    stops = styles[1]

    def text(low: int, high: int) -> str:
        size = int(low * (high / low) ** r.random())
        return " ".join("x" * r.randint(1, 9) + r.choice(stops) for _ in range(size))

    def element(name: str, inside: str, mark: str = "") -> str:
        return f"<{name}{mark}>{inside}</{name.split()[0]}>"

    def around() -> str:
        name = r.choice(AROUND)
        links = "".join(element("li", element('a href="/x"', text(1, 3))) for _ in range(r.randint(2, 8)))
        inside = r.choice((element("ul", links), text(2, 60), element("p", text(3, 80)) * r.randint(1, 3), element("h3", text(1, 4)) + element("p", text(3, 60))))
        return element(name, r.choice((inside, element("div", inside))))

    def article() -> str:
        mark = f" {MARK}"
        parts = [element(r.choice(("h1", "h2")), text(2, 12), mark)]
        for _ in range(r.randint(1, 9)):
            inline = r.choice(("", element("b", text(1, 40), mark), element('a href="/x"', text(1, 4), mark), element("em", text(1, 3), mark)))
            plain = element("p", text(1, r.choice((100, 200, 2000))) + inline, mark)
            listed = element("ul", element("li", text(2, 20), mark) * r.randint(2, 4), mark)
            parts.append(r.choice((plain, plain, plain, plain, plain, listed, element("blockquote", plain, mark), element("h2", text(1, 8), mark))))
            if r.random() < 0.12:
                parts.append(around())
        return element(r.choice(ARTICLE), "".join(parts), mark)

    pages = []
    for _ in range(n):
        stops = r.choice(styles)
        inner = "".join(around() for _ in range(r.randint(0, 4))) + article() + "".join(around() for _ in range(r.randint(0, 5)))
        pages.append(element("html", element("body", element('div class="page wrapper"', inner) if r.random() < 0.4 else inner)))
    return pages


def train(pages: list[str] | None = None) -> TreeModel:
    """Fit on pages in which the attribute `data-article` marks each element of the article; by default
    on `labelled_pages`."""
    trees, labels = [], []
    for html in pages or labelled_pages():
        marked = [m.group(0).rstrip(">").endswith(MARK) for m in re.finditer(r"<[a-z][^>]*>", html)]
        trees.append(parse(html.replace(f" {MARK}", "")))
        labels.append(np.array([False, *marked]))
    return fit(trees, labels)


def article_text(t: Tree, keep: np.ndarray) -> str:
    """Text of the kept elements: one line a block, white space within it as single spaces."""
    lines: list[list[str]] = []
    last = None
    for node, block, text in t.pieces:
        if keep[node]:
            if block != last:
                lines.append([])
                last = block
            lines[-1].append(text)
    return "\n".join(line for line in (" ".join("".join(x).split()) for x in lines) if line)


def extract(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """`pages` without `html`, with `text` (the article's, empty if there is none) and `n_chars`, in place
    of any columns of these names.

    A null or empty page has an empty text. Repeated rows are read each for itself.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    rows = pages.select(*[F.col(c) for c in keep], F.coalesce(html, F.lit("")).alias("html"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "html"), "text string, n_chars long"])

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                trees = [parse(h) for h in part.column(len(keep)).to_pylist()]
                inside = marginals(lay_out(trees), shared.value)[0] > 0.5
                ends = np.cumsum([0, *(len(t.tag) for t in trees)])
                texts = [article_text(t, inside[a:b]) for t, a, b in zip(trees, ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], [*keep, "text", "n_chars"]
                )

    return rows.mapInArrow(read_pages, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, folder, "pages").select("page_id", "url", "html"), train())
