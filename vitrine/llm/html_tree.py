"""A small, forgiving HTML reader: elements as a tree, and text pieces with the block they belong to."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

_OTHER = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
_NAME = r"<(/?)([a-zA-Z][^\s/>]*+)"
#: Comments, declarations and tags. The last group is empty for a tag that never ends.
_TOKEN = re.compile(rf"""{_OTHER}|{_NAME}((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>?)""", re.S)
#: The same for pages with broken quotes: tags end at the next `>`.
_PLAIN_TOKEN = re.compile(rf"{_OTHER}|{_NAME}([^>]*+)(>?)", re.S)
_ATTRIBUTE = re.compile(r"""(?<![^\s=/"'>])([^\s=/"'>]++)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Tags without an end that are read as text before quotes are no longer trusted.
MAX_ENDLESS = 20
#: Elements nested deeper are children of the element at this depth, much as in browsers.
MAX_DEPTH = 512
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text of the page; it ends only with their own end tag.
RAW = frozenset("script style noscript template title textarea iframe svg".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: An element whose start also ends an open one of these, up to the boundary elements.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BOUNDARY = frozenset("ul ol dl table select body article section div".split())


@dataclass
class Tree:
    """Elements in page order: parent (-1 for the root), depth, tag, attributes' text; and text pieces:
    the element each stands in, the number of its block, the text."""

    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    attributes: list[str] = field(default_factory=lambda: [""])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


class _Open:
    """The open elements, innermost last, and where each tag stands among them."""

    def __init__(self) -> None:
        self.nodes, self.tags = [0], [""]
        self.places: dict[str, list[int]] = {}

    def push(self, node: int, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.nodes))
        self.nodes.append(node)
        self.tags.append(tag)

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, place: int) -> None:
        """Close the element at `place` and all within it."""
        while len(self.nodes) > place:
            self.nodes.pop()
            self.places[self.tags.pop()].pop()


def parse(html: str) -> Tree:
    """The tree of a page, in time that grows with its length however untidy it is. Missing end tags,
    stray ones and cut-off pages are taken as they come; a tag that never ends is text."""
    t = Tree()
    opened, block, at, endless = _Open(), 0, 0, 0
    while at < len(html):
        found = (_TOKEN if endless < MAX_ENDLESS else _PLAIN_TOKEN).search(html, at)
        is_text = found is not None and found[2] and not found[4]
        if is_text and endless >= MAX_ENDLESS:
            found = None  # no tag ends from here on
        stop = len(html) if found is None else found.start() + 1 if is_text else found.start()
        if stop > at:
            t.pieces.append((opened.nodes[-1], block, unescape(html[at:stop])))
        if found is None:
            break
        if is_text:
            endless += 1
            at = stop
            continue
        at = found.end()
        closing, tag, rest, _ = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        block += tag in BLOCKS
        if closing:
            place = opened.innermost([tag])
            if place:
                opened.close(place)
            continue
        if tag == "br":
            t.pieces.append((opened.nodes[-1], block, " "))
        if tag in VOID:
            continue
        ended = opened.innermost(_ENDS.get(tag, ("p",) if tag in BLOCKS else ()))
        if ended and ended > opened.innermost(_BOUNDARY):
            opened.close(ended)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if rest.endswith("/") and tag not in BLOCKS:
            continue
        depth = min(len(opened.nodes), MAX_DEPTH)
        t.parent.append(opened.nodes[depth - 1])
        t.depth.append(depth)
        t.tag.append(tag)
        t.attributes.append(" ".join(f"{a} {b or c or d}" for a, b, c, d in _ATTRIBUTE.findall(rest) if a.lower() in ("class", "id", "role")) if "=" in rest else "")
        opened.push(len(t.parent) - 1, tag)
    return t
