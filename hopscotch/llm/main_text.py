"""The main text of web pages, by a graphical model on the tree of their elements.

Every block element is either part of the main text or not. How likely that is
depends on its tag, its class names and its own text, each weighed apart for elements
inside and outside of main text. These potentials are learnt from labelled pages. On a tree, sum-product
message passing is exact: one pass from the leaves up and one from the root down
give each element's probability given the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.labelled_pages import LABELLED_PAGES

#: Elements that begin a new block of text; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("hr".split())
#: Elements whose content is never shown as text of the page.
UNSHOWN = frozenset("head iframe noscript object script select style svg template textarea title video audio".split())
#: Starting one of these ends an open one of the same group, if no list or table begins between them.
SIBLINGS = {t: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for t in group}
CONTAINERS = frozenset("ol ul menu dl table".split())
NAMES = re.compile("[a-z]+")
LONG_TEXT = 80
RIGHTS = re.compile(r"©|\(c\) ?\d{4}|copyright|all rights reserved", re.IGNORECASE)


@dataclass
class Node:
    parent: int
    traits: list[str]
    main: bool = False
    chars: int = 0
    linked: int = 0
    rights: bool = False
    held: int = 0
    held_linked: int = 0


@dataclass
class Page(HTMLParser):
    """The block elements of a page, parents first, and the runs of text between their borders."""

    html: str
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, [])])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.unshown: list[str] = []
        self.links = 0
        self.fresh = True
        self.feed(self.html)
        self.close()
        for node in reversed(self.nodes[1:]):
            parent = self.nodes[node.parent]
            parent.held += node.chars + node.held
            parent.held_linked += node.linked + node.held_linked

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.unshown.clear()
        if tag in UNSHOWN:
            self.unshown.append(tag)
        self.links += tag == "a"
        if tag == "br" and not self.fresh:
            self.runs[-1][1].append(" ")
        if tag not in BLOCKS:
            return
        self.fresh = True
        if self.stack[-1][0] == "p":
            self.stack.pop()
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] in SIBLINGS.get(tag, ()):
                del self.stack[k:]
                break
            if self.stack[k][0] in CONTAINERS:
                break
        given = dict(attrs)
        names = NAMES.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role")).lower())
        parent = self.stack[-1][1]
        main = "data-main" in given or self.nodes[parent].main and "data-other" not in given
        self.nodes.append(Node(parent, [f"<{tag}>", *sorted(set(names))], main))
        if tag not in VOID:
            self.stack.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unshown:
            del self.unshown[self.unshown.index(tag) :]
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.fresh = True
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k][0] == tag:
                    del self.stack[k:]
                    break

    def handle_data(self, data: str) -> None:
        if self.unshown:
            return
        at = self.stack[-1][1]
        if self.fresh:
            self.runs.append((at, []))
            self.fresh = False
        self.runs[-1][1].append(data)
        if text := data.strip():
            node = self.nodes[at]
            node.chars += len(text)
            node.linked += len(text) * bool(self.links)
            node.rights = node.rights or bool(RIGHTS.search(text))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSHOWN:
            self.handle_endtag(tag)

    def blocks(self) -> list[tuple[int, str]]:
        """The element and the text of each run that has any, white space as single spaces."""
        joined = ((at, " ".join("".join(parts).split())) for at, parts in self.runs)
        return [(at, text) for at, text in joined if text]


def traits(node: Node) -> list[str]:
    """What is known of an element by itself: its tag, names, how much unlinked text it has or holds, and whether it claims rights."""
    if not node.chars:
        return [*node.traits, "holds links" if node.held_linked > 0.6 * node.held else "holds text"] if node.held else node.traits
    if node.linked > 0.6 * node.chars:
        return [*node.traits, "all links"]
    size = "long text" if node.chars - node.linked > LONG_TEXT else "text"
    return [*node.traits, size, *["rights"] * node.rights]


def softplus(x: float) -> float:
    return max(x, 0.0) + log1p(exp(-abs(x)))


def chance(x: float) -> float:
    return 1 / (1 + exp(-max(-300.0, min(300.0, x))))


@dataclass(frozen=True)
class ContentModel:
    """How much each trait speaks for main text: of any element, of one inside main text, and of one outside.

    What is not main text has no weight of its own, whatever stands around it. So an
    unwanted element says nothing against its parent, while a paragraph speaks for it.
    """

    root: float
    traits: dict[str, tuple[float, float, float]]

    def weigh(self, node: Node) -> tuple[float, float]:
        """The log-odds of ``node`` outside and inside main text, before looking at what it holds."""
        any_, out, in_ = (sum(w) for w in zip((0.0, 0.0, 0.0), *(self.traits[t] for t in traits(node) if t in self.traits), strict=True))
        return any_ + out, any_ + in_

    def probabilities(self, page: Page) -> tuple[list[float], list[tuple[float, float]]]:
        """Each element's probability of being main text given the whole page, and how it splits into outside and inside a main parent."""
        nodes = page.nodes
        own = [self.weigh(n) for n in nodes]
        held, sent = [0.0] * len(nodes), [0.0] * len(nodes)  # all messages are log-odds
        for k in range(len(nodes) - 1, 0, -1):
            out, in_ = own[k]
            sent[k] = softplus(in_ + held[k]) - softplus(out + held[k])
            held[nodes[k].parent] += sent[k]
        full, split = [self.root + held[0]], [(chance(self.root + held[0]), 0.0)]
        for k in range(1, len(nodes)):
            above = chance(full[nodes[k].parent] - sent[k])
            out, in_ = (log(max(share, 1e-300)) + w + held[k] for share, w in zip((1 - above, above), own[k], strict=True))
            full.append(max(out, in_) + log1p(exp(-abs(out - in_))))
            split.append((chance(full[k]) * chance(out - in_), chance(full[k]) * chance(in_ - out)))
        return [chance(x) for x in full], split


def train(labelled: list[str], rounds: int = 120, decay: float = 0.002) -> ContentModel:
    """A model from pages with marked main text.

    The weights climb the likelihood of the labels: its slope is the difference
    between the labels and the probabilities that message passing gives.
    """
    pages = [Page(html) for html in labelled]
    held = Counter(t for p in pages for n in p.nodes for t in traits(n))
    weights = dict.fromkeys(held, (0.0, 0.0, 0.0))
    model = ContentModel(root=-5.0, traits=weights)
    for _ in range(rounds):
        slope = {t: [0.0, 0.0] for t in held}
        for page in pages:
            for node, (out, in_) in zip(page.nodes, model.probabilities(page)[1], strict=True):
                inside = node.parent >= 0 and page.nodes[node.parent].main
                for trait in traits(node):
                    slope[trait][0] += (node.main and not inside) - out
                    slope[trait][1] += (node.main and inside) - in_
        for trait, (out, in_) in slope.items():
            weights[trait] = tuple(w + d / (1 + held[trait]) - decay * w for w, d in zip(weights[trait], (out + in_, out, in_), strict=True))
    return model


@lru_cache(maxsize=1)
def default_model() -> ContentModel:
    return train(LABELLED_PAGES)


def main_text(html: str, model: ContentModel) -> str:
    """The blocks of main text in page order, one to a line; empty if there is none."""
    page = Page(html)
    sure, _ = model.probabilities(page)
    return "\n".join(text for at, text in page.blocks() if sure[at] > 0.5)


def extracted(html: Column, model: ContentModel | None = None) -> Column:
    """The main text of a page as a column. A null page has an empty text; pages of any length are read whole."""
    model = model or default_model()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", model) for p in pages], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars``; one row per input row.

    ``model`` comes from :func:`train`; by default it is trained on the labelled pages of this package.
    """
    texts = pages.select("page_id", "url", extracted(F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
