"""Main text of web pages, by boosted trees over DOM nodes and a consistent choice of subtrees.

Every block element becomes a row of numbers: its text and link density, the
words in its class and id, its depth, and how it compares with its siblings.
Gradient-boosted trees turn the row into the odds that the block is part of the
article.  Pages that mark their article themselves provide the training rows.
They are also shown to the trees without those marks, and with comments inside
the article, because many pages mark nothing or mark more than the article.

The choice is made for the whole tree at once.  A subtree is dropped as a whole
or its root is kept and the choice repeats for the children, whichever has the
higher likelihood.  So no kept block can lie inside a dropped one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.llm.sampling import sample_distinct

#: Pages that the trees are fitted to, at most about this many.
SAMPLE_PAGES = 1500
#: Pages whose blocks are scored together.
BATCH_PAGES = 64

#: Elements that hold no text to read.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title",
          "form", "button", "select", "textarea", "input", "label", "option"}
#: Elements that a page's head may hold; anything else ends a head that is still open.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start a block of text of their own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
          "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
          "tr", "ul"}
#: An open element of the second kind ends where one of the first kind starts.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "td", "li", "dd"}
ARTICLE = {"article", "main"}
FRAME = {"nav", "header", "footer", "aside", "menu", "dialog"}
#: Words in a class, id or role that name what surrounds an article, and what holds it.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "disqus", "footer", "header", "legal", "login", "masthead", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "pagination", "pager", "popup", "promo", "related", "reply",
               "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "tags",
               "toolbar", "widget"}
ARTICLE_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
#: Words that keep their meaning on an element around most of the page's text.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "reply"}
#: Columns of :func:`features` that tell of marks: of framing elements, and of the article.
FRAME_COLUMNS, ARTICLE_COLUMNS = [9, 11], [10, 12]
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """A block element; ``parts`` are its own text and its child blocks, in page order."""

    tag: str
    words: set[str]
    parent: Node | None
    parts: list = field(default_factory=list)
    depth: int = 0
    own: int = 0
    links: int = 0
    total: int = 0
    linked: int = 0
    blocks: int = 0
    paragraphs: int = 0
    index: int = 0
    frame: int = 0
    article: int = 0


class _Builder(HTMLParser):
    """Builds the tree of blocks; unclosed and stray tags are allowed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", set(), None)
        self.nodes, self.node, self.open = [self.root], self.root, []
        self.silent, self.anchors = 0, 0

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag == "br":
            self._text("\n")
        if tag in VOID:
            return
        ended = ENDS.get(tag, {"p"} if tag in BLOCKS else set())
        while self.open and self.open[-1][0] in ended:
            self._close()
        node = None
        if tag in BLOCKS:
            words = set(_WORD.findall(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
            node = Node(tag, words, self.node)
            self.node.parts.append(node)
            self.nodes.append(node)
            self.node = node
        self.open.append((tag, node))
        self.silent += tag in SILENT
        self.anchors += tag == "a"

    def _close(self) -> None:
        tag, node = self.open.pop()
        if node is not None:
            self.node = node.parent
        self.silent -= tag in SILENT
        self.anchors -= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._close()
                return
            if self.open[at][0] in BLOCKS and tag not in BLOCKS:
                return  # an inline end tag does not close the block around it

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.silent:
            self._text(data)

    def _text(self, data: str) -> None:
        self.node.parts.append(data)
        size = len(data.strip())
        self.node.own += size
        self.node.links += size if self.anchors else 0


def read_blocks(html: str | None) -> list[Node]:
    """The block elements of a page, parents before children; the first is the root."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return _measured(builder.nodes)


def _measured(nodes: list[Node]) -> list[Node]:
    """Fills in what a block's numbers and marks say; parents come before children."""
    for node in reversed(nodes):
        children = [x for x in node.parts if isinstance(x, Node)]
        node.total = node.own + sum(x.total for x in children)
        node.linked = node.links + sum(x.linked for x in children)
        node.blocks = 1 + sum(x.blocks for x in children)
        node.paragraphs = (node.tag in PROSE and node.own > 0) + sum(x.paragraphs for x in children)
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes):
        node.index, node.depth = i, node.parent.depth + 1 if node.parent else 0
        within = node.parent is not None and inside[node.parent.index]
        # The classes of a page or of a wide wrapper name what else it holds, such as a sidebar.
        page = node.tag in ("html", "body")
        wide = 2 * node.total > nodes[0].total
        names = set() if page else node.words & (COMMENT_WORDS if wide else FRAME_WORDS)
        tagged = node.tag in FRAME
        if within:  # the header of an article holds its title
            names, tagged = names - {"header"}, tagged and node.tag != "header"
        node.frame = len(names) + tagged
        node.article = (0 if page else len(node.words & ARTICLE_WORDS)) + (node.tag in ARTICLE)
        inside[i] = within or node.article > 0
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per block."""
    page = max(nodes[0].total, 1)
    rows, place = [], {}
    for node in nodes:
        around = node.parent or node
        nth = place[id(around)] = place.get(id(around), -1) + 1
        above = rows[around.index] if node.parent else [0.0] * 13
        rows.append([
            np.log1p(node.total), node.total / page, node.total / node.blocks, node.linked / max(node.total, 1),
            node.own / max(node.total, 1), node.paragraphs / node.blocks, node.depth, nth,
            node.total / max(around.total, 1), node.frame, node.article,
            max(above[11], above[9]), max(above[12], above[10])])
    return np.array(rows)


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth: ``column``, ``limit`` by tree and inner node, ``value`` by tree and leaf."""

    base: float
    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for column, limit, value in zip(self.column, self.limit, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(len(value).bit_length() - 1):
                at = 2 * at + 1 + (x[rows, column[at]] > limit[at])
            out += value[at - len(column)]
        return out


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Gradient boosting for the log loss; splits are sought among quantiles of each column."""
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j]) for j in range(x.shape[1])], axis=1)
    share = np.clip(y.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    odds, inner = np.full(len(y), base), 2 ** depth - 1
    columns, limits, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        column, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for node in range(inner):
            mine = np.flatnonzero(at == node)
            best = 1e-6
            for j in range(x.shape[1]):
                g = np.bincount(binned[mine, j], slope[mine], bins).cumsum()
                h = np.bincount(binned[mine, j], curve[mine], bins).cumsum()
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                k = int(gain[:-1].argmax())
                if gain[k] > best:
                    best, column[node], limit[node] = gain[k], j, cuts[k, j]
            at[mine] = 2 * node + 1 + (x[mine, column[node]] > limit[node])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        odds += value[leaf]
        columns.append(column)
        limits.append(limit)
        values.append(value)
    return Trees(base, np.array(columns), np.array(limits), np.array(values))


def choose(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """Which blocks are kept: the likeliest choice in which no kept block has a dropped ancestor.

    A block counts by the length of its own text; the root is always kept.
    """
    gain = log_odds * np.array([np.sqrt(node.own) for node in nodes])
    for node in reversed(nodes[1:]):
        gain[node.parent.index] += max(gain[node.index], 0.0)
    kept = np.zeros(len(nodes), bool)
    for node in nodes:
        kept[node.index] = node.parent is None or (kept[node.parent.index] and gain[node.index] > 0)
    return kept


def joined_text(nodes: list[Node], kept: np.ndarray) -> str:
    """The text of the kept blocks in page order; white space is one space, also between blocks."""
    out: list[str] = []
    stack: list = [nodes[0]]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif kept[part.index]:
            out.append(" ")
            stack.append(" ")
            stack += reversed(part.parts)
    return " ".join("".join(out).split())


def article_labels(nodes: list[Node]) -> np.ndarray:
    """1 inside an element that marks the article, 0 outside it or in framing elements, -1 if the page has none."""
    labels = np.zeros(len(nodes))
    for node in nodes:
        above = labels[node.parent.index] if node.parent else 0
        labels[node.index] = 0 if node.frame else max(above, node.tag in ARTICLE)
    return labels if labels.any() else labels - 1


def comment_on(nodes: list[Node], labels: np.ndarray) -> list[Node]:
    """Turns the second half of a marked article into a comment inside it, and moves the page's frames there too."""
    article = next(node for node in nodes if labels[node.index])
    blocks = [x for x in article.parts if isinstance(x, Node)]
    above, up = set(), article
    while up is not None:
        above.add(up.index)
        up = up.parent
    frames = [x for x in nodes if x.frame and x.parent and not x.parent.frame and x.index not in above]
    comment = Node("div", {"comment"}, article, parts=[x for x in blocks[(len(blocks) + 1) // 2:] if not x.frame])
    for node in frames:
        node.parent.parts = [x for x in node.parent.parts if x is not node]
    moved = {id(x) for x in comment.parts}
    article.parts = [*frames[::2], *(x for x in article.parts if id(x) not in moved), comment, *frames[1::2]]
    for node in comment.parts:
        node.parent = comment
    for node in frames:
        node.parent = article
    order, stack = [], [nodes[0]]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in reversed(node.parts) if isinstance(x, Node)]
    return _measured(order)


def link_text(nodes: list[Node], labels: np.ndarray, least: float = 0.0) -> list[Node]:
    """Turns between ``least`` and all of each article block's text into links."""
    for node in nodes:
        if labels[node.index]:
            node.links = round(node.own * min(1.0, max(least, 1.2 * (node.index * 0.618 % 1) ** 2)))
    return _measured(nodes)


def without_paragraphs(nodes: list[Node], labels: np.ndarray) -> list[Node]:
    """Writes the article's paragraphs as plain ``div`` elements."""
    for node in nodes:
        if labels[node.index]:
            node.tag = node.tag if node.tag in ARTICLE else "div"
    return _measured(nodes)


def in_one_block(nodes: list[Node], labels: np.ndarray) -> list[Node]:
    """Moves all text of an article into its outermost block, as if only line breaks parted it."""
    left = []
    for node in nodes:
        if labels[node.index] and labels[node.parent.index]:
            node.parent.parts = [x for x in node.parent.parts if x is not node]
            top = node.parent
            while labels[top.parent.index]:
                top = top.parent
            top.own, top.links = top.own + node.own, top.links + node.links
            top.parts += [x for x in node.parts if isinstance(x, Node)]
            for x in node.parts:
                if isinstance(x, Node):
                    x.parent = top
        else:
            left.append(node)
    return _measured(left)


def without_wrapper(nodes: list[Node], labels: np.ndarray) -> tuple[list[Node], np.ndarray]:
    """Puts an article's blocks beside the frames of the page; also returns their labels, which no mark tells any more."""
    outermost = {node.index for node in nodes if labels[node.index] and not labels[node.parent.index]}
    left = [node for node in nodes if node.index not in outermost]
    for node in nodes:
        if node.index in outermost:
            blocks = [x for x in node.parts if isinstance(x, Node)]
            at = next(i for i, x in enumerate(node.parent.parts) if x is node)
            node.parent.parts[at: at + 1] = blocks
            for x in blocks:
                x.parent = node.parent
    labels = labels[[node.index for node in left]]
    return _measured(left), labels


def training_rows(html: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of blocks with text of their own, from several versions of a page that marks its article.

    The versions differ in what pages differ in: whether the article and its
    frames are marked, where comments stand, and how text is linked and parted.
    """
    nodes = read_blocks(html)
    labels = article_labels(nodes)
    if labels[0] < 0:
        return np.zeros((0, 13)), np.zeros(0)
    found = []

    def show(nodes: list[Node], *hidden: list[int], labels: np.ndarray | None = None) -> None:
        labels = article_labels(nodes) if labels is None else labels
        x, text = features(nodes), np.array([node.own > 0 for node in nodes])
        for columns in hidden:
            shown = x[text]
            shown[:, columns] = 0
            found.append((shown, labels[text]))

    unmarked = ARTICLE_COLUMNS, ARTICLE_COLUMNS + FRAME_COLUMNS
    show(nodes, [], *unmarked)
    show(link_text(nodes, labels, least=1.0), [])  # a marked article may hold lists of links
    for change in (link_text, without_paragraphs, in_one_block):
        nodes = change(nodes, article_labels(nodes))
        show(nodes, [], *unmarked)
    show(comment_on(read_blocks(html), labels), [], ARTICLE_COLUMNS)
    nodes, moved = without_wrapper(read_blocks(html), labels)
    show(nodes, *unmarked, labels=moved)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


#: For tables in which no page marks its article: drops marked frames and blocks that are mostly links.
UNTRAINED = Trees(0.0, np.array([[11, 9, 9], [3, 3, 3]]), np.array([[0.5, 0.5, 0.5], [0.5, 1.0, 1.0]]),
                  np.array([[1.0, -3.0, -3.0, -3.0], [1.0, 1.0, -3.0, -3.0]]))


def fit_article_trees(pages: DataFrame) -> Trees:
    """Fits the trees to about SAMPLE_PAGES distinct pages that mark their article."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                x, y = training_rows(html)
                if len(y):
                    yield pd.DataFrame({"x": [x.tobytes()], "y": [y.tobytes()]})

    marked = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[\\s/>]"))
    found = sample_distinct(marked, SAMPLE_PAGES).mapInPandas(rows, "x binary, y binary").toPandas()
    if found.empty:
        return UNTRAINED
    return boost(np.frombuffer(b"".join(found["x"])).reshape(-1, 13), np.frombuffer(b"".join(found["y"])))


def extract_text(pages: DataFrame, trees: Trees | None = None) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per row of ``pages``: ``page_id``, ``url``, ``text`` and
    ``n_chars``.  The text is empty if the html is null, empty or without an
    article.  Repeated rows are extracted one by one.
    """
    trees = trees or fit_article_trees(pages)

    def extract(html: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(html), BATCH_PAGES):
            pages = [read_blocks(page) for page in html.iloc[start: start + BATCH_PAGES]]
            odds = trees.log_odds(np.concatenate([features(nodes) for nodes in pages]))
            for nodes, own in zip(pages, np.split(odds, np.cumsum([len(x) for x in pages])[:-1]), strict=True):
                texts.append(joined_text(nodes, choose(nodes, own)))
        return pd.Series(texts, dtype=object)

    text = F.pandas_udf(extract, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
