"""The main text of web pages, by classifying flat blocks of text.

A page is cut into blocks at its block-level tags. A block is described by its words and link density,
those of the blocks before and after it, and the kind of container it lies in. A small decision tree,
trained on the labelled table below, tells article text from the rest. Character references are
decoded, white space inside a block becomes one space, and blocks are joined by one space.

Null and empty pages give an empty text; repeated rows are judged alike; an empty table gives an empty
result; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Labelled blocks: words, link density, the same for the block before and the one after, container (1 article,
#: -1 menu, notice, advert and the like, 0 neither), and 1 for main text.
LABELLED_BLOCKS = """
6   0.0   7  0.0   80 0.0    1  1
80  0.0   6  0.0   40 0.0    1  1
1   0.0   80 0.0   3  0.0    1  1
3   1.0   40 0.0   60 0.0    1  1
25  0.4   60 0.1   0  0.0    1  1
120 0.05  0  0.0   0  0.0    1  1
1   0.0   1  1.0   60 0.0    1  1
2   1.0   2  1.0   2  1.0    1  1
1   1.0   1  1.0   70 0.0    1  1
12  0.9   5  1.0   9  0.8    1  1
40  0.8   12 0.9   30 0.9    1  1
6   0.0   2  1.0   3  1.0    1  1
5   0.0   3  1.0   0  0.0    1  1
3   0.0   4  0.0   2  1.0    1  1
7   0.3   90 0.2   0  0.0    1  1
12  0.0   1  1.0   6  0.0   -1  0
1   1.0   1  1.0   1  1.0   -1  0
60  0.0   90 0.0   4  0.0   -1  0
30  0.1   2  0.0   25 0.0   -1  0
9   0.0   70 0.0   0  0.0   -1  0
150 0.0   40 0.0   80 0.0   -1  0
5   0.2   0  0.0   3  0.0   -1  0
70  0.0   2  1.0   50 0.0   -1  0
45  0.1   70 0.0   30 0.0   -1  0
22  0.0   45 0.1   60 0.0   -1  0
8   0.0   60 0.0   55 0.0   -1  0
90  0.2   8  0.0   2  1.0   -1  0
300 0.0   5  0.0   3  0.0   -1  0
40  0.0   0  0.0   0  0.0   -1  0
70  0.0   2  1.0   50 0.0    0  1
45  0.1   70 0.0   30 0.0    0  1
22  0.0   45 0.1   60 0.0    0  1
8   0.0   60 0.0   55 0.0    0  1
4   0.0   35 0.0   70 0.1    0  1
90  0.2   8  0.0   2  1.0    0  1
300 0.0   5  0.0   3  0.0    0  1
40  0.0   0  0.0   0  0.0    0  1
3   0.0   0  0.0   0  0.0    0  1
2   1.0   2  1.0   2  1.0    0  0
1   1.0   1  1.0   70 0.0    0  0
12  0.9   5  1.0   9  0.8    0  0
40  0.8   12 0.9   30 0.9    0  0
6   0.0   2  1.0   3  1.0    0  0
5   0.0   3  1.0   0  0.0    0  0
3   0.0   4  0.0   2  1.0    0  0
7   0.3   90 0.2   0  0.0    0  0
1   1.0   0  0.0   2  0.0    0  0
1   1.0   0  0.0   60 0.0    0  0
1   1.0   0  0.0   1  1.0    0  0
2   1.0   1  1.0   3  0.0    0  0
5   1.0   0  0.0   8  0.0    0  0
14  1.0   0  0.0   2  0.0    0  0
14  1.0   0  0.0   90 0.0    0  0
70  0.9   0  0.0   5  0.0    0  0
70  1.0   3  0.0   50 0.0    0  0
2   1.0   60 0.0   0  0.0    0  0
2   1.0   60 0.0   1  1.0    0  0
2   0.0   1  1.0   60 0.0    0  1
4   0.0   2  1.0   80 0.0    0  1
3   0.0   14 1.0   60 0.0    0  1
7   0.0   1  1.0   25 0.1    0  1
60  0.0   1  1.0   40 0.0    0  1
"""

_NOT_SHOWN = {"head", "title", "noscript", "template", "svg", "select", "button", "textarea", "iframe", "object"}
_APART = {"nav", "aside", "footer", "form", "menu", "dialog"}
_ARTICLE = {"article", "main"}
_CONTAINERS = _NOT_SHOWN | _APART | _ARTICLE | {"header", "div", "section", "ul", "ol", "table"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Words of class, id and role values that name a part beside the article.
_APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|"
    r"newsletter|notices?|pop-?up|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)


#: Names of parts that can be longer than the article, and read like one.
_REPLIES = re.compile(r"(?:^|\s)(?:(?:post|article|entry|user)[_-])?(?:comments?|disqus)(?=$|[\s_-])", re.IGNORECASE)

#: A comment as browsers read it: one that is never closed takes the rest of the page.
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_TAG = re.compile(r"<[A-Za-z/!?]")


@dataclass
class Container:
    """An open or closed container. ``words`` and ``article_words`` are those outside links."""

    tag: str
    parent: Container | None = None
    shown: bool = True
    names: str = ""
    words: int = 0
    article_words: int = 0
    kind: int = 0  # as in the labelled table

    @property
    def named_apart(self) -> bool:
        return bool(self.names and _APART_NAMES.search(self.names))


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    within: Container | None = None

    @property
    def container(self) -> int:
        return self.within.kind if self.within else 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Collects the blocks of one page. ``open`` holds the containers around the current place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Container("")
        self.containers = [self.page]
        self.open: list[Container] = []
        self.counts: Counter[str] = Counter()
        self.links = 0
        self.found = [Block()]

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of the comment at ``i``. Scripts, styles and attributes never get here; titles and text fields do,
        but hold plain text."""
        if self.open and self.open[-1].tag in ("title", "textarea"):
            return i + len("<!--")
        return _COMMENT.match(self.rawdata, i).end()

    def _next(self) -> None:
        if self.found[-1].parts:
            self.found.append(Block())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag not in _INLINE:
            self._next()
        if tag == "body":
            self.open.clear()
            self.counts.clear()
        if tag in _CONTAINERS:
            around = self.open[-1] if self.open else self.page
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append(Container(tag, around, around.shown and tag not in _NOT_SHOWN, names))
            self.containers.append(self.open[-1])
            self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in _INLINE:
            self._next()
        while self.counts[tag]:
            closed = self.open.pop().tag
            self.counts[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        within = self.open[-1] if self.open else self.page
        if within.shown and self.cdata_elem is None:
            block, words = self.found[-1], len(data.split())
            block.parts.append(data)
            block.within = within
            block.linked += self.links * words
            within.words += (1 - self.links) * words

    def judge(self) -> None:
        """Sets the kind of every container, once the page is read.

        A form, or a part named like a menu or advert, that holds most of the page is a wrapper around the article:
        it is judged like what surrounds it. Replies are no measure of the page, as they can outgrow the article."""
        for c in reversed(self.containers[1:]):  # inner ones first
            if c.tag in _ARTICLE and not c.named_apart:
                c.article_words = c.words
            if _REPLIES.search(c.names) and not c.article_words:
                c.words = 0
            c.parent.words += c.words
            c.parent.article_words += c.article_words
        for c in self.containers[1:]:
            c.kind = c.parent.kind
            if c.tag == "main" or c.tag in _ARTICLE and c.kind == 0:
                c.kind = 1
            elif c.tag in _APART - {"form"} or c.tag == "header" and c.kind == 0:
                c.kind = -1
            elif (c.tag == "form" or c.named_apart) and not self._wraps(c):
                c.kind = -1

    def _wraps(self, c: Container) -> bool:
        if c.article_words:
            return 2 * c.article_words > self.page.article_words and 4 * c.words > self.page.words
        return 2 * c.words > self.page.words and 10 * self.page.article_words < c.words


def blocks(html: str) -> list[Block]:
    """The blocks of a page that have text."""
    parser = _Blocks()
    # A tag that is never closed takes the rest of the page, as in browsers.
    last = html.rfind(">") + 1
    unclosed = _TAG.search(html, last)
    parser.feed(html[: unclosed.start()] if unclosed else html)
    parser.close()
    parser.judge()
    return [block for block in parser.found if block.text]


def features(found: list[Block]) -> np.ndarray:
    """One row a block, with the columns of the labelled table."""
    own = np.array([(n := len(b.text.split()), min(b.linked / n, 1)) for b in found]).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:], np.array([[b.container] for b in found]).reshape(-1, 1)])


Tree = float | tuple[int, float, "Tree", "Tree"]


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """A decision tree by Gini impurity: (column, limit, tree up to the limit, tree above it), or a leaf's share."""
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = (np.inf, 0, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            sides = [labels[rows[:, column] <= limit], labels[rows[:, column] > limit]]
            best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), column, float(limit)))
    _, column, limit = best
    if best[0] == np.inf:
        return float(labels.mean())
    low = rows[:, column] <= limit
    return column, limit, train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1)


def share(tree: Tree, row: np.ndarray) -> float:
    """The share of main text among the training blocks that fall where ``row`` falls."""
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def default_tree() -> Tree:
    """The tree trained on the labelled table."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str, tree: Tree) -> str:
    """The blocks that the tree takes for main text, joined by a space."""
    found = blocks(html)
    return " ".join(block.text for block, row in zip(found, features(found)) if share(tree, row) > 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, text and n_chars (its code points)."""
    rows, tree = pages.select("page_id", "url", "html"), default_tree()
    kinds = [f.dataType.simpleString() for f in rows.schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            columns.append(pa.array([len(t) for t in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
