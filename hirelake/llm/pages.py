"""Main text of web pages by a tree-structured graphical model.

Each element of a page is content or not.  Its tag, the words in its class, id and
role, its length and its share of links speak for one or the other, and so does the
label of its parent.  Messages passed up and down the tree give every element's
exact probability.  The potentials are learned from labelled pages."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.page_examples import LABEL, example_pages
from hirelake.llm.storage import map_batches, slices

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "iframe", "svg", "object", "select", "textarea", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# A start tag ends an open element of the same group, unless a container lies between.
ENDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "nav", "body", "form", "blockquote"}
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """The labelled elements of a page and its pieces of text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.labels = [-1], [["tag:page"]], ["1"]
        self.pieces: list[tuple[int, int, bool, str]] = []  # element, block, in a link, text
        self.stack: list[tuple[str, int, str | None]] = [("", 0, None)]
        self.block = self.hidden = self.links = 0
        self.feed(CUT_TAG.sub("", html))  # a page cut off within a tag
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.block += tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        group = ENDS.get(tag)
        if group or tag not in INLINE:
            wanted = group or "p"  # any block ends an open paragraph
            for i in range(len(self.stack) - 1, 0, -1):
                if ENDS.get(self.stack[i][0]) == wanted:
                    self._pop(i)
                    break
                if self.stack[i][0] in CONTAINERS:
                    break
        given = {k: v or "" for k, v in attrs}
        label = given.get(LABEL, self.stack[-1][2])
        element = self.stack[-1][1]
        named = " ".join(given.get(k, "") for k in ("class", "id", "role", "itemprop"))
        if tag not in INLINE or named.strip():
            self.parents.append(element)
            element = len(self.parents) - 1
            self.names.append([f"tag:{tag}", *{f"name:{w.lower()}" for w in NAME_WORD.findall(named)}])
            self.labels.append(label)
        self.block += tag not in INLINE
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.stack.append((tag, element, label))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                self._pop(i)
                break
            if tag in INLINE and self.stack[i][0] in CONTAINERS:
                break

    def _pop(self, size: int) -> None:
        for tag, _, _ in self.stack[size:]:
            self.block += tag not in INLINE
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.stack[size:]

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append((self.stack[-1][1], self.block, self.links > 0, data))

    def text(self, chosen: np.ndarray) -> str:
        """The text of the chosen elements: a line for each block."""
        blocks: dict[int, list[str]] = {}
        for element, block, _, piece in self.pieces:
            if chosen[element]:
                blocks.setdefault(block, []).append(piece)
        lines = (" ".join("".join(pieces).split()) for pieces in blocks.values())
        return "\n".join(line for line in lines if line)


@dataclass
class Forest:
    """Elements of many pages at once: ``first[i]`` is page i's root, ``levels`` the
    elements by depth, and ``column``/``element`` the inputs each one has."""

    parents: np.ndarray
    first: np.ndarray
    levels: list[np.ndarray]
    column: np.ndarray
    element: np.ndarray


def build_forest(trees: list[PageTree], inputs: dict[str, int], grow: bool = False) -> Forest:
    first = np.cumsum([0, *(len(t.parents) for t in trees)])
    parents = np.concatenate([np.where(np.array(t.parents) < 0, -1, np.array(t.parents) + at) for t, at in zip(trees, first)])
    size, linked = np.zeros(len(parents)), np.zeros(len(parents))
    for tree, at in zip(trees, first):
        for element, _, in_link, piece in tree.pieces:
            length = len(piece.strip())
            size[at + element] += length
            linked[at + element] += length * in_link
    depth = np.zeros(len(parents), dtype=np.int64)
    for i, parent in enumerate(parents.tolist()):  # parents come before their children
        if parent >= 0:
            depth[i] = depth[parent] + 1
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    for level in levels[:0:-1]:
        np.add.at(size, parents[level], size[level])
        np.add.at(linked, parents[level], linked[level])
    sizes = np.minimum(np.log2(size + 1) // 2, 5).astype(int)
    shares = np.ceil(3 * linked / np.maximum(size, 1)).astype(int)
    column, element = [], []
    names = (n for t in trees for n in t.names)
    for i, (own, a, b) in enumerate(zip(names, sizes.tolist(), shares.tolist())):
        for name in (*own, f"size:{a}", f"links:{b}"):
            number = inputs.setdefault(name, len(inputs)) if grow else inputs.get(name)
            if number is not None:
                column.append(number)
                element.append(i)
    return Forest(parents, first[:-1], levels, np.array(column, dtype=np.int64), np.array(element, dtype=np.int64))


@dataclass
class ContentModel:
    """``weights`` of the inputs for being content, and ``edges[parent, child]``,
    the log potential of each pair of labels."""

    inputs: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray


def marginals(model: ContentModel, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over all trees: the probability that an element is content, and
    of each pair of labels of its parent and itself."""
    number = len(forest.parents)
    own = np.zeros((number, 2))
    own[:, 1] = np.bincount(forest.element, model.weights[forest.column], number)
    below, up = own.copy(), np.zeros((number, 2))
    for level in forest.levels[:0:-1]:  # messages to the parents
        up[level] = np.logaddexp(model.edges[:, 0] + below[level, :1], model.edges[:, 1] + below[level, 1:])
        np.add.at(below, forest.parents[level], up[level])
    above = np.zeros((number, 2))
    pairs = np.full((number, 2, 2), -np.inf)
    for level in forest.levels[1:]:  # and back to the children
        parent = forest.parents[level]
        rest = below[parent] + above[parent] - up[level]
        joint = rest[:, :, None] + model.edges
        above[level] = np.logaddexp(joint[:, 0], joint[:, 1])
        pairs[level] = joint + below[level][:, None, :]
    belief = below + above
    pairs -= np.logaddexp(belief[:, 0], belief[:, 1])[:, None, None]
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), np.exp(pairs)


def fit(pages: list[str], rounds: int = 150, rate: float = 0.5, decay: float = 0.002) -> ContentModel:
    """Maximise the likelihood of the labels that the pages' elements carry."""
    trees = [PageTree(p) for p in pages]
    inputs: dict[str, int] = {}
    forest = build_forest(trees, inputs, grow=True)
    label = np.array([int(x == "1") for t in trees for x in t.labels])
    model = ContentModel(inputs, np.zeros(len(inputs)), np.zeros((2, 2)))
    squares, edge_squares = np.full(len(inputs), 1e-4), np.full((2, 2), 1e-4)
    child = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[forest.parents[child]], label[child]), 1)
    for _ in range(rounds):
        content, pairs = marginals(model, forest)
        pull = np.bincount(forest.column, (label - content)[forest.element], len(inputs)) / len(pages) - decay * model.weights
        edge_pull = (seen - pairs[child].sum(axis=0)) / len(pages) - decay * model.edges
        squares += pull**2
        edge_squares += edge_pull**2
        model.weights += rate * pull / np.sqrt(squares)
        model.edges += rate * edge_pull / np.sqrt(edge_squares)
    return model


def main_texts(pages: list[str | None], model: ContentModel) -> list[str]:
    """The main text of each page, from its whole HTML."""
    if not pages:
        return []
    trees = [PageTree(p or "") for p in pages]
    forest = build_forest(trees, model.inputs)
    content = marginals(model, forest)[0] > 0.5
    return [t.text(content[at : at + len(t.parents)]) for t, at in zip(trees, forest.first)]


def extract_main_text(
    df: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html", model: ContentModel | None = None
) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``df``.

    ``text`` has a line for each block of the article, white space within it as one
    space; null and empty pages give an empty text.  Repeated rows keep a row each;
    other columns are not read.  Without a ``model``, one is trained on the example pages."""
    rows = df.select(F.col(id_column).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    shared = df.sparkSession.sparkContext.broadcast(model or fit(example_pages()))

    def run(batches):
        for batch in slices(batches, 200, 4 << 20):
            texts = main_texts(batch.column(2).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = rows.schema["page_id"].dataType.simpleString()
    return map_batches(rows, run, f"page_id {kind}, url string, text string, n_chars bigint")
