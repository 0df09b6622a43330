"""Main text of web pages by a tree-structured graphical model over the DOM.

Every element and every run of text is a node that is either main text or not.  A node's own
potential comes from its tag, names and text; parent-child potentials make neighbours agree.
Sum-product messages, first from the leaves up and then from the root down, give each node its
exact marginal.  The potentials are trained on labelled pages by gradient ascent on their
likelihood, for which the same messages supply the expected counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from importlib import resources
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockflow.llm.bpe import small_batches

UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
#: Elements that an opening tag ends without a closing tag.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
        "dd": {"dt", "dd"}, "option": {"option"}, "body": {"head"}}
TAGS = ["article main", "nav menu", "header", "footer", "aside", "form button fieldset", "h1 h2 h3 h4 h5 h6", "p blockquote pre",
        "ul ol li dl dt dd", "table tbody tr td th", "div section", "html body #page", "#text"]
#: Parts of class, id and role names that tell what an element is for.
NAMES = ["article|post|entry|story|content(?!info)|main|body|text", "nav|menu|breadcrumb|topbar|tabs|toc|pag(er|ination)",
         "footer|copyright|contentinfo|legal|imprint", "header|masthead", "sidebar|widget|related|complementary|aside|recommend",
         r"\bads?\b|advert|promo|sponsor|banner|\bad[-_]", "comment|respon|repl(y|ies)|disqus",
         "notice|cookie|consent|alert|newsletter|popup|modal|subscri|gdpr", "form|search|log-?in|share|social"]
NAME_AT = [re.compile(x) for x in NAMES]
TAG_AT = {tag: i for i, tags in enumerate(TAGS) for tag in tags.split()}
WIDTH = len(TAGS) + len(NAMES) + 5


@dataclass
class Tree:
    """Nodes in page order, parents first; ``text`` is None for elements."""

    parent: list[int] = field(default_factory=list)
    found: list[list[tuple[int, float]]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    label: list[bool] = field(default_factory=list)


class Builder(HTMLParser):
    """Builds the tree of block elements; inline elements only mark what text is linked."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tree, self.open = Tree(), []
        self.run: list[str] = []
        self.unseen, self.links, self.linked, self.label = "", 0, 0, False
        self.element("#page", [])

    def element(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        names = dict(attributes)
        words = " ".join(names.get(x) or "" for x in ("class", "id", "role")).lower()
        found = [(TAG_AT.get(tag, TAG_AT["div"]), 1.0)]
        if words.strip():
            found += [(len(TAGS) + i, 1.0) for i, at in enumerate(NAME_AT) if at.search(words)]
        before = self.open[-1][2] if self.open else False
        label = "data-main" in names or before and "data-other" not in names
        self.open.append((tag, self.add(found, None, label), label))

    def add(self, found: list[tuple[int, float]], text: str | None, label: bool) -> int:
        tree = self.tree
        tree.parent.append(self.open[-1][1] if self.open else -1)
        tree.found.append(found)
        tree.text.append(text)
        tree.label.append(label)
        return len(tree.parent) - 1

    def flush(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            at = len(TAGS) + len(NAMES)
            self.add([(TAG_AT["#text"], 1.0), (at, log1p(len(text)) / 5), (at + 1, min(1.0, self.linked / len(text))),
                      (at + 2, float(text[-1] in ".!?:\"'")), (at + 3, float(text.startswith("©")))],
                     text, self.open[-1][2])
        self.run, self.linked = [], 0

    def close_to(self, place: int) -> None:
        self.flush()
        del self.open[place:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen and not (self.unseen == "head" and tag == "body"):
            return
        self.unseen = ""
        if tag in UNSEEN:
            self.unseen = tag
        elif tag in ("br", "hr"):
            self.run.append(" ")
        elif tag in INLINE:
            self.links += tag == "a"
        elif tag not in VOID:
            last = self.open[-1][0]
            if last == "p" or last in ENDS.get(tag, ()):
                self.close_to(len(self.open) - 1)
            if self.open[-1][0] in ENDS.get(tag, ()):
                self.close_to(len(self.open) - 1)
            self.flush()
            self.element(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in VOID:
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] == tag:
                    self.close_to(place)
                    self.links = 0
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            self.linked += len(data) if self.links else 0


def parse(html: str | None) -> Tree:
    """The tree of a page; null and empty pages have a root only."""
    builder = Builder()
    builder.feed(html or "")
    builder.close()
    builder.flush()
    return builder.tree


def soft(x: float) -> float:
    """log(1 + e^x), also for large x."""
    return x + log1p(exp(-x)) if x > 0 else log1p(exp(x))


@dataclass
class TreeModel:
    """Log-odds weight of each feature, and what a child gains as main text under either parent."""

    weights: np.ndarray
    inside: float
    outside: float

    def messages(self, tree: Tree) -> tuple[list[float], list[float], list[float]]:
        """For each node, as log-odds of being main text: by its subtree, by all of the page, and
        the message that it sends to its parent."""
        weights = self.weights.tolist()
        below = [sum(weights[i] * x for i, x in found) for found in tree.found]
        message = [0.0] * len(below)
        for n in range(len(below) - 1, 0, -1):
            message[n] = soft(below[n] + self.inside) - soft(below[n] + self.outside)
            below[tree.parent[n]] += message[n]
        odds = below[:1]
        for n in range(1, len(below)):
            above = odds[tree.parent[n]] - message[n]
            odds.append(below[n] + joined(above + self.inside, self.outside) - soft(above))
        return below, odds, message

    def slope(self, tree: Tree) -> np.ndarray:
        """Slope of the log likelihood of a labelled page: observed less expected counts."""
        below, odds, message = self.messages(tree)
        slope = np.zeros(WIDTH + 2)
        for n, (parent, label) in enumerate(zip(tree.parent, tree.label)):
            miss = label - 1 / (1 + exp(-odds[n]))
            for i, x in tree.found[n]:
                slope[i] += miss * x
            if parent >= 0:
                above = odds[parent] - message[n]
                whole = joined(soft(above), below[n] + joined(above + self.inside, self.outside))
                slope[WIDTH] += (label and tree.label[parent]) - exp(above + self.inside + below[n] - whole)
                slope[WIDTH + 1] += (label and not tree.label[parent]) - exp(self.outside + below[n] - whole)
        return slope


def joined(a: float, b: float) -> float:
    """log(e^a + e^b)."""
    return max(a, b) + log1p(exp(-abs(a - b)))


def train(pages: list[str], steps: int = 800, prior: float = 0.002) -> TreeModel:
    """Fit the potentials to labelled pages by Adam, with a small quadratic prior."""
    trees = [parse(page) for page in pages]
    theta, first, second = np.zeros(WIDTH + 2), np.zeros(WIDTH + 2), np.zeros(WIDTH + 2)
    for t in range(1, steps + 1):
        model = TreeModel(theta[:WIDTH], theta[WIDTH], theta[WIDTH + 1])
        slope = sum(model.slope(tree) for tree in trees) - prior * len(trees) * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta + 0.1 * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return TreeModel(theta[:WIDTH], float(theta[WIDTH]), float(theta[WIDTH + 1]))


def labelled_pages() -> list[str]:
    """The pages that come with this module, with main text marked by ``data-main``."""
    source = resources.files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return source.split("<!-- page -->")[1:]


def main_text(html: str | None, model: TreeModel) -> str:
    """Runs of text that are more likely main text than not, in page order, one on each line."""
    tree = parse(html)
    odds = model.messages(tree)[1]
    return "\n".join(text for text, x in zip(tree.text, odds) if text is not None and x > 0)


def extract(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the main text; null, empty and text-free pages give "".

    All other columns and repeated rows stay.
    """
    others = pages.drop(html, "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(h, model) for h in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             [*batch.schema.names[:-1], "text"])

    return pages.select(*others.columns, html).mapInArrow(run, T.StructType(list(others.schema)).add("text", "string"))
