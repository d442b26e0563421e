"""Main text of web pages, from a graphical model over the tree of page elements."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log1p

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from larder.llm.labelled_pages import labelled_pages

#: Elements that stand on their own lines; all others run within a block.
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody thead tfoot tr ul caption".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't shown as text of the page.
HIDDEN = frozenset("script style title template noscript textarea select option button iframe object svg annotation annotation-xml canvas audio video".split())
#: Elements that a new one of the listed kinds ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"tbody", "thead"}, "tfoot": {"tbody", "thead"}, "option": {"option"}}
#: Elements inside which those stay open.
SCOPES = frozenset("ul ol menu dl table html body article section div td".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """Block elements of a page (parents first), their features, and the text blocks in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.labels = [-1], [["tag body"]], [False]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._counts, self._text, self._linked, self._sizes = [("", 0)], Counter(), [], 0, [[0, 0]]
        self._hidden = self._links = 0
        self._cell: tuple[list[str], str | None] = [], None  # features and label of the table cell begun last
        self.feed(html)
        self.close()
        self._end_block()
        held, marked = [0] * len(self.parents), any(f[0] in ("tag article", "tag main") for f in self.features)
        for node, features in enumerate(self.features):
            if node and features[0] in ("tag p", "tag div"):
                held[self.parents[node]] += self._sizes[node][0] - self._sizes[node][1]
        for features, prose, (size, linked) in zip(self.features, held, self._sizes, strict=True):
            if not marked:
                features.append(f"{features[0]} of page without article")
            if prose:
                features.append(f"paragraphs {'short' if prose < 80 else 'long'}")
                features.append(f"{features[-2]} paragraphs")
            if size:
                features.append("text short" if size < 25 else "text medium" if size < 250 else "text long")
                features.append(f"links {min(4 * linked // size, 3)}")

    def _end_block(self):
        text = " ".join("".join(self._text).split())
        if text:
            node = self._open[-1][1]
            self.blocks.append((node, text))
            self._sizes[node][0] += len(text)
            self._sizes[node][1] += min(self._linked, len(text))
        self._text, self._linked = [], 0

    def _pop(self, count: int):
        for _ in range(count):
            tag, node = self._open[-1]
            if tag in BLOCKS or node != self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._counts[tag] -= 1
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"

    def _close(self, tags, stop=frozenset()):
        """End the innermost open element of ``tags``, unless one of ``stop`` lies between."""
        if not any(self._counts[tag] for tag in tags):
            return
        for depth, (tag, _) in enumerate(reversed(self._open)):
            if tag in tags:
                self._pop(depth + 1)
                return
            if tag in stop:
                return

    def _add(self, parent: int, features: list[str], label: str | None = None) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.labels.append(self.labels[parent] if label is None else label == "main")
        self._sizes.append([0, 0])
        return len(self.parents) - 1

    def _split_row(self):
        """Make the open table cell an element of its own, since it holds blocks; other cells are text of their row."""
        for at in range(len(self._open) - 1, 0, -1):
            tag, node = self._open[at]
            if tag in ("td", "th") and node == self._open[at - 1][1]:
                cell = self._add(node, *self._cell)
                self._open[at:] = [(inner, cell) for inner, _ in self._open[at:]]
            if tag in BLOCKS or tag in ("td", "th"):
                return

    def handle_starttag(self, tag, attrs):
        names = dict(attrs)
        words = {f"name {w.lower().removesuffix('s')}" for w in _WORD.findall(" ".join(names.get(k) or "" for k in ("class", "id", "role", "itemprop")))}
        if tag in ("br", "td", "th", "img"):
            self._text.append(" ")
        if tag in ("td", "th"):
            self._close({"td", "th"}, SCOPES - {"td"})
            self._cell = [f"tag {tag}", *words], names.get("data-label")
        if tag in BLOCKS:
            while self._hidden and self._open[-1][0] in ("title", "textarea", "select", "option", "button"):
                self._pop(1)
            if not self._hidden:
                self._close({"p"}, SCOPES)
                self._close(ENDS.get(tag, ()), SCOPES)
            self._end_block()
            if not self._hidden:
                self._split_row()
        if tag in VOID:
            return
        node = self._open[-1][1]
        if tag in ("html", "body"):  # every page has these, written or not
            self.features[0] += words
            self.labels[0] |= names.get("data-label") == "main"
        elif tag in BLOCKS and not self._hidden:
            node = self._add(node, [f"tag {tag}", *words], names.get("data-label"))
        self._open.append((tag, node))
        self._counts[tag] += 1
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:  # only foreign elements can end themselves
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._text.append(" ")
        self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data)


def _softplus(x: float) -> float:
    return x + log1p(exp(-x)) if x > 0 else log1p(exp(x))


def _sigmoid(x: float) -> float:
    return 1 / (1 + exp(-x)) if x > -700 else 0.0


class ContentModel:
    """A tree of yes/no variables: is this element main text?

    An element's features speak for or against it, and a potential on each edge
    ties it to its parent.  Messages go up from the leaves and down from the
    root once; together they give the exact marginal of every element.
    ``weights`` holds log-odds by feature, ``alike`` and ``inside`` the edge
    potentials of (parent no, child yes) and (parent yes, child yes), against
    child no.
    """

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.inside, self.alone = 2.0, -2.0

    def messages(self, page: PageTree) -> tuple[list[float], list[float], list[float]]:
        """Log-odds per element: from below, after all messages, and of its parent without its own message."""
        weigh, alone, inside = self.weights.get, self.alone, self.inside
        below = [sum(weigh(f, 0.0) for f in features) for features in page.features]
        up = [0.0] * len(below)
        for node in range(len(below) - 1, 0, -1):
            up[node] = _softplus(inside + below[node]) - _softplus(alone + below[node]) - _softplus(inside) + _softplus(alone)
            below[page.parents[node]] += up[node]
        belief, rest = below[:], [0.0] * len(below)
        no, yes = _softplus(alone), _softplus(inside)
        for node in range(1, len(below)):
            # The edge tables are conditional: each row of a parent's state sums to one.
            rest[node] = parent = belief[page.parents[node]] - up[node]
            high, low = parent + inside - yes, alone - no
            belief[node] += max(high, low) + log1p(exp(-abs(high - low))) - (max(parent - yes, -no) + log1p(exp(-abs(parent - yes + no))))
        return below, belief, rest

    def fit(self, pages: list[PageTree], rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> ContentModel:
        """Raise the likelihood of the pages' labels: observed less expected counts of every feature and edge."""
        scale: Counter = Counter()
        for _ in range(rounds):
            slope: Counter = Counter()
            for page in pages:
                below, belief, rest = self.messages(page)
                for node, features in enumerate(page.features):
                    error = page.labels[node] - _sigmoid(belief[node])
                    for feature in features:
                        slope[feature] += error
                    if node:
                        parent = page.labels[page.parents[node]]
                        given = _sigmoid(belief[page.parents[node]])
                        for name, potential, seen, weight in (("inside", self.inside, parent, given), ("alone", self.alone, not parent, 1 - given)):
                            expected = weight * (_sigmoid(potential + below[node]) - _sigmoid(potential))
                            slope[f"edge {name}"] += seen * (page.labels[node] - _sigmoid(potential)) - expected
            for name, value in slope.items():
                value = value / len(pages) - decay * self.weights.get(name, 0.0)
                scale[name] += value * value
                step = rate * value / (scale[name] ** 0.5 + 1e-9)
                if name.startswith("edge "):
                    setattr(self, name[5:], getattr(self, name[5:]) + step)
                else:
                    self.weights[name] = self.weights.get(name, 0.0) + step
        return self

    def main_text(self, html: str | None) -> str:
        """The blocks whose element is more likely main text than not, in page order, two line ends apart."""
        page = PageTree(html or "")
        belief = self.messages(page)[1]
        return "\n\n".join(text for node, text in page.blocks if belief[node] > 0)


@lru_cache(maxsize=1)
def default_model(pages: int = 300) -> ContentModel:
    return ContentModel().fit([PageTree(html) for html in labelled_pages(pages)])


def extract_main_text(pages: DataFrame, html: str = "html", model: ContentModel | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole html, in place of any column of that name.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by two line ends.  Null, empty and text-free
    pages give an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(model or default_model())  # some hundred weights

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return values.map(model.value.main_text)

    return pages.withColumn("text", extract(F.coalesce(F.col(html).cast("string"), F.lit(""))))
