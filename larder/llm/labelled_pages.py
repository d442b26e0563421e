"""Labelled web pages to learn from, put together from common page regions.

The words are invented; what carries over to real pages is the markup: which
elements and names hold articles and which hold everything around them.  An
element's ``data-label`` is ``main`` or ``other`` and holds for what is in it.
"""

from __future__ import annotations

import random

#: Elements and names that hold an article, the usual ones several times.
MAIN = [
    "article", "article", "article", "article", "article class=post", "main", "main", "div class=content", "div id=content", "div class=article-body", "div class=entry-content",
    "div class=post-content", "section class=story", "div id=main-text", "div itemprop=articleBody", "div", "section", "div class=text",
]
#: Elements and names around it, by what they hold: links, prose, fields or replies.
OTHER = {
    "links": [
        "nav", "nav class=menu", "ul class=nav", "div class=menu", "div class=navbar", "div class=breadcrumb", "div class=pagination",
        "div class=related", "aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=share", "div class=social",
        "div class=tags", "footer", "header", "header class=site-header", "div id=header", "div class=links", "div class=toolbar", "div role=navigation",
    ],
    "prose": [
        "footer", "footer class=site-footer", "div class=footer", "div id=footer", "div class=copyright", "header", "div class=header",
        "div class=masthead", "aside", "aside class=sidebar", "div class=sidebar", "div class=ad", "div class=ads", "div class=advert",
        "div class=advertisement", "div class=banner", "div class=sponsored", "div class=promo", "div id=ad-top", "div class=cookie-notice",
        "div class=cookies", "div class=consent", "div class=notice", "div class=alert", "div class=popup", "div class=modal", "dialog",
        "div class=newsletter", "div class=disclaimer", "div class=legal", "div class=teaser", "div role=alert", "div role=banner", "div role=contentinfo",
    ],
    "fields": ["form", "form class=search", "form class=login", "div class=subscribe", "form id=contact", "form class=newsletter"],
    "replies": [
        "section class=comments", "div class=comments", "div id=comments", "div class=comment-list", "ol class=commentlist", "div class=discussion",
        "div class=responses", "section id=reader-comments", "div class=replies", "div class=reviews", "div id=disqus",
    ],
}


def _element(name: str, inner: str, label: str = "") -> str:
    tag, _, attribute = name.partition(" ")
    key, _, value = attribute.partition("=")
    return f"<{tag}{f' {key}="{value}"' if key else ''}{f' data-label="{label}"' if label else ''}>{inner}</{tag}>"


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        letters = "abcdefghijklmnopqrstuvwxyz"
        return " ".join("".join(self.draw.choices(letters, k=self.draw.randint(2, 9))) for _ in range(self.draw.randint(low, high))).capitalize() + "."

    def link(self) -> str:
        return f'<a href="/x">{self.words(1, 3)}</a>'

    def block(self) -> str:
        kind = self.draw.random()
        if kind < 0.72:
            return _element("p", self.words(*self.draw.choice([(1, 5), (8, 30), (30, 120)])) + (self.link() if kind < 0.1 else ""))
        if kind < 0.82:
            return _element(self.draw.choice(["h2", "h3"]), self.words(1, 8))
        if kind < 0.9:
            return _element(self.draw.choice(["ul", "ol"]), "".join(_element("li", self.words(2, 20)) for _ in range(3)))
        if kind < 0.96:
            return _element(self.draw.choice(["blockquote", "pre", "div"]), self.words(5, 40))
        return _element("table", "".join(_element("tr", _element("td", self.words(1, 5)) * 2) for _ in range(3)))

    def other(self, kind: str) -> str:
        draw, name = self.draw, self.draw.choice(OTHER[kind])
        if kind == "links":
            items = [self.link() for _ in range(draw.randint(2, 8))]
            inner = _element("ul", "".join(_element("li", x) for x in items)) if draw.random() < 0.6 else " ".join(items)
        elif kind == "prose":
            text = self.words(*draw.choice([(2, 8), (8, 40)]))
            inner = text if draw.random() < 0.5 else "".join(_element(draw.choice(["p", "div", "h3", "span"]), x) for x in (text, self.words(3, 20)))
        elif kind == "fields":
            inner = _element("label", self.words(1, 3)) + "<input name=q>" + _element("p", self.words(3, 15)) + _element("button", "Go")
        else:
            reply = lambda: _element(draw.choice(["div class=comment", "li", "div class=reply", "div"]), _element("span", self.words(1, 2)) + _element("p", self.words(5, 60)))
            inner = _element("h3", self.words(1, 3)) + "".join(reply() for _ in range(draw.randint(1, 6)))
        return _element(name, inner, "other")

    def page(self) -> str:
        draw, around = self.draw, lambda *kinds: [self.other(draw.choice(kinds)) for _ in range(draw.randint(0, 3))]
        title = _element("h1", self.words(2, 10))
        title = _element("header", title) if draw.random() < 0.15 else title
        blocks = [title] * (draw.random() < 0.85) + [self.block() for _ in range(draw.choice([1, 2, 5, 12]))]
        if draw.random() < 0.3:
            blocks.insert(draw.randint(1, len(blocks)), self.other(draw.choice(["prose", "links", "replies"])))
        if draw.random() < 0.15:  # paragraphs that aren't marked as such
            blocks = [block.replace("<p>", "<div>").replace("</p>", "</div>") for block in blocks]
        before, after = around("links", "prose", "fields"), around("replies", "prose", "links", "fields")
        layout = draw.random()
        if layout < 0.25:  # no element of its own holds the text
            inner = "".join([*before, *blocks, *after])
            if draw.random() < 0.5:
                inner = _element(draw.choice(["div class=container", "div class=wrapper", "div id=page", "center", "div"]), inner)
            return f'<html><body data-label="main">{inner}</body></html>'
        if layout < 0.45:  # columns, of a grid or of a table
            column, row, grid = draw.choice([("div class=col", "div class=row", "div class=container"), ("div class=column", "div class=grid", "div"), ("td", "tr", "table"), ("td", "tr", "table")])
            cells = [_element(column, "".join(blocks), "main")]
            cells.insert(draw.randint(0, 1), _element(column, self.other(draw.choice(["links", "prose"])), "other"))
            rows = [_element(row, "".join(cells))]
            if column == "td":
                if draw.random() < 0.6:  # links and notes that stand in cells of their own
                    cells = [_element("td", " ".join(self.link() for _ in range(draw.randint(1, 6)))), _element("td", "".join(blocks), "main")]
                    rows = [_element(row, "".join(cells))]
                rows.insert(0, _element(row, _element("td", " ".join(self.link() for _ in range(draw.randint(1, 6))))))
                rows.append(_element(row, _element("td", self.words(2, 8))))
            middle = _element(grid, "".join(rows))
        else:
            middle = _element(draw.choice(MAIN), "".join(blocks), "main")
        inner = "".join([*before, middle, *after])
        return f"<html><body>{_element(draw.choice(['div class=wrapper', 'div id=page', 'div']), inner) if draw.random() < 0.4 else inner}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
