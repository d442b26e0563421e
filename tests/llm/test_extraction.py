"""Main text of pages: exact marginals, held-out accuracy and markup details."""

from __future__ import annotations

from itertools import product
from math import exp

import pytest

from larder.llm.extraction import PageTree, default_model, extract_main_text
from larder.llm.labelled_pages import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class=home>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A  title &amp; more</h1><p><b>First
 line.<br><p>Second &lt;one&gt; with <a href=x>a link</a>, and&nbsp;text.</p><div class="ad">Buy now.</div><ul><li>One item of the list<li>Two</ul>
<p>Last paragraph, which says a little more than the others do.</article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I read this and I liked it a lot, thank you.</p></div></section>
<form><label>Mail</label><input name=m><button>Send</button></form><footer>&copy; 2024 Somebody</footer></body></html>"""


def test_article_without_its_surroundings():
    assert default_model().main_text(PAGE).split("\n\n") == [
        "A title & more", "First line.", "Second <one> with a link, and text.", "One item of the list", "Two",
        "Last paragraph, which says a little more than the others do.",
    ]


FIRST = "The town opened its new bridge on Monday after three years of work by local builders."
SECOND = "Many people came to see it, and the mayor spoke for a long time about the river and its floods."
ARTICLE = f"<h1>A new bridge</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>News</a></ul>"
# Invented pages on which no article element holds the text.
LAYOUTS = {
    "body": f"<body><div id=header>{LINKS}</div>{ARTICLE}<div id=footer>&copy; 2024 Somebody</div></body>",
    "grid": f'<div id=header>{LINKS}</div><div class=container><div class=row><div class="col-md-8">{ARTICLE}</div>'
            f'<div class="col-md-4"><div class=sidebar>{LINKS}</div></div></div></div><div id=footer>&copy; 2024 Somebody</div>',
    "table": "<table><tr><td colspan=2><a href=/>Home</a> <a href=/b>News</a></td></tr><tr><td><a href=/a>One</a><br><a href=/b>Two</a></td>"
             f"<td>{ARTICLE}</td></tr><tr><td colspan=2>&copy; 2024 Somebody</td></tr></table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pages_without_an_article_element(layout):
    assert default_model().main_text(LAYOUTS[layout]).split("\n\n") == ["A new bridge", FIRST, SECOND]


def test_a_page_of_one_paragraph():
    assert default_model().main_text(f"<p>{FIRST}</p>") == FIRST


def test_formulas_stay_in_their_sentence():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>x=2</annotation></math>"
    assert default_model().main_text(f"<article><p>We know that {formula} holds, as was said.</p></article>") == "We know that x=2 holds, as was said."


def test_marginals_equal_the_sum_over_all_labellings():
    model = default_model()
    page = PageTree("<body><article class=post><h1>Some title</h1><p>Text of it.</p></article><footer>End<ul><li><a>x</a></ul></footer></body>")
    size, total, yes = len(page.parents), 0.0, [0.0] * len(page.parents)
    odds = {True: lambda e: exp(e) / (1 + exp(e)), False: lambda e: 1 / (1 + exp(e))}
    for labels in product([False, True], repeat=size):
        weight = 1.0
        for node, label in enumerate(labels):
            weight *= exp(sum(model.weights.get(f, 0) for f in page.features[node])) if label else 1
            if node:
                weight *= odds[label](model.inside if labels[page.parents[node]] else model.alone)
        total += weight
        yes = [y + weight * label for y, label in zip(yes, labels, strict=True)]
    found = [1 / (1 + exp(-b)) for b in model.messages(page)[1]]
    assert found == pytest.approx([y / total for y in yes])


def test_held_out_pages():
    model, right, total = default_model(), 0, 0
    for page in map(PageTree, labelled_pages(150, seed=77)):
        belief = model.messages(page)[1]
        right += sum((belief[node] > 0) == page.labels[node] for node, _ in page.blocks)
        total += len(page.blocks)
    assert right / total > 0.95


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    rows = [(1, None), (2, ""), (3, "<"), (4, "</p></p><b>"), (5, deep), (6, "<!-- open"), (7, "<script>never closed <p>x")]
    pages = spark.createDataFrame([(k, h, "clash", "u") for k, h in rows], "page_id long, html string, text string, url string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert set(found) == {k for k, _ in rows} and not any(found[k] for k in (1, 2, 6, 7))
    assert extract_main_text(pages.limit(0)).count() == 0
