"""Main text of made-up pages, and the tree model against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np

from hirelake.llm import pages
from hirelake.llm.page_examples import example_pages

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div id="cookie-banner"><p>We use cookies.</p></div><header><h1>Site</h1><nav><a href=x>Home</a></nav></header>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>&nbsp;line<br>goes on.<p>Second.<div class="ad">Buy</div>
<script>var a = "</p>";</script><p>x &lt; y</p></article><section class="comments"><p>I disagree.</p></section>
<footer>&copy; all</footer></body></html>"""


def test_article_text_of_odd_and_whole_pages(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", PAGE[: PAGE.index("cond.<div") + 12], "x"), (1, "u", PAGE, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0, r.text, r.n_chars) for r in pages.extract_main_text(df).collect()))
    whole = "Title & more\nFirst bold line goes on.\nSecond.\nx < y"
    cut = "Title & more\nFirst bold line goes on.\nSecond."
    assert got == sorted([(1, whole, len(whole))] * 2 + [(2, "", 0), (3, "", 0), (0, cut, len(cut))])
    assert pages.extract_main_text(df.limit(0)).count() == 0


def test_marginals_equal_enumeration():
    model = pages.fit(example_pages(20), rounds=5)
    tree = pages.PageTree("<div class='ad'><p>one</p><a href=x class=z>two</a></div><p>three")
    forest = pages.build_forest([tree], model.inputs)
    own = np.bincount(forest.element, model.weights[forest.column], len(forest.parents))
    total, content = 0.0, np.zeros(len(own))
    for labels in product((0, 1), repeat=len(own)):
        score = sum(own[i] * y for i, y in enumerate(labels))
        score += sum(model.edges[labels[p], labels[i]] for i, p in enumerate(forest.parents) if p >= 0)
        total += np.exp(score)
        content += np.exp(score) * np.array(labels)
    assert np.allclose(pages.marginals(model, forest)[0], content / total)


def test_held_out_layouts():
    model = pages.fit(example_pages())
    trees = [pages.PageTree(p) for p in example_pages(100, seed=77)]
    forest = pages.build_forest(trees, model.inputs)
    labels = np.array([x == "1" for t in trees for x in t.labels])
    assert np.mean((pages.marginals(model, forest)[0] > 0.5) == labels) > 0.95
