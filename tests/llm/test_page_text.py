"""The pages here are made up for the tests."""

import pytest

from logweave.llm.blocks import text_blocks
from logweave.llm.page_text import extract_text, fit_labeller

ARTICLE = ["The mill by the river", "It had stood there since the first settlers came down the valley.",
           "Nobody remembers who built it & why, but the wheel still turns in spring.", "one sack of grain", "The owner died last year."]
PAGE = """<!DOCTYPE html><html><head><title>Mill</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies to make this site better for all of our readers.</p><button>Accept</button></div>
<{nav}><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></{nav_end}><{main}><h1>{0}</h1><p>{1}<p>Nobody <b>remembers</b> who
built&nbsp;it &amp; why, but the wheel still turns in spring.</p><div class="advert">Buy grain today at half of the usual price.</div>
<ul><li>{3}</ul><p>{4}</{main_end}><section class="comments"><h3>2 comments</h3><p>I have been there as a child and I loved this place.</p>
<form><label>Name</label><textarea>text</textarea></form></section><footer>All rights reserved by the publisher.</footer></body></html>"""
LAYOUTS = [("nav", "article"), ('div class="main-menu"', 'div id="post-content"'), ('div id="navbar"', 'main class="story"'), ("nav", 'div class="entry"')]


def _page(nav, main):
    return PAGE.format(*ARTICLE, nav=nav, main=main, nav_end=nav.split()[0], main_end=main.split()[0])


@pytest.fixture(scope="module")
def labeller(spark):
    pages = spark.createDataFrame([(i, _page("nav", "article")) for i in range(5)], "page_id long, html string")
    return fit_labeller(pages)


def test_article_is_found_in_layouts_with_other_names(spark, labeller):
    pages = spark.createDataFrame([(i, "u", _page(*layout), "x") for i, layout in enumerate(LAYOUTS)], "page_id long, url string, html string, text string")
    for row in extract_text(pages, labeller).collect():
        assert row.text.split("\n") == ARTICLE, LAYOUTS[row.page_id]
        assert row.n_chars == len(row.text)


def test_odd_pages(spark, labeller):
    rows = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "u", "<"), (3, "u", "<nav><a href=x>Home</a></nav>"), (4, "u", "<div>" * 30000 + "deep"),
            (5, "u", "<article>" + "<p>word after word in a very long text</p>" * 20000 + "</article>")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), labeller).collect()}
    assert [found[i].text for i in (None, 1, 3)] == ["", "", ""]
    assert found[5].n_article_blocks == found[5].n_blocks == 20000
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(none, labeller).count() == 0


def test_blocks_of_broken_markup():
    blocks = text_blocks("<div class='sideBar top-2'>a <i>b</i><p>c<br>d<p>e</div></p>f &lt;g&gt; 1 < 2<!-- no --><td>h<td>i")
    assert [b.text for b in blocks] == ["a b", "c d", "e", "f <g> 1 < 2", "h", "i"]
    assert blocks[0].names == {"div", "side", "bar", "top"} and blocks[3].names == set()


def test_drawings_end_at_their_own_tag_and_formulas_stay():
    texts = lambda page: [b.text for b in text_blocks(page)]
    assert texts('<article><svg class="i"/><p>The article.</p></article>') == ["The article."]
    assert texts('<p>a<svg title="x>y"><text>no</text></svg>b<svg />c<p>d<svg><g/>no</svg>') == ["abc", "d"]
    assert texts("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then<math/> stop.") == ["If x=2 then stop."]
    assert texts("<object data=a.pdf><p>Read it here.</p><p>More.") == ["Read it here.", "More."]
    assert texts("<p>a<script src=x />no</script>b") == ["ab"]
