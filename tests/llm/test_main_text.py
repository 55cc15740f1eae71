"""Blocks of web pages, and the labeller on pages that it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from breadthlab.llm.block_labeller import Batch, block_input
from breadthlab.llm.example_pages import PageMaker
from breadthlab.llm.html_blocks import blocks_of
from breadthlab.llm.main_text import labeller, main_text, main_texts

PAGE = """<html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Big  &amp;amp; small</h1><p><b>First one.<br>
<p>Second&nbsp;one &lt;here&gt;, which goes on for a while. It has sentences.<div class="ad">Buy this now.</div></article>
<section class="comments"><p>Nice article, thank you.</p></section><footer>&copy; nobody</footer></body>"""


def test_blocks_follow_the_markup():
    texts = [block.text for block in blocks_of("a<p>x<br>y <b>bold<i>z</b> t</i><p>q<table><tr><td>1<td>2</table><!-- no -->5 < 6")]
    assert texts == ["a", "x y boldz t", "q", "1", "2", "5 < 6"]
    assert blocks_of("") == [] and blocks_of("<p <p") == []


def test_text_after_a_self_closed_drawing_stays():
    page = '<p>a<svg class="icon"/>b</p><math/><p>c<svg><text>no</text></svg></p><svg width="1" /><p>d</p>'
    assert [block.text for block in blocks_of(page)] == ["a", "b", "c", "d"]


def test_the_article_is_found(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, PAGE), (5, "<nav>menu</nav>"), (6, "<article>" + "<p>Long one.</p>" * 5000 + "</article>")]
    found = spark.createDataFrame(rows, "page_id int, html string").withColumn("text", main_text(F.col("html"))).collect()
    texts = {row.page_id: row.text for row in found}
    assert texts[1] == texts[4] == "Big &amp; small\n\nFirst one.\n\nSecond one <here>, which goes on for a while. It has sentences."
    assert (texts[2], texts[3], texts[5]) == ("", "", "") and texts[6].count("Long one.") == 5000


def test_blocks_of_new_pages_are_labelled_right():
    maker, right, count = PageMaker(seed=1234), 0, 0
    for _ in range(200):
        blocks = blocks_of(maker.page())
        main = [not block.text.startswith("\x01") for block in blocks]
        for block in blocks:
            block.text = block.text.replace("\x01", "")
        scores = labeller().scores(Batch.of([[block_input(block) for block in blocks]]))
        right, count = right + sum((scores > 0.5) == main), count + len(blocks)
    assert right / count > 0.99


def test_adverts_are_told_by_words_in_their_middle():
    """The advert stands in a plain element and begins and ends like any other text."""
    start = "Walking shoes for every weather are here again and they fit. Our team made them lighter than before, so they last. "
    end = " The soles are made of natural rubber and stay in shape for many years on any road, as everybody in the village knows."
    article = "".join(f"<p>The council met on day {i} and spoke about the bridge for an hour. Nobody objected.</p>" for i in range(6))
    pages = [f"<article>{article}<div>{start}{middle}{end}</div>{article}</article>" for middle in ("Buy now and enjoy free shipping on this special offer.", "")]
    advert, plain = main_texts(pages, labeller())
    assert "rubber" not in advert and "rubber" in plain and advert.count("council") == plain.count("council") == 12
