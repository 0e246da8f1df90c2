"""Layout of visible text on small pages and on the whole table."""

import os
import re
import time
from html import unescape

import pytest

from cytospark.llm.html_text import page_texts, visible_page_texts, visible_text

PAGES = {
    "<p>One\n  two<p>Three<br>four</p>five": "One two\n\nThree\nfour\n\nfive",
    "<div>a</div><div>b <b>c</b>d</div>": "a\nb cd",
    "<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>e": "- a\n- b\n  3. c\n  4. d\n\ne",
    "<table><tr><th>name<th>n<tr><td>a long name<td>1<tr><td>b<td>22</table>": "name         n\na long name  1\nb            22",
    "<table><tbody><tr><td colspan=2>x</td><td>y</td></tr><tr><td>1<td>2<td>3</tbody></table>": "x     y\n1  2  3",
    "<head><title>t</title><style>p{}</style></head><body>seen<script>var a='</p>';</script>": "seen",
    "a<span hidden>b</span><i style='display: none'>c<b>d</b></i>e<template>f</template><!-- g -->h": "aeh",
    "<p title='the hidden truth'>a</p><p class=\"nav hidden md:flex\">b</p><p data-style='display:none'>c": "a\n\nb\n\nc",
    "<section style='overflow: hidden !important'>a</section><i title=\"style='display:none'\">b</i>": "a\nb",
    "a<i HIDDEN=''>b</i><i class=x hidden>c</i><i style=display:none>d</i><i style='color:red; Visibility : hidden!important'>e</i>f": "af",
    # A cell over two rows, one over two columns, and one that is wrapped in its column.
    "<table><tr><th rowspan=2>day<th colspan=2>count<tr><th>a<th>b<tr><td>1<td>2<td>3</table>": "day  count\n     a      b\n1    2      3",
    "<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td>3</table>": "x  1\n   2\n   3",
    f"<table><tr><td>{'word ' * 12}<td>n<tr><td>short<td>m</table>": f"{' '.join(['word'] * 8)}  n\n{' '.join(['word'] * 4)}\nshort{' ' * 34}  m",
    f"<table><tr><td>{'x' * 60}<td>n<tr><td>short<td>m</table>": f"{'x' * 60}  n\nshort{' ' * 55}  m",
    "<ol start=1000><li>a<li>b</ol><ol start=-1><li>c</ol>": "1000. a\n1001. b\n\n-1. c",
    "<ul><li>a<p>b</p><ul><li>c<br>d</ul></ul>": "- a\n\n  b\n\n  - c\n    d",
    "a<div style='visibility:hidden'>b<b style='visibility: visible'>c</b>d<p hidden><i style='visibility:visible'>e</i></div>f": "a\nc\nf",
    "<pre>  x\n    y</pre>z": "  x\n    y\n\nz",
    "x &amp;lt; &eacute; &#128512; 1 < 2 <": "x &lt; é \U0001f600 1 < 2 <",
    "a</b></p></nothing>b<c d='>'>e<img alt=f>g": "abeg",
    "<p title=\"a>b\">x<!-- never closed <p>y": "x",
    "open <a href='x": "open",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_layout(page):
    assert visible_text(page) == PAGES[page]


def test_long_and_deep_pages():
    assert visible_text("<div>" * 5000 + "x" + "</div>" * 5000) == "x"
    assert visible_text("<li>a" * 3000).count("- a") == 3000
    assert len(visible_text("<b>word </b>" * 50_000).split()) == 50_000
    assert visible_text("<a <a " * 20_000) == ""


@pytest.mark.parametrize("tag", ["div", "p", "span", "ul><li", "table><tr><td", "section"])
def test_time_grows_with_the_page(tag):
    def seconds(n):
        begin = time.process_time()
        assert visible_text(f"<{tag}>a" * n).count("a") == n
        return time.process_time() - begin

    assert seconds(50_000 if tag in ("div", "p", "span", "section") else 5_000) < 10


def test_every_visible_word_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = {r.page_id: r.text for r in visible_page_texts(spark, folder).collect()}
    assert got.keys() == pages.keys()
    for i, page in pages.items():
        plain = re.sub(r"(?s)<head>.*?</head>|<script.*?</script>|<style.*?</style>|<!--.*?-->", " ", page)
        plain = unescape(re.sub(r"<[a-zA-Z/!][^>]*>", " ", plain))
        marks = r"(?m)^\s*(?:(?:-|\d+\.) )+"
        assert "".join(re.sub(marks, "", got[i]).split()) == "".join(plain.split()), i


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "<p>a", "x"), (1, "", "x")], "page_id long, html string, text string")
    assert sorted(page_texts(pages).collect(), key=str) == [(1, ""), (1, ""), (None, "a")]
    assert page_texts(pages.limit(0)).count() == 0
