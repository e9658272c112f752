"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random

import pytest

from tests.building import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_records,
    with_conflicting_columns,
)
from tillhouse.llm.html_text import render, with_visible_text

PAGE_SCHEMA = "page_id bigint, url string, html string"

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  <b>bo</b>ld<p>two<br>three": "Title\n\none bold\n\ntwo\nthree",
    "<div>a</div><div><div>b</div></div>c<hr>d": "a\nb\nc\n\nd",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>f": "- a\n  - b\n  - c\n- d\n  e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<li value='20'>c</ol>": "9. a\n10. b\n20. c",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said</blockquote>": "term\n  sense\nnext\n\n  said",
    "<pre>\n  if x:\n\n    <b>y</b> &lt; 1</pre>z": "  if x:\n\n    y < 1\n\nz",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "<span style='display:block'>a</span>b <div style='display: inline'>c</div>": "a\nb c",
    "<a title='1 > 0' href=x/>link</a> 1 < 2 &amp; &eacute;&#x41;&nbsp;b": "link 1 < 2 & éA b",
    "<table><tr><th>name<th>n<tr><td>al<td>10<tr><td>barbara<td>7</table>": "name     n\nal       10\nbarbara  7",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>de</table>": "a  b  c\n   de",
    "<table><tr><td>a<br>long<td>b</table>": "a     b\nlong",
    "<table><tfoot><tr><td>z<tbody><tr>stray<td>a<caption>c</table>": "stray\nc\na\nz",
    "<table><tr><td>x<td><table><tr><td>a<td>b<tr><td>c<td>d</table><td>y</table>": "x  a  b  y\n   c  d",
    "<td>no <tr>table": "no table",
}
HIDDEN_MARKUP = [
    "<head><title>x</title><style>p{}</style><meta name=x></head>",
    "<script>if (a<b) write('</p>x')</SCRIPT >",
    "<!-- <p>x --><!DOCTYPE html><?xml x?><!-->",
    "<template><p>x<td>y</template><noscript>x</noscript>",
    "<p hidden>x<p style='color: red; DISPLAY: none'>y</p>",
    "<ul><li hidden>x<ul><li>y</ul></ul>",
    "<span style='visibility:hidden'>x <b>y</b></span>",
    "<dialog>x</dialog><details><p>y</details><input type=hidden value=x>",
    "<svg><title/><desc>x</desc></svg>",
    "<table><tr hidden><td>x<tr><td style=display:none>y</table>",
]


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize("hidden", HIDDEN_MARKUP)
def test_removes_hidden_content_and_preserves_following_text(hidden):
    assert render(f"{hidden}shown")[1] == "shown"


def test_renders_visible_children_of_hidden_elements():
    page = "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div><details><summary>b</summary>x"
    assert render(page)[1] == "a\nb"


def test_random_tag_soup_renders_each_word_exactly_once():
    rng = random.Random(4)
    tags = "a b blockquote br caption dd div h1 li ol option p pre span table tbody td tfoot th tr ul".split()
    for _ in range(500):
        words = [f"<w{i}&>" for i in range(40)]
        fragments = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> {html.escape(word)} "
            for word in words
        )
        assert sorted(
            word for word in render("".join(fragments))[1].split() if "w" in word
        ) == sorted(words)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x ",
        "<ul><li>x ",
        "<table><td>x ",
        "<b>x ",
        "x <",
        "x &#" + "9" * 5000 + " ",
    ],
)
def test_preserves_text_in_deeply_nested_or_malformed_markup(piece):
    assert render((piece + " ") * 2000)[1].count("x") == 2000


def test_handles_edge_case_pages(spark):
    long_html = "<title> A  &amp; b</title>" + "<p>word" * 100_000
    pages = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "cut <a href='"),
        (2, "u", "cut <a href='"),
        (3, None, long_html),
    ]
    rows = collect_records(
        with_visible_text(
            with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages))
        )
    )
    expected = [
        (None, ""),
        (None, ""),
        (None, "cut"),
        (None, "cut"),
        ("A & b", "\n\n".join(["word"] * 100_000)),
    ]
    assert [(row["title"], row["text"]) for row in rows] == expected
    assert_columns_preserved(rows, "title")


def test_empty_input_returns_no_rows(spark):
    assert collect_records(with_visible_text(create_df(spark, PAGE_SCHEMA, []))) == []
