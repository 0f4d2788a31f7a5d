"""Test HTML-to-text rendering. All markup, valid or malformed, is synthetic test data."""

import random
import re

import pytest

from fleetlake.llm.html_text import extract_text, render_page
from tests.llm.corpus import with_colliding_columns
from tests.records import make_df, collect_sorted

LAYOUT_CASES = {
    "<h1>A</h1> <p>b\n  <i>c</i>d</p><div>e</div><div><div>f</div></div>": "A\n\nb cd\n\ne\nf",
    "a<br>b<br/><br> c": "a\nb\n\nc",
    "a<pre>\n x  y\n\n\tz</pre>b": "a\n\n x  y\n\n\tz\n\nb",
    "&lt;&amp;&copy;&#x41;&nbsp;&bogus; 1 < 2": "<&©A\xa0&bogus; 1 < 2",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>": "* a\n  9. b\n     c\n  10. d\n* e",
    "<ol reversed><li>a<li hidden>b<li>c<li value=7>d</ol>": "3. a\n2. c\n7. d",
    "a<blockquote>b<p>c</blockquote><dl><dt>d<dd>e<dt>f</dl>": "a\n\n    b\n\n    c\n\nd\n    e\nf",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "<table><tr><th>Name<th>Km<tr><td>A<td>12</table>": "Name  Km\nA     12",
    "<table><td>a<br>bb<td>c<tr><td>漢字<td>d</table>": "a     c\nbb\n漢字  d",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide<td>e</table>": "a  b  c\n   wide  e",
    "<table><caption>T</caption>x<tfoot><td>f<tbody><td>b<thead><td>h</table>": "T\nx\nh\nb\nf",
    "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>": "a  b  c  e\n   d",
    "<table><td>a<td align=right>5<tr align=RIGHT><td>bbb<td>120</table>": "a      5\nbbb  120",
    "<style>th {text-align: center}</style><table><th>a<tr><td>bbbbb</table>": "  a\nbbbbb",
    "<ol type=a start=26><li>x<li>y<li type=I value=1994>z</ol>": "z. x\naa. y\nMCMXCIV. z",
    "<ol type=i start=0><li>x<li>y<ul><li>z</ul></ol>": "0. x\ni. y\n   * z",
    "<ul style='list-style: none'><li>a<li style='list-style-type: upper-latin'>b": "a\nB. b",
    "a<input value=b><input type=HIDDEN value=c><input type=submit value=d>": "a b d",
}

HIDDEN_CONTENT_CASES = {
    "<title>t</title><script>var a = '</p><b>';</script><!-- c -->a<noscript><p>n</noscript>": "a",
    "<p hidden>a<p>b": "b",
    "<ul><li style='DISPLAY : none'>a<li>b</ul>": "* b",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>": "b",
    "<p><b hidden>a<p>b</b>c": "c",
    "<b hidden>a<div>b</b>c</div>": "c",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<p class='x y'>a<p class=y id=z>b<style>.y, i {display:none} #z {display:block}</style>": "b",
    "<style>@media print {p {display: none}} nav p {display: none}</style><p>a": "a",
    "<style>p {display: none !important}</style><p style='display: block'>a": "",
    "<table><tr hidden><td>a<tr><td hidden>b<td>c</table>": "c",
    "<svg><title/><desc>a</desc><text>b</text></svg><span aria-hidden=true>c</span>": "bc",
    "<style>nav p {display: none}</style><nav>a<div><p>b</div></nav><div><p>c": "a\n\nc",
    "<style>.x > b {display: none}</style><p class=x><b>a</b><i><b>c</b></i>": "c",
    "<style>p > * > b {display: none}</style><p><b>a</b><i><b>c</b></i>": "a",
    "<style>I.x.y {display: none}</style><i class=x>a</i><i class='y x'>b</i>": "a",
    "<style>[data-x='a b'], [y] {opacity: 0}</style><i data-x='a b'>a</i><i y>b</i><i>c": "c",
    "<style>p .x {display: inline} .x {display: none}</style><i class=x>a</i><p><i class=x>b": "b",
    "<style>p:hover, b + p, :is(a, p, b), > p, p > {display: none}</style><p>a": "a",
    "<style>tr > td .x {display: none}</style><table><td>a<b class=x>b</b></table>": "a",
}


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_page(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_visibility(html):
    assert render_page(html) == HIDDEN_CONTENT_CASES[html]


@pytest.mark.parametrize("unclosed", ["<div>", "<font>"])
@pytest.mark.parametrize("depth", [128, 2000])
def test_nesting_depth_does_not_affect_layout_or_visibility(unclosed, depth):
    for html, expected in {
        **LAYOUT_CASES,
        **HIDDEN_CONTENT_CASES,
        "<div hidden><p>x</p></div>": "",
    }.items():
        assert render_page(unclosed * depth + html) == expected


@pytest.mark.parametrize(
    "others", ["<i><u><s><em>", "<i>" * 9, "<i a><i b><i c><i d><i e>"]
)
def test_hidden_formatting_element_is_reopened_despite_other_open_tags(others):
    assert render_page(f"<p><b hidden>{others}a<p>b</b>c") == "c"


def test_malformed_html_renders_each_visible_word_once():
    tag_names = "a b p div span ul ol li dd h1 h2 pre table caption tbody tr td br body button option"
    tags = [f"<{slash}{name}>" for name in tag_names.split() for slash in ("", "", "/")]
    rng = random.Random(1)
    for _ in range(1500):
        html = "".join(rng.choice([rng.choice(tags), f" w{i} "]) for i in range(50))
        assert sorted(re.findall(r"w\d+", render_page(html))) == sorted(
            re.findall(r"w\d+", html)
        )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<p><b>",
        "<table><td>",
        "<ul><li>",
        "<td colspan=999 rowspan=0>",
        "<![x>",
    ],
)
def test_pathological_pages_render_without_truncation(unit):
    text = render_page("<table><td>" + f"{unit}word " * 3000 + "&#" + "9" * 5000)
    assert text.count("word") == 3000 and len(text) < 3000 * 400


def test_long_selectors_on_deep_pages_are_matched_without_backtracking():
    stylesheet = f"<style>{'div ' * 60} p, i {'div ' * 60} b {{display: none}}</style>"
    assert (
        render_page(stylesheet + "<div>" * 100 + "<b>a</b><p>c</p>" * 500) == "a" * 500
    )


def test_every_row_is_rendered(spark):
    long_page = "<p>" + "long " * 400_000
    pages_df = make_df(
        spark, "html string", [(None,), ("",), ("<p>a",), ("<p>a",), (long_page,)]
    )
    extracted_df = extract_text(with_colliding_columns(pages_df, "text"))
    assert collect_sorted(extracted_df, "text") == [
        ("",),
        ("",),
        ("a",),
        ("a",),
        (long_page[3:-1],),
    ]
    assert extract_text(pages_df.limit(0)).collect() == []
