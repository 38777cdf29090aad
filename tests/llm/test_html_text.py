import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.html_text import extract_text, render
from tests.llm.corpus import make_df, stored
from tests.support import collect_multiset, collect_tuples

LAYOUT_CASES = {
    "<h1>Top</h1><p>a  \n b<p>c<div>d</div>e": "Top\n\na b\n\nc\n\nd\ne",
    "a<b> b </b> <i>c</i>d<br>e<br><br>f</br>g</p>h": "a b cd\ne\n\nf\ng\n\nh",
    "1 < 2 &amp; 3&nbsp;&nbsp;&copy &#x41;&bogus;": "1 < 2 & 3  © A&bogus;",
    "<a title='>' href=\"<b>\">x</a><!-- <p>no --><?no?><![no]>y<a href='cut": "xy",
    "x<pre>\n  a\n\n  b\n</pre>y": "x\n\n  a\n\n  b\n\ny",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e</ol><li>f": "- a\n- b\n  c\n  9. d\n  10. e\n- f",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
    "<h1>a<h2>b</h1>c<b><p>d</b>e</p>f": "a\n\nb\n\nc\n\nde\n\nf",
}

TABLE_CASES = {
    "<tr><th>Name<th>N<tr><td>Al<td align=right>7<tr><td>日本語<td>123": [
        "Name    N",
        "Al        7",
        "日本語  123",
    ],
    "<td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td><td>d<td>e": [
        "a  b  c",
        "   wide one",
        "   d  e",
    ],
    "stray<caption>Cap<tfoot><td>f<tbody><td>b1<br>b2<td>x<thead><td>h": [
        "stray",
        "Cap",
        "h",
        "b1  x",
        "b2",
        "f",
    ],
    "<tr><td><table><td>a<td>b</table><td>c<tr hidden><td>no<tr><td>d<td>e": [
        "a  b  c",
        "d     e",
    ],
}

HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><script>var t='</p>no'</script><style>p{}</style></head>yes",
    "<p hidden>no<p>yes<noscript>no</noscript><template><p>no</template>",
    "<div style='color:red; DISPLAY : none !important'><div>no</div>no</div>yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
    "<i class='a b'>no</i><i id=c>no</i><u>yes</u><style>.b,#c{display:none}</style>",
    "<style>@media print{u{display:none}} /* u{display:none} */</style><u>yes</u>",
    "<details><summary>yes</summary>no<p>no</details><dialog>no</dialog>",
    "<b hidden><p>no</b></p>yes<svg><title>no</title><defs/></svg><script>no",
]

HTML_TAGS = (
    "p div b a li ul ol table tr td caption thead h1 pre dd option button svg".split()
)
TAG_SOUP = st.lists(
    st.sampled_from([f"<{end}{tag}>" for tag in HTML_TAGS for end in ("", "/")] + [""])
)


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_renders_blocks_lists_and_implied_tags(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize(("rows", "lines"), TABLE_CASES.items())
def test_aligns_table_cells_in_columns(rows, lines):
    assert render(f"<table>{rows}</table>")[1].split("\n") == lines


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_extracts_only_visible_text(html):
    assert render(html)[1] == "yes"


@settings(max_examples=1000, deadline=None, database=None)
@given(tags=TAG_SOUP)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    html = "".join(f"{tag} w{index}w " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<blockquote>"]
)
def test_preserves_deeply_nested_text(opening):
    assert render(f"{opening}x " * 3000)[1].count("x") == 3000


def test_returns_one_row_per_input_row(spark):
    long_html = "<title> A\n &amp; B </title>" + "<p>word" * 50_000
    rows = [(1, None), (2, ""), (2, ""), (None, "x&#" + "9" * 5000), (3, long_html)]
    result_df = extract_text(make_df(spark, rows, "page_id long, html string"))
    expected = [(1, "", ""), (2, "", ""), (2, "", ""), (None, "", "x\ufffd")]
    assert collect_multiset(result_df) == collect_multiset(
        [*expected, (3, "A & B", "\n\n".join(["word"] * 50_000))]
    )


def test_preserves_sample_body_text_in_order(spark, sample_dir):
    texts = dict(
        collect_tuples(queries.page_texts(spark, sample_dir), "page_id", "text")
    )
    for page_id, html in stored(sample_dir, "pages", "page_id", "html"):
        body = html.partition("<body>")[2].replace("<li>", "-")
        expected = unescape(re.sub("<[^>]*>", "", body))
        assert "".join(texts[page_id].split()) == "".join(expected.split())
