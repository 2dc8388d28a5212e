"""Tests for main text extraction across page layouts. The pages and their reader comments are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.samples import rows_of
from trade_lake.llm import jobs
from trade_lake.llm.html_text import extract_main_text, html_to_main_text

ONE = "The river rose, slowly at first, and then all at once."
TWO = "By morning, the lower town was under water."
BODY = f"<h1>Flood</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Flood {ONE} {TWO}"
COMMENTS_HTML = (
    "<p>Well, I think, and I said so, that this, all of it, is wrong, very wrong.</p>"
    * 20
)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Home, news, sport</a></li>" * 8 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <nav> <![x <!-- <? &# ; < x ,".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>"
    f"<main><article>{BODY}</article></main><aside>{COMMENTS_HTML}",
    "named": f"<div class='cookie-notice'>{COMMENTS_HTML}</div><div id=story>{BODY}</div>"
    f"<div id='userComments'>{COMMENTS_HTML}</div>",
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div>{BODY}</div><div>Imprint</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY}<tr><td>Imprint</table>",
    "bare": f"<title>Site</title>{NAV_LINKS_HTML}{BODY}",
    "wrapped in a form": f"<form><div class='page has-sidebar'>"
    f"<div class=sidebar>{COMMENTS_HTML}</div><div>{BODY}</div></form>",
    "wrapped in furniture": f"<div class='sidebar-layout'><main>{BODY}</main>"
    f"<div role=complementary>{COMMENTS_HTML}</div></div>",
    "content with a furniture word": f"{NAV_LINKS_HTML}<div class='post comments-open'>{BODY}</div>",
    "comments as articles": f"<div>{BODY}</div><section id=comments><article>{COMMENTS_HTML}</article></section>",
    "sections": f"<article><header><h1>Flood</h1><p>By me</header>"
    f"<section>{ONE}</section><div><p>{TWO}</div></article>",
    "nested sections": f"{NAV_LINKS_HTML}<section><h1>Flood</h1><section id=the-file-menu><section><p>{ONE}</section></section>"
    f"<ul><li>{TWO}</ul></section>",
    "siblings": f"<h1>Flood</h1><div class=text><p>{ONE}</div><div class=ad>Buy</div><div class=text><p>{TWO}</div>",
    "furniture inside": f"""<article><h1>Flood</h1><script>w("</p>")</script>
        <p>{ONE}<span class=ad><span>B</span>uy</span>
        <form><p>Sign up</form><!-- <p>old --><p hidden>No<p>{TWO}{NAV_LINKS_HTML}<footer>Tags</footer></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert html_to_main_text(LAYOUTS[layout]) == TEXT


def test_strips_tags_decodes_entities_and_normalizes_whitespace():
    page = (
        "<article><p> A&amp;B\n\t&#233;<b>t</b>&eacute;<br>x <a href=/>link</a></i></p>"
    )
    page += "<ul><li>1<li>2</ul><pre>a  <span class=comment>b</span></pre>"
    assert html_to_main_text(page) == "A&B été x link 1 2 a b"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert html_to_main_text("<div>" * 50_000 + BODY) == TEXT
    assert html_to_main_text("<article>" + BODY * 20_000) == " ".join([TEXT] * 20_000)


@pytest.mark.parametrize("broken", ["<a ", "<!--", "<a b='", "</", "<script>"])
def test_unterminated_markup_is_parsed_in_one_pass(broken):
    assert html_to_main_text(BODY + broken * 500_000) == TEXT


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_sample_pages_match_regex_extraction(spark, medium_dir):
    expected = []
    for page in (
        pq.read_table(f"{medium_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(jobs.page_texts(spark, medium_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, BODY),
        (1, None),
        (2, ""),
        (3, NAV_LINKS_HTML),
        (4, BODY),
        (4, BODY),
        (5, f"<p>a &#{'9' * 5000};"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    expected = [
        (None, TEXT),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, TEXT),
        (4, TEXT),
        (5, "a \ufffd"),
    ]
    assert rows_of(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(pages_df.where("page_id > 9")).collect() == []
