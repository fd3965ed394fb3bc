"""Tests for main-text extraction on synthetic HTML pages with different layouts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelreach.llm.html_text import extract_main_text, with_main_text
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

TITLE = "Ferry returns"
PARAGRAPHS = [
    "After two winters in the yard, the old ferry is back on the river, freshly painted and a little faster.",
    "Its captain, who learned the trade from an aunt, expects a busy summer; tickets cost the same as before.",
    "Dogs ride free.",
]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
COMMENT_TEXT = (
    "I took this ferry once, years ago, and I must say, with all respect, that it was slow. "
    * 4
)
PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Gazette</title><style>p {{}}</style>
        <script>document.write("<p>Tracked, yes.</p>")</script></head><body><header><h1>Gazette</h1></header>
        <nav><ul>{LINKS}</ul></nav><article><header><h1>{TITLE}</h1></header><div class="story">{BODY}
        <aside>{COMMENT_TEXT}</aside><div class="ad-slot">Buy oars, now.</div><form>Sign up, please.</form></div>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></article>
        <div>{COMMENT_TEXT}</div><footer>All rights reserved.</footer></body></html>""",
    "nameless boxes": f"""<div class="k1"><ul>{LINKS}</ul></div><div class="q">We use cookies, sorry.</div>
        <div class="w"><div class="m"><h1>{TITLE}</h1>{BODY}<div class="z">Buy oars, now.</div></div>
        <div class="s"><p>Weather: fine.</p><ul>{LINKS}</ul></div>
        <div class="c"><div class="u"><p>Nice boat, really.</p></div><div class="u"><p>Agreed!</p></div></div></div>""",
    "table": f"<table><tr><td class=l><ul>{LINKS}</ul><td class=m><h1>{TITLE}</h1>{BODY}<td class=r>Weather</table>",
    "wrapped": f'<form><div class="sidebar-right"><main><h1>{TITLE}</h1>{BODY}</main><div id="userComments">{COMMENT_TEXT}',
    "untitled": f'<div class="has-sidebar"><div class="m"><h2>{TITLE}</h2>{BODY}</div><div id="sidebar">{COMMENT_TEXT}',
    "outweighed": f"<div class=m><h1>{TITLE}</h1>{BODY}</div><div class=c>"
    + f"<div class=u><p>{COMMENT_TEXT}</div>" * 2,
    "unclosed": f"<div class=ad>{COMMENT_TEXT}</div><article><h1>{TITLE}"
    + "".join(f"<p><b>{p}<br>" for p in PARAGRAPHS),
    "hidden": f'<h1>{TITLE}</h1><div hidden>{COMMENT_TEXT}</div>{BODY}<p style="display: none">{COMMENT_TEXT}</p><!-- <p>no -->',
}
HTML_FRAGMENTS = [
    *"<>/&#;![] x",
    "<p>",
    "</p>",
    "<b>",
    "</b>",
    "<svg>",
    "<li>",
    "<h1>",
    "&#" + "9" * 5000,
]


@pytest.mark.parametrize("build", PAGES)
def test_extracts_article_without_boilerplate(build):
    assert extract_main_text(PAGES[build]) == ARTICLE


def test_keeps_headings_lists_and_quotes_in_main_content():
    page = f"<div class=a>{BODY}<h2>Fares</h2><ul><li>Adults<li>Bikes</ul><blockquote><p>Ahoy</div><div>Top"
    assert extract_main_text(page) == "\n\n".join(
        [*PARAGRAPHS, "Fares", "Adults", "Bikes", "Ahoy"]
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> Fish &amp;amp;\n\tch<i>ip</i>s&nbsp; &lt;b&gt; &#233;&#x1F3AC;<br>and <a href=x>more</a>.</p>"
    assert extract_main_text(page) == "Fish &amp; chips <b> é🎬 and more."


def test_does_not_truncate_long_deeply_nested_pages():
    assert extract_main_text("<div>" * 20_000 + BODY * 2_000) == "\n\n".join(
        PARAGRAPHS * 2_000
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_main_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{BODY}</nav>"),
        (3, "plain"),
        (3, "plain"),
        (4, PAGES["table"]),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    actual = sorted_rows(
        check_and_drop_conflicting_columns(with_main_text(pages_df)).select(
            ["page_id", "text"]
        )
    )
    assert actual == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
        (4, ARTICLE),
    ]
    assert with_main_text(pages_df.filter("page_id > 9")).collect() == []
