"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hallwatch.llm import queries
from hallwatch.llm.main_text import extract_text, main_text
from tests.llm.support import index_by_id, generate_text
from tests.support import table

ARTICLE_BLOCKS = [
    "A title",
    generate_text(70, 1),
    "Short.",
    generate_text(90, 2),
    "The end.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(2, i)}</a>' for i in range(8))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{generate_text(25, 3)}</p>"
COMMENTS_HTML = "".join(
    f"<article><b>Reader {i}</b><p>{generate_text(120, i + 9)}</p></article>"
    for i in range(5)
)

HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> <main> <article> <svg> <nav> <br> < <! <![ & x text".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>{BOILERPLATE_HTML}</footer>",
    "classes": f'<div class="siteHeader"><h1>Site</h1></div><div id="cookie-notice">{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div>'
    f'<div class="left sidebar">{BOILERPLATE_HTML}</div>',
    "unmarked": f"<div>{LINKS_HTML}</div><div><span>We use</span> <b>biscuits</b></div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div>"
    "<div>Made in 2026</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Made in 2026</table>",
    "advert in a table": f"<table><tr><td>{LINKS_HTML}<td>"
    + ARTICLE_HTML.replace(
        "<p>Short", '<table><tr><td><a href="/buy">Buy one today</a></table><p>Short'
    ),
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments">{COMMENTS_HTML}</section>',
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section>",
    "meaningless classes": f'<div class="a1">{LINKS_HTML}</div><div class="a2"><div class="a3">{BOILERPLATE_HTML * 2}</div>'
    f'<div class="a4">{ARTICLE_HTML}</div><div class="a5"><h3>Readers</h3>{COMMENTS_HTML.replace("article", "div")}</div></div>',
    "comments inside": f"<article>{ARTICLE_HTML}<section>{COMMENTS_HTML}</section></article>",
    "sections": f"<div><h1>{ARTICLE_BLOCKS[0]}</h1><section><p>{ARTICLE_BLOCKS[1]}<p>{ARTICLE_BLOCKS[2]}</section>"
    f"<section><p>{ARTICLE_BLOCKS[3]}<p>{ARTICLE_BLOCKS[4]}</section></div><div>{BOILERPLATE_HTML * 2}</div>",
    "divisions": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{BOILERPLATE_HTML * 2}</div>",
    "breaks": f"<div>{LINKS_HTML}</div><div><h1>{ARTICLE_BLOCKS[0]}</h1>{'<br> <br>'.join(ARTICLE_BLOCKS[1:])}</div><div>Made in 2026</div>",
    "headline in the title": f"<title>{ARTICLE_BLOCKS[0]} | Site</title><div><h1>Site</h1></div><div>{BOILERPLATE_HTML * 9}</div>"
    f"<div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div>",
    "wrapped": f'<form><div class="page sidebar-left"><nav>{LINKS_HTML}</nav><div class="has-ads">{ARTICLE_HTML}</div></div>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short",
        f'<div class="ad">{BOILERPLATE_HTML}</div><form><label>Mail</label></form>{LINKS_HTML}<p>Short',
    )
    + f'<p hidden>{generate_text(9, 4)}</p><div style="display: none">{BOILERPLATE_HTML}</div></article>',
    "title in a header": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace(
        "</h1>", "</h1>By us</header>"
    ),
    "unclosed": f"<title>Site</title><script>var p = '</p><p>no';</script><style>p {{}}</style><!-- <p>no</p> -->"
    f"<article>{ARTICLE_HTML.replace('</p>', '<br>').replace('<p>', '<p><b>')}<a href='/cut",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == "\n\n".join(
        ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp; b&#233;&#xE9;&copy;\n\t c<br>d </p>", "a &amp; béé© c d"),
        (
            "<p>un<i>broken</i> <a href='/'>link</a> in a sentence</p>",
            "unbroken link in a sentence",
        ),
        (
            "<p>See:<p><a href='/'>the report</a><p>It is long.",
            "See:\n\nthe report\n\nIt is long.",
        ),
        (
            "<article><p>Sizes:<table><tr><td>1<td><p>2</table></article>",
            "Sizes:\n\n1\n\n2",
        ),
        (
            "<p>Get:<table><tr><td>1<td><a href='/'>map</a></table><p>Done.",
            "Get:\n\n1\n\nmap\n\nDone.",
        ),
        (
            "<a name='top'><title>Hi</title><form><h2>Hi</h2><p>All in a form</form>",
            "Hi\n\nAll in a form",
        ),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<ul><li>one<li>two</ul>", "one\n\ntwo"),
        ("<![odd]><p>text</p></div></span>", "text"),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_text(page) == text


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_text("<div>" * 20_000 + "<p>word</p>" * 20_000) == "\n\n".join(
        ["word"] * 20_000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(max_examples=300, deadline=None, database=None)
def test_malformed_html_does_not_raise(fragments):
    text = extract_text("".join(fragments))
    assert text == text.strip()


def test_handles_nulls_duplicates_and_empty_input(spark):
    pages_df = table(
        spark,
        "html string, text string",
        [(None, "x"), ("<p>a</p>", None), ("<p>a</p>", None)],
    )
    assert [text for (text,) in pages_df.select(main_text("html")).collect()] == [
        "",
        "a",
        "a",
    ]
    assert pages_df.limit(0).select(main_text("html")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    results = index_by_id(queries.page_texts(spark, sample_dir))
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert results[page["page_id"]][1:] == (page["url"], text, len(text))
