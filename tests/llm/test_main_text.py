"""Tests for extracting complete article text from HTML without boilerplate. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.main_text import extract_main_text, main_text, page_texts
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import to_multiset, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
TITLE = "A title"
ONE = random_text(1, 60)
TWO = random_text(2, 45)
THREE = random_text(3, 50)
STORY = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
NOTE = random_text(4, 14)
COMMENTS = "".join(
    f"<article><b>reader</b><p>{random_text(n, 90)}</p></article>" for n in range(5, 11)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article>"
    f'<section id="comments">{COMMENTS}</section></main><aside><p>{random_text(5, 300)}</p></aside><footer>{NOTE}</footer>',
    "nameless divs": f"<div>{LINKS}</div><div>{NOTE}</div><div><div>{STORY}</div><div><h3>More</h3>{LINKS}</div></div>"
    f"<div><p>{NOTE} <a href=/>Terms</a></p></div>",
    "nameless divs side by side": f"<div><div>{LINKS}</div><p>{NOTE}</p><div>{STORY}</div><div>{NOTE}</div></div>",
    "layout table": f"<table><tr><td colspan=2>{NOTE}<tr><td>{LINKS}<td>{STORY}<tr><td>{NOTE}</table>",
    "split by an advert": f"<div>{LINKS}</div><h1>{TITLE}</h1><div class=x><p>{ONE}<p>{TWO}</div>"
    f"<div class=y>{NOTE}</div>"
    f"<div class=x><p>{THREE}</div>",
    "furniture inside": f"<article><header><h1>{TITLE}</h1></header><div><p>{ONE}</p><div class='adBox'>{NOTE}</div>"
    f"<p>{TWO}</p><div>{LINKS}</div><p hidden>{NOTE}</p></div><section><p>{THREE}</p></section>"
    f"<form><label>{NOTE}</label></form><div class='comment-list'>{COMMENTS}</div><footer>{NOTE}</footer></article>",
    "misleading wrappers": f"<form><div class='with-sidebar'><div>{STORY}</div>"
    f"<div class=sidebar>{NOTE}</div></div></form>",
    "bare body": f"<title>Other</title><style>p {{}}</style>{LINKS}{STORY}"
    f"<script>w('<p>{NOTE}</p>')</script><!-- <p>x -->",
    "nameless comments": f"<div><h1>Site</h1>{LINKS}</div><div>{STORY}</div><div><h3>Replies</h3>{COMMENTS}</div>",
    "nested comments": f"<article>{STORY}{COMMENTS}</article>",
    "site name above the menu": f"<h1>Site</h1>{LINKS}<div>{STORY.replace('h1', 'h2')}</div><div>{NOTE}</div>",
    "teasers": f"<div><article><a href=/>{NOTE}</a><p>Soon</p></article></div><div>{STORY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n\n") == [TITLE, ONE, TWO, THREE]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_merges_article_split_across_sibling_elements(tag):
    page = (
        f"<div>{LINKS}</div><{tag}><h1>{TITLE}</h1><p>{ONE}</p></{tag}><{tag}><p>{TWO}</p></{tag}>"
        f"<{tag} class=y><p>{NOTE}</p></{tag}><{tag}><p>{THREE}</p></{tag}>"
    )
    assert main_text(page).split("\n\n") == [TITLE, ONE, TWO, THREE]


def test_prefers_short_article_over_long_unlabelled_comments():
    thread = COMMENTS.replace("article", "div")
    page = f"<div><h1>{TITLE}</h1><p>{NOTE}</p></div><div>{thread.replace('reader', '<a href=/>reader</a>')}</div>"
    assert (
        main_text(page)
        == main_text(f"<article><div>{page}</div></article>")
        == f"{TITLE}\n\n{NOTE}"
    )


def test_preserves_block_order_link_text_and_special_characters():
    page = (
        "<article><h2>Fish &amp; chips</h2><p>un<b>bro</b>ken <a href=x>link</a>,\n\t next<br>"
        "line&nbsp;&#233;&#x1F600; &lt;p&gt;"
        "<p><a href=y>Only a link</a><ul><li>one<li>two</ul>loose<table><tr><td>a<td>b</table><p>  </p></article>"
    )
    blocks = [
        "Fish & chips",
        "unbroken link, next line é😀 <p>",
        "Only a link",
        "one",
        "two",
        "loose",
        "a",
        "b",
    ]
    assert main_text(page) == "\n\n".join(blocks)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? -- & &# ; x " <p> </p> <a/href> <li> <div> </div> <h1>'.split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_returns_one_row_per_edge_case_page(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{NOTE}</nav>{LINKS}": "",
        "no markup 😀": "no markup 😀",
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "� A",
        "<div>" * 20_000 + ONE: ONE,
        f"<div><p>{ONE}</div><div><p>{ONE}</div>": f"{ONE}\n\n{ONE}",
        f"<p>{ONE}" * 10_000: "\n\n".join([ONE] * 10_000),
    }
    rows = [(i, f"/{i}", page) for i, page in enumerate(expected)] + [
        (None, None, ""),
        (None, None, ""),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, expected[page], len(expected[page]))
        for page_id, url, page in rows
    )
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_article_blocks_from_all_sample_pages(spark, medium_dir):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    result_df = page_texts(spark, medium_dir).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        (page["page_id"], extract_expected_text(page["html"])) for page in pages
    )
