import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.html_text import (
    content_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.corpora import get_physical_plan, generate_text, with_clashing_columns
from tests.support import assert_same_rows, data_dir, make_df, run_sql

# All pages are synthetic.
BLOCKS = ["A title", generate_text(1, 80), "Yes.", generate_text(2, 120), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_HTML = f"<div><b>Someone</b><p>{generate_text(3, 300)}</p></div>"
FRAGMENTS = """<p> </p> <div> </div> <li> <a> </a> <![x <!-- <script> <article> </article> <main> <section>
<h1> </h1> <nav> </html> &#x110000;"""
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside>",
    "named": f'<div id="siteHeader">Site</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="comments">{COMMENT_HTML}</div>',
    "nameless": f"<div>{MENU_HTML}<div>Welcome!</div></div><div>{ARTICLE_HTML}</div>"
    f"<div><p>{generate_text(4, 20)}<p>(c) Us</div>",
    "flat": f"<div>Site</div>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<div><i>(c)</i> <b>Us</b></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Buy</b><br><i>now</i></table>",
    "wrapped": f'<form><div class="sidebar-layout"><main>{ARTICLE_HTML}'
    '<div class="ad">Buy</div></main></div></form>',
    "sections": MENU_HTML
    + "".join(
        f"<section>{part}</section>"
        for part in ARTICLE_HTML.replace("<p>Yes", "|<p>Yes").split("|")
    ),
    "long comment": f'<main><div class="f3ad9">{ARTICLE_HTML}</div><div>{COMMENT_HTML}{COMMENT_HTML}</div></main>',
    "nested comment": f"<article>{ARTICLE_HTML}<article>{COMMENT_HTML}</article></article>",
    "teasers": f"<div>{ARTICLE_HTML}</div>"
    + f"<article><h2>More</h2><p>{generate_text(6, 40)}</article>" * 2,
    "title apart": f"{MENU_HTML}<div>{ARTICLE_HTML.replace('</h1>', '</h1></div><div>')}</div>{COMMENT_HTML}",
    "own header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>By us</header>')}</article>",
    "misnamed": f'<div class="left-sidebar"><div class="menu">{MENU_HTML}</div><div>{ARTICLE_HTML}</div></div>',
    "cluttered": f"<article>{ARTICLE_HTML}<form>Mail<input></form>"
    f"<p hidden>x<p><button>Like</button>{MENU_HTML}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>var p = "</p>";</script></head>'
    assert extract_main_text(
        f"<html>{head}<body>{LAYOUTS[layout]}</body></html>"
    ) == "\n".join(BLOCKS)


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b \n\t&lt;c&gt; <b>bo</b>ld <a href=x>link</a>&#233;<br>next<p>open<!-- no -->"
    assert extract_main_text(page) == "a&b <c> bold linké\nnext\nopen"


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "<!--", "</", "<?"])
def test_drops_unterminated_markup_without_hanging(opening):
    assert extract_main_text(
        f"<article>{ARTICLE_HTML}" + opening * 100_000
    ) == "\n".join(BLOCKS)


def test_handles_trailing_entity_or_unmatched_bracket():
    assert [
        extract_main_text(page) for page in ("<p>this &amp", "<p>1 <", "<p>1 <2")
    ] == ["this &", "1 <", "1 <2"]


def test_decodes_very_long_numeric_entities():
    page = f"<p title='&#{'0' * 5000};'>&#{'0' * 5000}65;&#{'1' * 5000};"
    assert extract_main_text(page) == "A\N{REPLACEMENT CHARACTER}"


def test_keeps_subheadings_without_boilerplate_class():
    subheadings = '<h2 id="cookie-recipes">One</h2><h2 class="section-header">Two</h2><h2 class="promo">Buy</h2>'
    assert extract_main_text(
        f"<article>{ARTICLE_HTML}{subheadings}</article>"
    ) == "\n".join([*BLOCKS, "One", "Two"])


def test_smoothing_and_clustering():
    assert np.allclose(
        smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1.0)[2:5],
        [0.242, 0.399, 0.242],
        atol=1e-3,
    )
    assert content_threshold(np.array([0, 1, 2, 90, 110, 2000.0])) == 50


@settings(max_examples=1000)
@given(st.lists(st.sampled_from([*"<>&;/ x", *FRAGMENTS.split()]), max_size=60))
def test_malformed_markup_never_raises(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 200_000)
    nested_html = "<div>" * 20_000 + "deep"
    rows = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (4, f"<p>{long_text}"),
        (None, nested_html),
        (5, "plain"),
        (5, "plain"),
    ]
    pages = with_clashing_columns(make_df(spark, "page_id bigint, html string", rows))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (None, "deep"),
        (5, "plain"),
        (5, "plain"),
    ]
    assert_same_rows(pages.select("page_id", main_text()), expected)
    assert pages.limit(0).select(main_text()).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in run_sql("FROM pages", data_dir("sf0.1")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    texts = queries.page_texts(spark, data_dir("sf0.1"))
    assert "Exchange" not in get_physical_plan(texts)
    assert_same_rows(texts, expected)
