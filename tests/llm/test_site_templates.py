"""Tests for main text extraction from HTML pages."""

import pytest

from costlake.llm.html_tree import Page
from costlake.llm.main_text import extract_main_text
from costlake.llm.site_templates import extract_text, learn_templates
from tests.building import make_df, settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    collect_sorted_by_id,
    generate_prose,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_HTML = "<h1>Title</h1><p>First part of the story.</p><p>Second part of it.</p>"
ARTICLE_TEXT = "Title First part of the story. Second part of it."
COMMON_LINE = "A line that many articles quote."


def text_of(html: str) -> str:
    return extract_main_text(Page(html), set(), set(), use_markup=True)[0]


def make_non_semantic_page(page_number: int, article: list[str]) -> str:
    """Build a page with no semantic tags or class names, containing one of three ads."""
    paragraphs = "".join(f"<p>{text}</p>" for text in article)
    return (
        f'<div class="a" data-page="{page_number}"><ul><li>Home<li>News</ul></div><div class="b">Buy item {page_number % 3}</div>'
        f'<div class="c">{paragraphs}<p>Tell your friends.</p></div><div class="d"><p>{generate_prose(0, 300)}</p></div>'
    )


def run_text_extraction(spark, rows: list[tuple], use_markup: bool = True):
    pages_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows).repartition(3))
    return extract_text(pages_df, learn_templates(pages_df), use_markup)


@pytest.mark.parametrize(
    ("use_markup", "changed"), [(False, {}), (True, NO_BROADCAST_SETTINGS)]
)
def test_removes_host_boilerplate_but_keeps_duplicate_articles_and_quoted_lines(
    spark, use_markup, changed
):
    articles = [
        [generate_prose(seed, 60), *[COMMON_LINE] * (seed % 3 == 0)]
        for seed in range(1, 21)
    ]
    articles += [articles[0]] * 10
    rows = [
        (
            n,
            f"https://{'Site' if n % 2 else 'site'}.test/{n}",
            make_non_semantic_page(n, article),
        )
        for n, article in enumerate(articles)
    ]
    rows.append((30, "https://other.test/", "<div><ul><li>Home<li>News</ul></div>"))
    with settings(spark, changed):
        assert collect_sorted_by_id(
            run_text_extraction(spark, rows, use_markup), "text"
        ) == [*map(" ".join, articles), "Home News"]


def test_removes_repeated_block_inside_articles(spark):
    boilerplate = '<div class="x"><p>Try our app</p></div>'
    pages = [
        f"<article><h1>T{n}</h1><p>{generate_prose(n, 30)}</p>{boilerplate * (n % 2)}<p>{COMMON_LINE}</article>"
        for n in range(6)
    ]
    texts = collect_sorted_by_id(
        run_text_extraction(
            spark, [(n, "http://a.test", page) for n, page in enumerate(pages)]
        ),
        "text",
    )
    assert texts == [f"T{n} {generate_prose(n, 30)} {COMMON_LINE}" for n in range(6)]


def test_removes_block_repeated_on_three_pages_regardless_of_host_size(spark):
    boilerplate = '<div class="x"><p>This section has moved</p></div>'
    pages = [
        f"<article><h1>T{n}</h1><p>{generate_prose(n, 30)}</p>{boilerplate * (n < 3)}</article>"
        for n in range(1_000)
    ]
    texts = collect_sorted_by_id(
        run_text_extraction(
            spark, [(n, "http://a.test", page) for n, page in enumerate(pages)]
        ),
        "text",
    )
    assert texts == [f"T{n} {generate_prose(n, 30)}" for n in range(1_000)]


@pytest.mark.parametrize(
    "source",
    [
        f"<header><h1>Site</h1></header><nav>Menu</nav>Stray<article>{ARTICLE_HTML}</article><footer>End</footer>",
        f'<main>{ARTICLE_HTML}<aside>Side</aside><form><label>Mail</label></form><div id="comments">Nice</div></main>Stray',
        f'<article>{ARTICLE_HTML}<div class="adBox">Ad</div><section class=comments><article><p>Nice</article></section>',
        f'<article class="post category-ads">{ARTICLE_HTML}<p hidden>No<footer>Tags</footer></article><article>Teaser',
        f'<body class="has-sidebar"><form><div class="nav-open"><div>{ARTICLE_HTML}</div><div class="sidebar">Side</div>',
        f'<div class="cookie-notice"><p>We use cookies</div><div><a href=/>Home</a></div><div>{ARTICLE_HTML}</div><div>Bye',
        f'<div role="banner">Site</div><div role="main">{ARTICLE_HTML}</div><div role="contentinfo">End</div>',
        "<article><header><h1>Title</h1></header><section><p>First part of the story.</section><p>Second part of it.",
        "<div>Up</div><h1>Title</h1><article><p>First part of the story.<p>Second part of it.</article><p>Down",
        "<div>Up</div><div><h1>Title</h1><div><div>First part of the story.</div><div>Second part of it.</div></div>",
        f'<div class="x"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>{ARTICLE_HTML}',
        f"<div>Up</div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>Down</div>",
        f"<table><tr><td><a href=/>Home</a><td>{ARTICLE_HTML}<td>Buy now</table>",
        f"<div><h1>Site</h1></div><div>{ARTICLE_HTML}</div><div><article>Nice</article></div>",
    ],
)
def test_detects_non_repeating_boilerplate_from_markup(source):
    assert text_of(source) == ARTICLE_TEXT


def test_headline_article_excludes_longer_comments_but_includes_its_continuation():
    first = generate_prose(1, 20)
    second = generate_prose(2, 20)
    long_text = generate_prose(3, 150)
    assert (
        text_of(f"<div><h1>T</h1><p>{first}<p>{second}</div><div><p>{long_text}</div>")
        == f"T {first} {second}"
    )
    assert (
        text_of(f"<div><h1>T</h1><p>{first}</div><div><p>{long_text}</div>")
        == f"T {first} {long_text}"
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<P>a<B>b</B>c<BR>d</P><p>e\n\t f", "abc d e f"),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&eacute;&nbsp;x &copy 1 < 2 &#xD800;",
            "<p> &amp; 😀é x © 1 < 2 \ufffd",
        ),
        (
            '<!DOCTYPE html><title>T</title><script>a="</p><p>"</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ("<p title=\"a > b\" data-x='<p>'>c<img alt=it's>d", "cd"),
        ("<p><b>a<p>b</i></b></div>c</p>d", "a bc d"),
        (
            "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            "a b c d e f g",
        ),
        ("<svg><title/><path/><text>icon</text></svg>a<script>never closed", "a"),
        ("a<!-- never closed <p>b", "a"),
        ('a<p class="cut', "a"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_handles_malformed_and_edge_case_markup(source, expected):
    assert text_of(source) == expected


@pytest.mark.parametrize(
    "unit",
    [
        "<div>a ",
        "<b>a ",
        "<article><h1>a</h1></article>",
        "<blockquote>a ",
        "<nav>b</nav>a ",
    ],
)
def test_handles_deeply_nested_and_long_pages(unit):
    page = Page(unit * 30_000)
    assert extract_main_text(page, set(), set(), use_markup=True)[0] == " ".join(
        "a" * 30_000
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 60_000)
    rows = [
        (1, None, "<p>a"),
        (None, "no host", None),
        (2, "http://a.test", ""),
        *[(3, "http://a.test/", f"<p>{long_text}")] * 4,
    ]
    expected = [
        (1, None, "a", 1),
        (None, "no host", "", 0),
        (2, "http://a.test", "", 0),
    ]
    texts_df = run_text_extraction(spark, rows).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows_equal(
        texts_df, [*expected, *[(3, "http://a.test/", long_text, len(long_text))] * 4]
    )


def test_handles_empty_input(spark):
    assert run_text_extraction(spark, []).isEmpty()
