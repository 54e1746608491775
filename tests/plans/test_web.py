"""Tests for the web page queries. All pages and articles are synthetic."""

import pytest
from gleanery.plans.web import articles, queries
from tests.support import assert_rows_equal, make_fetch, with_row_numbers


def test_article_load_cleans_deduplicates_and_is_idempotent(spark, land, tmp_path):
    article_html = "<title>Site</title><nav><p>menu</nav><article><H1>Head<br>line</H1><p>a \n b<p> <p>c</article><p>ad"
    pages = [
        ("https://news.example/a?id=1#top", "<article><p>first draft"),
        ("https://news.example/a?id=1", article_html),
        (
            "https://news.example/a?id=2",
            "<title>Site</title><article>o<!-- x -->ne&amp;lt;<script>x</script>two",
        ),
        (None, "<article><p>x"),
        ("https://news.example/", "<p>front page"),
        ("https://news.example/failed", None),
    ]
    tables = land(
        pages=with_row_numbers(
            [{"url": url, "html": html} for url, html in pages], "page_id"
        )
    )
    expected = [
        ("web", "https://news.example/a?id=1", 2, "Head line", "Head line a b c", None),
        ("web", "https://news.example/a?id=2", 3, None, "one&lt; two", None),
    ]
    for _ in range(2):
        assert_rows_equal(
            queries.news_article_load(spark, tables, str(tmp_path)), expected
        )


def test_unclosed_and_unmatched_tags_do_not_truncate_text(spark, land):
    pages = [
        "<a href=x>menu<article>one <a href=y>two</a> three</article>",
        "<p>lead<article><p>one<p>two</p>three</p>four</article>",
    ]
    tables = land(
        pages=with_row_numbers([{"html": html} for html in pages], "page_id"),
        crawl_pages=[
            make_fetch(
                "s",
                "u",
                "<div><p>lead<table><tr><td>a</p>b</div><td>c<tr><td>d</table>",
            )
        ],
    )
    assert_rows_equal(
        queries.page_fields(spark, tables).select("body"),
        [("onetwothree",), ("onetwothreefour",)],
    )
    assert_rows_equal(
        queries.page_table_cells(spark, tables).select("cell_text"),
        [("ab",), ("c",), ("d",)],
    )
