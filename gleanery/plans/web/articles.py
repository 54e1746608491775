"""Load news articles from multiple sites into a single table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nullif,
    substring_index,
    when,
)

from gleanery.functions.times import parse_time_as
from gleanery.functions.urls import resolve_url
from gleanery.operators.cleaning import first_failed_check
from gleanery.operators.fields import Field, attribute, visible_text, record
from gleanery.operators.pages import extract
from gleanery.operators.ranking import last_per_key
from gleanery.scratch import materialize
from gleanery.sources.catalog import Table, create_table, replace_table, replacement

ARTICLE_SCHEMA = "site string, article_url string, fetch_id bigint, title string, body string, published_at timestamp_ntz"
SKIPPED_PAGES_SCHEMA = "site string, fetch_id bigint, url string, reason string"


class ArticleLayout(NamedTuple):
    """A site's article field extractors and publication timestamp format."""

    title: Field
    body: Field
    published: Field
    time_format: str


_META_TIME_EXTRACTOR = attribute("meta[property='article:published_time']", "content")
_DEFAULT_LAYOUT = ArticleLayout(
    visible_text("h1"),
    visible_text("article"),
    _META_TIME_EXTRACTOR,
    "yyyy-MM-ddTHH:mm:ss",
)
FALLBACK_SITE = "web"
SITE_LAYOUTS = {
    "news_a": _DEFAULT_LAYOUT,
    "news_b": ArticleLayout(
        visible_text("h2.headline"),
        visible_text("div#story"),
        visible_text("span.published"),
        "yyyy.MM.dd HH:mm",
    ),
    "news_c": ArticleLayout(
        visible_text("h1"),
        visible_text("main"),
        attribute("time", "datetime"),
        "yyyy-MM-dd HH:mm",
    ),
    FALLBACK_SITE: _DEFAULT_LAYOUT,
}


def get_article_table(folder: str) -> Table:
    return Table.at(f"{folder}/articles", ARTICLE_SCHEMA)


def get_skipped_pages_table(folder: str) -> Table:
    return Table.at(f"{folder}/skipped_pages", SKIPPED_PAGES_SCHEMA)


def parse_article_pages(
    fetches: DataFrame, layouts: Mapping[str, ArticleLayout] = SITE_LAYOUTS
) -> DataFrame:
    """Parse the article from each fetch, setting ``reason`` for pages that fail validation.

    Empty titles and timestamps that are invalid in the site's format become null. Timestamps stay in the site's
    local time. The article URL is the canonical link, falling back to the page URL, with the fragment removed.
    """
    canonical = attribute("link[rel=canonical]", "href")
    site_extractors = {
        site: record(
            title=layout.title,
            body=layout.body,
            published=layout.published,
            canonical=canonical,
        )
        for site, layout in layouts.items()
    }
    raw_pages = fetches.select(
        "site",
        "fetch_id",
        "url",
        "fetched_at",
        isnotnull("html").alias("delivered"),
        "html",
    )
    validation_rules = {
        "fetch_failed": col("delivered"),
        "unknown_site": isnotnull("page"),
        "no_url": col("url") != "",
        "no_article": isnotnull("page.body"),
        "no_text": col("page.body") != "",
    }
    canonical_url = coalesce(resolve_url(col("url"), col("page.canonical")), "url")
    timestamp_exprs = (
        when(
            col("site") == site,
            parse_time_as(col("page.published"), layout.time_format),
        )
        for site, layout in layouts.items()
    )
    return extract(raw_pages, whole_files=True, page=site_extractors).select(
        *raw_pages.columns[:4],
        first_failed_check(validation_rules).alias("reason"),
        substring_index(canonical_url, "#", 1).alias("article_url"),
        nullif("page.title", lit("")).alias("title"),
        "page.body",
        coalesce(*timestamp_exprs).alias("published_at"),
    )


def get_latest_articles(pages: DataFrame) -> DataFrame:
    """Deduplicate by site and article URL, taking all columns from the latest valid fetch.

    Invalid fetches are filtered out first, so an error page or paywall never overwrites an article.
    """
    return last_per_key(
        pages.where("reason IS NULL"),
        ["site", "article_url"],
        ["fetched_at", "fetch_id"],
    )


def load_articles(
    fetches: DataFrame, folder: str, layouts: Mapping[str, ArticleLayout] = SITE_LAYOUTS
) -> DataFrame:
    """Replace the ``articles`` and ``skipped_pages`` tables in ``folder``, and return ``articles``.

    Neither table is published until both are written, so a failed load leaves the previous versions intact.
    """
    pages = materialize(parse_article_pages(fetches, layouts))
    with replacement(get_latest_articles(pages), get_article_table(folder)):
        replace_table(
            pages.where("reason IS NOT NULL"), get_skipped_pages_table(folder)
        )
    return create_table(fetches.sparkSession, get_article_table(folder))
