"""Site-agnostic queries over ``crawl_pages``, ``news_pages`` and ``pages``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gleanery.operators import pages
from gleanery.operators.fields import Field, attribute, text
from gleanery.plans.web.articles import (
    SITE_LAYOUTS,
    FALLBACK_SITE,
    ArticleLayout,
    load_articles,
)
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import read_table

ARTICLE_FIELDS = {
    "title": text("title"),
    "heading": text("h1"),
    "lang": attribute("html", "lang"),
    "body": text("article"),
}
ARTICLE_DEFAULTS = {"title": "No title", "body": "No content"}


def page_links(
    spark: SparkSession,
    data_dir: str,
    selector: str = "a",
    prefix: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """Extract the links from every fetched page, each with its absolute URL, last path segment and page number."""
    fetches = read_table(spark, data_dir, "crawl_pages").select(
        "fetch_id", "url", "html"
    )
    return pages.page_links(fetches, selector, prefix, suffix).drop("url")


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of all HTML tables on the fetched pages, expanding row and column spans."""
    return pages.extract_table_cells(
        read_table(spark, data_dir, "crawl_pages").select("fetch_id", "html")
    )


def page_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, Field] = ARTICLE_FIELDS,
    defaults: Mapping[str, str] = ARTICLE_DEFAULTS,
) -> DataFrame:
    """Extract ``fields`` into one record per web page, using ``defaults`` for missing elements."""
    return pages.page_fields(
        read_table(spark, data_dir, "pages").select("page_id", "html"), fields, defaults
    )


def news_article_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layouts: Mapping[str, ArticleLayout] = SITE_LAYOUTS,
) -> DataFrame:
    """Load deduplicated articles from the news sites and all other web pages into one table.

    Pages without an article are written to a second table, along with the reason they were skipped.
    """
    web_pages = read_table(spark, data_dir, "pages").withColumnRenamed(
        "page_id", "fetch_id"
    )
    web_pages = web_pages.withColumn("site", lit(FALLBACK_SITE))
    fetches = read_table(spark, data_dir, "news_pages").unionByName(
        web_pages, allowMissingColumns=True
    )
    return load_articles(fetches, out_dir or new_scratch_path(spark, "news"), layouts)
