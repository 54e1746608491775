"""Extraction of posts, comments and crawl state from fetched forum pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    try_url_decode,
    when,
)

from gleanery.functions.numbers import parse_digits
from gleanery.functions.text import map_codes_to_labels
from gleanery.functions.urls import (
    get_query_parameter,
    resolve_url,
    sort_query_parameters,
    url_path,
    set_query_parameter,
)
from gleanery.operators.cleaning import with_columns_no_pushdown
from gleanery.operators.pages import (
    FieldSpec,
    extract,
    extract_latest,
    join_link_targets,
)
from gleanery.operators.ranking import last_per_key
from gleanery.plans.forums.sites import FORUMS, LISTING_PATH, PAGER_FIELD, ForumConfig
from gleanery.scratch import materialize


def extract_listed_posts(fetches: DataFrame, forum: ForumConfig) -> DataFrame:
    """Return one record per listing entry whose post page was fetched. Posts listed twice are not deduplicated."""
    site_fetches = fetches.where(col("site") == forum.site)
    pages = materialize(
        extract_latest(
            site_fetches,
            entries=forum.entries,
            post=forum.post,
            comments=forum.comments,
        )
    )
    entries = pages.select(col("url").alias("listing_url"), inline("entries"))
    posts = pages.select(col("url").alias("post_url"), "post", "comments")
    return forum.to_post(join_link_targets(entries, "listing_url", posts, "post_url"))


def extract_comments(
    fetches: DataFrame, forums: Sequence[ForumConfig] = FORUMS
) -> DataFrame:
    """Return one row per comment, numbered in page order, including comments on pages that no listing links to."""
    requires_date = col("site").isin([forum.site for forum in forums if forum.dated])
    valid_comments = F.filter(
        "comments",
        lambda c: c["text"].isNotNull() & (c["date"].isNotNull() | ~requires_date),
    )
    pages = extract_latest(
        fetches, comments={forum.site: forum.comments for forum in forums}
    )
    return pages.select("site", "url", posexplode(valid_comments)).selectExpr(
        "site",
        "url",
        "pos + 1 AS comment_no",
        "col.date AS comment_date",
        "col.text AS comment_text",
    )


def find_unfetched_posts(
    fetches: DataFrame, forums: Sequence[ForumConfig] = FORUMS
) -> DataFrame:
    """Return listed posts that have never been fetched successfully, for use when resuming a crawl."""
    url_summary = _summarize_fetch_attempts(
        fetches, entries={forum.site: forum.entries for forum in forums}
    )
    entries = url_summary.select("site", "url", explode("entries.href").alias("href"))
    links = with_columns_no_pushdown(
        entries, post_url=resolve_url(col("url"), col("href"))
    ).dropna(subset=["post_url"])
    listed_posts = links.groupBy("site", "post_url").agg(
        count("*").alias("times_listed")
    )
    attempts = url_summary.selectExpr(
        "site", "url AS post_url", "attempts AS failed_fetches", "delivered"
    )
    status = listed_posts.join(attempts, ["site", "post_url"], "left").fillna(
        {"failed_fetches": 0, "delivered": False}
    )
    return status.where("NOT delivered").drop("delivered")


def find_unfetched_listings(
    fetches: DataFrame, forums: Sequence[ForumConfig] = FORUMS
) -> DataFrame:
    """Return the ``listing_url``, ``keyword`` and ``page_no`` of each search result page that still needs fetching.

    A page is pending if a pagination link points to it, if it follows a non-empty page in a forum without pagination
    links, or if every attempt to fetch it has failed. A pagination link that omits the keyword inherits it from the
    page it appears on. Query parameter order is ignored when comparing URLs.
    """

    def extract_keyword(url_col: str) -> Column:
        by_site = (
            (forum.site, get_query_parameter(col(url_col), forum.keyword_parameter))
            for forum in forums
        )
        return coalesce(
            *(when(col("site") == site, keyword) for site, keyword in by_site)
        )

    def extract_page_no(url_col: str) -> Column:
        return coalesce(parse_digits(get_query_parameter(col(url_col), "page")), lit(1))

    searches = fetches.withColumn("keyword", extract_keyword("url")).where(
        "keyword IS NOT NULL"
    )
    url_summary = _summarize_fetch_attempts(
        searches,
        links={forum.site: forum.pager_links or forum.entries for forum in forums},
    )
    has_pager = col("site").isin([forum.site for forum in forums if forum.pager_links])
    keyword_param = map_codes_to_labels(
        col("site"), {forum.site: forum.keyword_parameter for forum in forums}
    )
    pager_links = url_summary.where(has_pager).select(
        "site", "url", "keyword", explode("links.href").alias("href")
    )
    pager_links = with_columns_no_pushdown(
        pager_links, link=resolve_url(col("url"), col("href"))
    ).where("link IS NOT NULL")
    pager_links = pager_links.select(
        "site",
        set_query_parameter(
            col("link"), keyword_param, coalesce(extract_keyword("link"), "keyword")
        ),
    )
    next_page_url = set_query_parameter(
        col("url"), lit("page"), (extract_page_no("url") + 1).cast("string")
    )
    discovered_urls = pager_links.union(
        url_summary.where(~has_pager & (size("links") > 0)).select(
            "site", next_page_url
        )
    ).toDF("site", "url")

    all_urls = url_summary.drop("links").unionByName(
        discovered_urls, allowMissingColumns=True
    )
    pages = all_urls.groupBy("site", sort_query_parameters(col("url"))).agg(
        F.min("url").alias("listing_url"),
        count_if(isnull("attempts")).alias("times_listed"),
        coalesce(F.sum("attempts"), lit(0)).alias("failed_fetches"),
        count_if("delivered").alias("deliveries"),
    )
    search_cols = try_url_decode(extract_keyword("listing_url")).alias(
        "keyword"
    ), extract_page_no("listing_url").alias("page_no")
    return pages.where("deliveries = 0").select(
        "site", "listing_url", *search_cols, "times_listed", "failed_fetches"
    )


def _summarize_fetch_attempts(fetches: DataFrame, **fields: FieldSpec) -> DataFrame:
    """Return each URL's ``attempts``, ``delivered`` flag and fields from its latest successful fetch, in one scan."""
    pages = extract(fetches.withColumn("delivered", isnotnull("html")), **fields)
    order_by = ["delivered", "fetched_at", "fetch_id"]
    return materialize(
        last_per_key(pages, ["site", "url"], order_by, count("*").alias("attempts"))
    )


def extract_page_counts(fetches: DataFrame) -> DataFrame:
    """Return each search listing's highest linked page number (0 without pagination) and whether more pages follow."""
    listings = extract_latest(
        fetches.where(url_path(col("url")) == LISTING_PATH), pager=PAGER_FIELD
    )
    max_page = array_max(
        transform(
            "pager.labels", lambda label: parse_digits(label, "int", max_digits=9)
        )
    )
    return listings.select(
        "url",
        greatest(max_page, isnotnull("pager").cast("int")).alias("page_count"),
        coalesce("pager.has_next", lit(False)).alias("has_next"),
    )
