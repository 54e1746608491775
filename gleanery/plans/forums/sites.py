"""Extraction configs for the three forums. To support another forum, add an entry to ``FORUMS``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_join, col, expr, lit, nullif
from pyspark.sql.types import StringType

from gleanery.functions.times import extract_date_time
from gleanery.operators.fields import (
    Field,
    attribute,
    every,
    first,
    has_element,
    record,
    text,
    trimmed,
)


@dataclass(frozen=True)
class ForumConfig:
    """Extraction config for a forum's pages.

    ``entries`` extracts the post links from a listing. ``post`` and ``comments`` are extracted from a post page; if
    ``dated`` is set, comments without a date are ignored. ``to_post`` maps those columns and the listing's
    ``link_text`` to the forum's post schema. Search URLs are identified by ``keyword_parameter``. Pagination follows
    ``pager_links`` or, if the forum has no pager, increments the page number until a page is empty.
    """

    site: str
    entries: Field
    post: Field
    comments: Field
    to_post: Callable[[DataFrame], DataFrame]
    keyword_parameter: str
    dated: bool = False
    pager_links: Field | None = None


# Only forum C's listings have a pager.
LISTING_PATH = "/board/lists/"
_PAGER_SELECTOR = "div.bottom_paging_box.iconpaging"
PAGER_FIELD = first(
    _PAGER_SELECTOR,
    record(
        labels=every("a", text(style=trimmed)),
        has_next=has_element("a.sp_pagingicon.page_next"),
    ),
)

_LINK_FIELD = record(href=attribute("", "href"), link_text=text())
_UNDATED_COMMENT_FIELD = record(date=Field(lambda *_: None, StringType()), text=text())
_URL_COLUMNS = ("listing_url", "post_url")


def _normalize_forum_a_posts(found: DataFrame) -> DataFrame:
    date_text, time_text = extract_date_time(col("post.counters"))
    posts = found.withColumns(
        {
            "date_text": date_text,
            "time_text": time_text,
            "comments": array_join("comments.text", "\n"),
        }
    )
    return posts.selectExpr(
        *_URL_COLUMNS,
        "date_text",
        "time_text",
        "link_text AS title",
        "post.body",
        "comments",
    ).fillna("")


def _normalize_forum_b_posts(found: DataFrame) -> DataFrame:
    posts = found.withColumn("comments", array_join("comments.text", "\n"))
    return posts.selectExpr(
        *_URL_COLUMNS, "post.date_text", "link_text AS title", "post.body", "comments"
    ).fillna("")


def _normalize_forum_c_posts(found: DataFrame) -> DataFrame:
    """Normalize forum C's posts, dropping any whose date element has no timestamp (an incomplete page load)."""
    dated_comments = array_compact(
        expr("transform(comments, comment -> comment.date || ': ' || comment.text)")
    )
    valid_df = found.where("post.date_text IS NOT NULL OR NOT post.has_date")
    posts = valid_df.select(
        *_URL_COLUMNS,
        "post.title",
        "post.date_text",
        "post.body",
        nullif(array_join(dated_comments, " | "), lit("")).alias("comments"),
    )
    return posts.fillna(
        {"title": "No title", "date_text": "No date_time", "body": "No content"}
    )


FORUM_A = ForumConfig(
    site="forum_a",
    entries=every("tr[itemtype$='/Article']", first("a.bsubject", _LINK_FIELD)),
    post=record(counters=text("span.countGroup"), body=text("div.bodyCont")),
    comments=every("dd[id^=small_cmt_]", _UNDATED_COMMENT_FIELD),
    to_post=_normalize_forum_a_posts,
    keyword_parameter="s_key",
)
FORUM_B = ForumConfig(
    site="forum_b",
    entries=every("tr.ub-content.us-post", first("a.subject", _LINK_FIELD)),
    post=record(
        date_text=attribute("span.gall_date", "title"), body=text("div.write_div")
    ),
    comments=every("div.comment_txt", _UNDATED_COMMENT_FIELD),
    to_post=_normalize_forum_b_posts,
    keyword_parameter="s_keyword",
)
FORUM_C = ForumConfig(
    site="forum_c",
    entries=every(
        "tr.ub-content > td.gall_tit > a[href^='/board/view/?id=garage']", _LINK_FIELD
    ),
    post=record(
        title=text("span.title_subject", trimmed),
        has_date=has_element("span.gall_date"),
        date_text=attribute("span.gall_date", "title"),
        body=text("div.write_div"),
    ),
    comments=first(
        "ul.cmt_list",
        every(
            "li.ub-content",
            record(date=text("span.date_time", trimmed), text=text("div.cmt_txtbox")),
        ),
    ),
    to_post=_normalize_forum_c_posts,
    keyword_parameter="s_keyword",
    dated=True,
    pager_links=first(_PAGER_SELECTOR, every("a[href]", _LINK_FIELD)),
)
FORUMS = (FORUM_A, FORUM_B, FORUM_C)
