"""Crawl coverage of the incident archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, regexp_extract, when

from gleanery.functions.numbers import parse_digits
from gleanery.functions.urls import get_query_parameter
from gleanery.operators.fields import attribute, collapsed, every, first, text
from gleanery.operators.joins import join_dimension
from gleanery.operators.pages import extract_latest
from gleanery.operators.timeseries import fill_date_gaps
from gleanery.plans.incidents.collect import parse_search_date
from gleanery.scratch import materialize

# The site's last-page link, and its message for a search without results.
LAST_PAGE_SELECTOR = "a[title='Go to last page']"
NO_RESULTS_TEXT = "No Available Data"

_PAGINATED_URL_PATTERN = r"(?s)^(.*)&page=([1-9][0-9]*)\z"
_COUNT_COLUMNS = ("searches", "pages_expected", "pages_missing")
_MAX_BIGINT = 2**63 - 1


def compute_crawl_coverage(fetches: DataFrame) -> DataFrame:
    """Count the searches, expected result pages and missing pages for each day from the first to the last search date.

    Only first pages are parsed. Subsequent fetched pages are counted and subtracted from the expected total, so a
    pager that reports billions of pages adds no cost. Counts that would overflow are capped at the maximum bigint.
    """
    url = col("url")
    first_pages = extract_latest(
        fetches.where(
            parse_search_date(url).isNotNull()
            & get_query_parameter(url, "page").isNull()
        ),
        last_page=attribute(LAST_PAGE_SELECTOR, "href"),
        cells=first("table.responsive", every("td", text(style=collapsed))),
    )
    default_page_count = when(col("cells") == lit([NO_RESULTS_TEXT]), 0).otherwise(1)
    page_count = coalesce(
        _parse_page_number(get_query_parameter(col("last_page"), "page")) + 1,
        default_page_count,
    )
    searches = materialize(
        first_pages.select(
            "url", parse_search_date(url).alias("search_day"), page_count.alias("pages")
        )
    )

    subsequent_pages = (
        fetches.where(col("html").isNotNull() & url.rlike(_PAGINATED_URL_PATTERN))
        .select("url")
        .distinct()
    )
    subsequent_pages = subsequent_pages.select(
        regexp_extract(url, _PAGINATED_URL_PATTERN, 1).alias("url"),
        _parse_page_number(regexp_extract(url, _PAGINATED_URL_PATTERN, 2)).alias(
            "page"
        ),
    )
    expected_df = searches.selectExpr(
        "search_day", "1L", "pages", "greatest(pages - 1, 0)"
    )
    fetched_df = (
        join_dimension(subsequent_pages, searches, "url", "inner")
        .where("page < pages")
        .selectExpr("search_day", "0", "0", "-1")
    )
    count_deltas = expected_df.union(fetched_df).toDF("search_day", *_COUNT_COLUMNS)
    totals = (
        least(F.sum(name), lit(_MAX_BIGINT)).cast("bigint").alias(name)
        for name in _COUNT_COLUMNS
    )
    return fill_date_gaps(
        count_deltas.groupBy("search_day").agg(*totals), "search_day", _COUNT_COLUMNS
    )


def _parse_page_number(page_text: Column) -> Column:
    """Parse a digit string of any length, capped at the maximum bigint, as a decimal so that sums do not overflow."""
    number = coalesce(
        parse_digits(page_text, max_digits=None),
        when(page_text.rlike(r"^[0-9]+\z"), _MAX_BIGINT),
    )
    return number.cast("decimal(20, 0)")
