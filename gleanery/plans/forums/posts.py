"""Date parsing, deduplication and basic reports for collected posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    raise_error,
    when,
    xxhash64,
)

from gleanery.functions.times import (
    combine_date_time,
    parse_dotted_date,
    parse_timestamp,
    extract_time_parts,
)
from gleanery.operators.cleaning import with_columns_no_pushdown, keyword_search
from gleanery.operators.ranking import assign_ids, first_per_key
from gleanery.operators.timeseries import add_cumulative_counts, count_by_day

SEARCH_COLUMNS = ("title", "body")
POST_DEDUP_KEY = ("forum", "date_text", "time_text", "title", "body")


def with_post_date(posts: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``date_text`` into ``post_date``. Invalid dates become null, or raise an error if ``strict`` is set.

    ``forum_a`` uses ``yyyy.MM.dd`` and stores the time separately; the other forums use full timestamps.
    """
    date_text = col("date_text")
    date = when(col("forum") == "forum_a", parse_dotted_date(date_text)).otherwise(
        parse_timestamp(date_text).cast("date")
    )
    if strict:
        date = coalesce(
            date, raise_error(format_string("unreadable post date: %s", date_text))
        )
    return with_columns_no_pushdown(posts, post_date=date)


def parse_post_times(posts: DataFrame, strict: bool = False) -> DataFrame:
    """Return each post's date, its timestamp if the forum provides a valid time, and the derived calendar fields."""
    date = col("post_date")
    timestamp = when(
        col("forum") == "forum_a", combine_date_time(date, col("time_text"))
    )
    parsed = with_post_date(posts, strict).withColumn(
        "posted_at", timestamp.otherwise(parse_timestamp(col("date_text")))
    )
    time_parts = parsed.select("row_no", "post_date", "posted_at").withColumns(
        extract_time_parts(date, col("posted_at"))
    )
    return time_parts.withColumnRenamed("hour", "post_hour")


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the first collected row of each post and count its ``copies``. Comments are not part of the dedup key."""
    # The leading hash does not change the grouping. It lets the sort compare numbers instead of full post text.
    hashed = posts.withColumn("hash", xxhash64(*POST_DEDUP_KEY))
    return first_per_key(
        hashed, ["hash", *POST_DEDUP_KEY], ["row_no"], count("*").alias("copies")
    ).drop("hash")


def get_first_post_per_title(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the earliest post per title among those matching a keyword, numbered by date with nulls first."""
    order_by = ["post_date", "row_no"]
    matching = with_post_date(keyword_search(posts, SEARCH_COLUMNS, keywords))
    output_cols = ["forum", "post_date", "time_text", "title", "body"]
    earliest = first_per_key(
        matching.select("row_no", *output_cols), ["title"], order_by
    )
    return assign_ids(earliest, order_by, "date_order").select(
        "row_no", "date_order", *output_cols
    )


def count_posts_per_day(posts: DataFrame) -> DataFrame:
    """Count posts with a valid date per forum and day. Also supports streaming DataFrames."""
    return count_by_day(with_post_date(posts), "post_date", "posts", by=["forum"])


def cumulative_trend(daily: DataFrame) -> DataFrame:
    """Add each forum's running total to the output of :func:`count_posts_per_day`."""
    return add_cumulative_counts(
        daily, "post_date", "posts", "cumulative_posts", by=["forum"]
    )
