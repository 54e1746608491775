"""Four-stage pipeline from raw forum pages to a report on one topic. Each stage persists its output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count

from gleanery.functions.times import parse_dotted_date
from gleanery.logs import stage
from gleanery.operators.cleaning import keyword_search
from gleanery.operators.joins import join_dimension
from gleanery.operators.ranking import assign_ids, first_per_key
from gleanery.operators.timeseries import add_cumulative_counts, count_by_day
from gleanery.plans.forums.crawl import extract_listed_posts
from gleanery.plans.forums.posts import SEARCH_COLUMNS
from gleanery.plans.forums.sites import FORUM_A
from gleanery.sources.catalog import Table, create_table, replace_table
from gleanery.sources.exports import write_parquet

STAGES = ("extract", "transform", "load", "report")

_EXTRACTED_SCHEMA = """listing_url string, post_url string, date_text string, time_text string, title string, body string,
    comments string"""
_NUMBERED_SCHEMA = f"post_id bigint, post_date date, {_EXTRACTED_SCHEMA}"


def build_topic_report(posts: DataFrame, keyword: str) -> DataFrame:
    """Return the earliest dated post per title that mentions the keyword, with daily and cumulative new title counts."""
    matched_df = keyword_search(
        posts.where("post_date IS NOT NULL"), SEARCH_COLUMNS, [keyword]
    )
    distinct_df = matched_df.select("title", "post_url", "post_date").distinct()
    first_posts = first_per_key(
        distinct_df,
        ["title"],
        ["post_date", "post_url"],
        count("*").alias("title_posts"),
    )
    daily_counts = count_by_day(first_posts, "post_date", "day_titles")
    cumulative_counts = add_cumulative_counts(
        daily_counts, "post_date", "day_titles", "cumulative_titles"
    )
    return join_dimension(first_posts, cumulative_counts, "post_date").select(
        *first_posts.columns, "day_titles", "cumulative_titles"
    )


def run_topic_pipeline(
    fetches: DataFrame, keyword: str, work_dir: str, start_at: str = "extract"
) -> DataFrame:
    """Run the stages from ``start_at`` onward, reusing earlier stage output in ``work_dir``, and return the report."""
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    spark = fetches.sparkSession
    stages_to_run = STAGES[STAGES.index(start_at) :]
    table = Table.at(f"{work_dir}/posts", _NUMBERED_SCHEMA, key=("post_id",))
    extracted_path, transformed_path, report_path = (
        f"{work_dir}/{name}" for name in ("extracted", "transformed", "report")
    )

    if "extract" in stages_to_run:
        with stage("topic extract"):
            write_parquet(extract_listed_posts(fetches, FORUM_A), extracted_path)
    if "transform" in stages_to_run:
        with stage("topic transform"):
            posts = spark.read.schema(_EXTRACTED_SCHEMA).parquet(extracted_path)
            dated_posts = posts.withColumn(
                "post_date", parse_dotted_date(col("date_text"))
            )
            order_by = [asc_nulls_last("post_date"), "post_url", "listing_url", "title"]
            write_parquet(
                assign_ids(dated_posts, order_by, "post_id"), transformed_path
            )
    if "load" in stages_to_run:
        with stage("topic load"):
            replace_table(
                spark.read.schema(_NUMBERED_SCHEMA).parquet(transformed_path), table
            )
    with stage("topic report"):
        return write_parquet(
            build_topic_report(create_table(spark, table), keyword), report_path
        )
