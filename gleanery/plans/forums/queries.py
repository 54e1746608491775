"""Queries over the forum pages and ``forum_posts``, and over related press coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gleanery.operators.cleaning import keyword_search
from gleanery.parallel import spread
from gleanery.plans.forums import alerts, crawl, issues, posts, press, storage
from gleanery.plans.forums.issues import DEFECTS, MODELS
from gleanery.plans.forums.sites import FORUM_A, FORUM_B, FORUM_C, FORUMS, ForumConfig
from gleanery.plans.forums.topic import run_topic_pipeline
from gleanery.plans.web.articles import get_latest_articles, parse_article_pages
from gleanery.scratch import checkpoint, new_scratch_path
from gleanery.sources.csv_files import write_csv
from gleanery.sources.landing import read_fetches, read_table
from gleanery.sources.storage import exists

# Default search keywords: a car model and a defect (a leak).
WATCHED_MODEL = "아이오닉"
WATCHED_DEFECT = "누수"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts")


def _read_forum_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fetches(spark, data_dir, *(forum.site for forum in FORUMS))


def _extract(
    spark: SparkSession, data_dir: str, out_dir: str | None, forum: ForumConfig
) -> DataFrame:
    posts_df = crawl.extract_listed_posts(_read_forum_fetches(spark, data_dir), forum)
    write_csv(
        posts_df,
        f"{out_dir or new_scratch_path(spark, 'forum')}/{forum.site}_posts",
        bom=True,
    )
    return posts_df


def forum_a_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the posts linked from forum A's search listings, write them as CSV and return them."""
    return _extract(spark, data_dir, out_dir, FORUM_A)


def forum_b_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the posts linked from forum B's search listings, write them as CSV and return them."""
    return _extract(spark, data_dir, out_dir, FORUM_B)


def forum_c_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posts from forum C's monitored board, with their dated comments."""
    return crawl.extract_listed_posts(_read_forum_fetches(spark, data_dir), FORUM_C)


def forum_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per comment across all forums."""
    return crawl.extract_comments(_read_forum_fetches(spark, data_dir))


def forum_pager_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search listing's page count and whether more results follow."""
    return crawl.extract_page_counts(read_fetches(spark, data_dir, FORUM_C.site))


def forum_unfetched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed posts that have no successful fetch, so that an interrupted crawl can resume."""
    return crawl.find_unfetched_posts(_read_forum_fetches(spark, data_dir))


def forum_unfetched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search URLs that the forum crawl has not fetched yet, each with its keyword."""
    return crawl.find_unfetched_listings(_read_forum_fetches(spark, data_dir))


def forum_topic_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = WATCHED_DEFECT,
    start_at: str = "extract",
) -> DataFrame:
    """Run the topic pipeline on forum A's raw pages and return the first post per title with the cumulative trend."""
    return run_topic_pipeline(
        _read_forum_fetches(spark, data_dir),
        keyword,
        out_dir or new_scratch_path(spark, "topic"),
        start_at,
    )


def forum_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the collected posts as spreadsheet-compatible CSV and return the rows read back from the export."""
    path = f"{out_dir or new_scratch_path(spark, 'forum')}/collected_posts"
    write_csv(spread(_posts(spark, data_dir)), path, bom=True, single_file=single_file)
    return storage.scan_collected_posts(spark, path)


def forum_history_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the posts extracted from forum C's pages to its CSV history and return the full history."""
    history_dir = f"{out_dir or new_scratch_path(spark, 'forum')}/history"
    if not exists(spark, history_dir):
        seed_df = _posts(spark, data_dir).where(col("forum") == FORUM_C.site)
        write_csv(
            seed_df.select("row_no", "title", "date_text", "body", "comments"),
            history_dir,
            bom=True,
        )
    return storage.append_to_history(
        forum_c_extract(spark, data_dir).drop("listing_url"), history_dir
    )


def forum_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the post table from the collected CSV, assigning ids in ascending date order."""
    out_dir = out_dir or new_scratch_path(spark, "forum")
    forum_csv_export(spark, data_dir, out_dir)
    table = storage.get_post_table(f"{out_dir}/posts")
    return storage.load_posts(
        spark, f"{out_dir}/collected_posts", f"{out_dir}/dated_posts", table
    )


def forum_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_from: str = "2024-02-01",
) -> DataFrame:
    """Load the post table in two batches: the posts collected before ``second_from``, then the rest."""
    table = storage.get_incremental_post_table(
        f"{out_dir or new_scratch_path(spark, 'forum')}/delivered_posts"
    )
    posts_df = _posts(spark, data_dir)
    is_first_batch = col("collected_at") < lit(second_from).cast("timestamp_ntz")
    storage.append_batch(posts_df.where(is_first_batch), 1, table)
    loaded_df = storage.append_batch(posts_df.where(~is_first_batch), 2, table)
    return loaded_df.select(
        "post_id", "load_no", "row_no", "forum", "post_date", "title"
    )


def forum_keyword_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = (WATCHED_MODEL, WATCHED_DEFECT),
    columns: Sequence[str] = posts.SEARCH_COLUMNS,
) -> DataFrame:
    """Return the collected posts that mention any of the keywords."""
    return keyword_search(_posts(spark, data_dir), columns, keywords).drop(
        "collected_at"
    )


def forum_first_post_per_title(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = (WATCHED_DEFECT,)
) -> DataFrame:
    """Return the earliest post per title among the posts that mention a defect keyword."""
    return posts.get_first_post_per_title(_posts(spark, data_dir), keywords)


def forum_cumulative_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each forum's daily post count and running total from the CSV of collected posts."""
    return posts.cumulative_trend(
        posts.count_posts_per_day(forum_csv_export(spark, data_dir, out_dir))
    )


def forum_post_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the date, time and calendar fields of every post. With ``strict``, an unparseable date is an error."""
    return posts.parse_post_times(_posts(spark, data_dir), strict)


def forum_post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the collected posts, returning one row per post."""
    return posts.deduplicate_posts(_posts(spark, data_dir))


def forum_issue_daily_mentions(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    defects: Sequence[str] = DEFECTS,
) -> DataFrame:
    """Count daily and cumulative mentions of each car model and defect, with date gaps filled."""
    return issues.count_daily_mentions(_posts(spark, data_dir), models, defects)


def forum_issue_similarity(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    defects: Sequence[str] = DEFECTS,
) -> DataFrame:
    """For each model and defect, rank the other issues by the similarity of their attention curves."""
    return issues.similar_issues(_posts(spark, data_dir), models, defects)


def forum_issue_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = MODELS,
    defects: Sequence[str] = DEFECTS,
    threshold: float = alerts.ALERT_THRESHOLD,
) -> DataFrame:
    """Return the daily attention score of each model and defect, and write threshold crossings as alerts."""
    mentions = issues.find_issue_mentions(_posts(spark, data_dir), models, defects)
    scores = checkpoint(
        alerts.score_attention(alerts.compute_daily_attention(mentions), threshold)
    )
    alerts.write_alerts(
        scores, f"{out_dir or new_scratch_path(spark, 'forum')}/issue_alerts"
    )
    return scores


def issue_monitor_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = MODELS,
    defects: Sequence[str] = DEFECTS,
    threshold: float = alerts.ALERT_THRESHOLD,
) -> DataFrame:
    """Report the attention, alerts, most similar issues and days of press coverage for each model and defect."""
    news_pages = read_table(spark, data_dir, "news_pages")
    work_dir = out_dir or new_scratch_path(spark, "monitor")
    return press.monitor_issues(
        _posts(spark, data_dir), news_pages, work_dir, models, defects, threshold
    )


def issue_news_impact(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    defects: Sequence[str] = DEFECTS,
) -> DataFrame:
    """Compare forum attention to each model and defect before and after its first press report."""
    pages = parse_article_pages(read_table(spark, data_dir, "news_pages"))
    # Reduce to keywords before the latest-version shuffle. Keep pages without a keyword: they supersede earlier versions.
    articles = get_latest_articles(
        issues.reduce_to_keywords(pages.drop("url"), [*models, *defects])
    )
    daily_mentions = issues.count_daily_mentions(
        _posts(spark, data_dir), models, defects
    )
    return press.compute_news_impact(
        daily_mentions, press.compute_press_coverage(articles, models, defects)
    )
