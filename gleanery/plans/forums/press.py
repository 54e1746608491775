"""Comparison of forum issues with their press coverage. Data is aggregated by issue or day before any join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from gleanery.functions.arrays import collect_ordered
from gleanery.parallel import run_concurrently
from gleanery.plans.forums import alerts
from gleanery.plans.forums.issues import (
    ISSUE_KEY,
    find_issue_mentions,
    similar_issues,
    explode_issues,
)
from gleanery.plans.web.articles import load_articles
from gleanery.sources.catalog import Table, replace_table

NUM_SIMILAR_CASES = 3
SCORE_SCHEMA = (
    f"{alerts.ALERT_SCHEMA}, attention double, baseline double, is_alert boolean"
)
REPORT_SCHEMA = """model string, defect string, total_posts bigint, peak_score double, alerts bigint,
    last_alert_date date, similar_issues array<struct<model: string, defect: string>>, articles bigint,
    news_dates array<date>"""


def compute_press_coverage(
    articles: DataFrame, models: Sequence[str], defects: Sequence[str]
) -> DataFrame:
    """Count the ``articles`` that mention each issue's model and defect, and collect their sorted ``news_dates``."""
    news_dates = sort_array(collect_set(to_date("published_at"))).alias("news_dates")
    return (
        explode_issues(articles, models, defects)
        .groupBy(ISSUE_KEY)
        .agg(count("*").alias("articles"), news_dates)
    )


def compute_news_impact(daily_mentions: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute each issue's total and mean daily post counts before and after its first dated article.

    ``daily_mentions`` is the output of ``count_daily_mentions``. The publication day counts as after. If an issue has
    no dated article, all days count as before.
    """
    first_news_dates = coverage.select(
        *ISSUE_KEY, get("news_dates", 0).alias("first_news_date")
    )
    is_after = (col("post_date") >= col("first_news_date")).eqNullSafe(True)
    posts_by_phase = {
        "before": when(~is_after, col("posts")),
        "after": when(is_after, col("posts")),
    }
    return (
        daily_mentions.join(first_news_dates, ISSUE_KEY, "left")
        .groupBy(ISSUE_KEY)
        .agg(
            F.min("post_date").alias("first_post_date"),
            F.min("first_news_date").alias("first_news_date"),
            datediff(F.min("first_news_date"), F.min("post_date")).alias("lead_days"),
            *(
                coalesce(F.sum(posts), lit(0)).alias(f"posts_{phase}")
                for phase, posts in posts_by_phase.items()
            ),
            *(
                avg(posts).alias(f"rate_{phase}")
                for phase, posts in posts_by_phase.items()
            ),
        )
    )


def monitor_issues(
    posts: DataFrame,
    news_fetches: DataFrame,
    folder: str,
    models: Sequence[str],
    defects: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Build a report with one row per issue mentioned in the forums, from collected posts and fetched news pages.

    Issues that have triggered an alert also list the issues with the most similar attention curves. The articles,
    daily scores, alerts and report are written to ``folder``. Each run overwrites all four tables, because
    late-arriving posts and revised articles change historical results.
    """
    scored = alerts.score_attention(
        alerts.compute_daily_attention(find_issue_mentions(posts, models, defects)),
        threshold,
    )
    articles, scores, similarities = run_concurrently(
        posts.sparkSession,
        lambda: load_articles(news_fetches, folder),
        lambda: replace_table(scored, Table.at(f"{folder}/daily_scores", SCORE_SCHEMA)),
        lambda: similar_issues(posts, models, defects),
    )
    alerts.write_alerts(scores, f"{folder}/issue_alerts")

    issue_summary = scores.groupBy(ISSUE_KEY).agg(
        F.sum("posts").alias("total_posts"),
        F.max("score").alias("peak_score"),
        count_if("is_alert").alias("alerts"),
        F.max(when(col("is_alert"), col("post_date"))).alias("last_alert_date"),
    )
    other_issue = struct(
        col("other_model").alias("model"), col("other_defect").alias("defect")
    )
    top_similar = similarities.where(
        col("similarity_rank") <= NUM_SIMILAR_CASES
    ).groupBy(ISSUE_KEY)
    report = (
        issue_summary.join(
            top_similar.agg(
                collect_ordered(other_issue, "similarity_rank").alias("closest")
            ),
            ISSUE_KEY,
            "left",
        )
        .join(compute_press_coverage(articles, models, defects), ISSUE_KEY, "left")
        .withColumn(
            "similar_issues", coalesce(when(col("alerts") > 0, col("closest")), array())
        )
        .withColumn("news_dates", coalesce("news_dates", array()))
        .fillna(0, ["articles"])
    )
    return replace_table(report, Table.at(f"{folder}/issue_report", REPORT_SCHEMA))
