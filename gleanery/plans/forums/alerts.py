"""Spike detection for issues that suddenly draw much more attention than their baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    least,
    lit,
    log1p,
    regexp_count,
    sha2,
    struct,
    to_json,
    try_divide,
    when,
)

from gleanery.operators.timeseries import fill_date_gaps
from gleanery.plans.forums.issues import ISSUE_KEY
from gleanery.plans.forums.posts import POST_DEDUP_KEY
from gleanery.sources.catalog import Table, replace_table

BASELINE_DAYS = 14
MIN_BASELINE_ATTENTION = 2.0
ALERT_THRESHOLD = 3.0
ALERT_SCHEMA = "model string, defect string, post_date date, posts bigint, comments bigint, score double"


def compute_daily_attention(mentions: DataFrame) -> DataFrame:
    """Aggregate ``find_issue_mentions`` into gap-filled daily ``posts``, ``comments`` and ``attention`` per issue.

    Each post contributes ``1 + ln(1 + comments)`` attention, so discussion counts but a single long thread cannot
    dominate. Posts collected more than once are deduplicated, keeping the highest comment count.
    """
    separator = when(col("forum") == "forum_c", r" \| ").otherwise("\n")
    comment_count = when(
        col("comments") != "", regexp_count("comments", separator) + 1
    ).otherwise(0)
    post_hash = sha2(to_json(struct(*POST_DEDUP_KEY)), 256)
    daily_attention = (
        mentions.where("post_date IS NOT NULL")
        .groupBy(*ISSUE_KEY, "post_date", post_hash)
        .agg(F.max(comment_count).alias("replies"))
        .groupBy(*ISSUE_KEY, "post_date")
        .agg(
            count("*").alias("posts"),
            F.sum("replies").alias("comments"),
            F.sum(log1p("replies") + 1).alias("attention"),
        )
    )
    return fill_date_gaps(
        daily_attention, "post_date", ["posts", "comments", "attention"], by=ISSUE_KEY
    )


def score_attention(
    daily_attention: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Score each day from :func:`compute_daily_attention` against a rolling baseline and flag the start of a spike.

    ``baseline`` is the mean attention over the preceding ``baseline_days``, or since monitoring began if that is
    shorter. ``score`` is the attention divided by the baseline, with about one post's attention added to the
    denominator so that the first post after a quiet period does not score as a spike. ``is_alert`` marks a score that
    reaches the threshold from below. Data from later days never changes a score.
    """
    issue_window = Window.partitionBy(ISSUE_KEY).orderBy("post_date")
    elapsed_days = datediff("post_date", F.min("post_date").over(Window.partitionBy()))
    trailing_sum = coalesce(
        F.sum("attention").over(issue_window.rowsBetween(-baseline_days, -1)), lit(0.0)
    )
    baseline = coalesce(
        try_divide(trailing_sum, least(elapsed_days, lit(baseline_days))), "attention"
    )
    meets_threshold = col("score") >= threshold
    return (
        daily_attention.withColumn("baseline", baseline)
        .withColumn(
            "score", col("attention") / (col("baseline") + MIN_BASELINE_ATTENTION)
        )
        .withColumn(
            "is_alert",
            meets_threshold & ~lag(meets_threshold, 1, False).over(issue_window),
        )
    )


def write_alerts(scores: DataFrame, location: str) -> DataFrame:
    """Write the days flagged as alerts. The table is overwritten because late-arriving posts can shift an alert."""
    return replace_table(scores.where("is_alert"), Table.at(location, ALERT_SCHEMA))
