"""Issue mention tracking, where an issue is a pair of a monitored car model and a monitored defect.

The watchlists fix the number of issues, so data after the first aggregation is bounded by issues times days.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from gleanery.functions.arrays import collect_ordered
from gleanery.functions.text import contains_any_keyword
from gleanery.operators.timeseries import (
    add_cumulative_counts,
    count_by_day,
    fill_date_gaps,
    dtw_distance,
)
from gleanery.plans.forums.posts import SEARCH_COLUMNS, with_post_date
from gleanery.scratch import materialize

# Watchlists of car models and defects (leak, noise, flat battery and vibration).
MODELS = ("아이오닉", "가람EV", "누벨GT")
DEFECTS = ("누수", "소음", "방전", "진동")

ISSUE_KEY = ["model", "defect"]


def _explode_distinct(values: Sequence[Column]) -> Column:
    return explode(array_distinct(array(*values).cast("array<string>")))


def explode_issues(
    df: DataFrame, models: Sequence[str], defects: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per issue whose model and defect each appear in its ``title`` or ``body``."""
    for column, keywords in (("model", models), ("defect", defects)):
        matches = [
            when(contains_any_keyword(SEARCH_COLUMNS, [keyword]), keyword)
            for keyword in keywords
        ]
        df = df.withColumn(column, _explode_distinct(matches)).where(
            col(column).isNotNull()
        )
    return df


def reduce_to_keywords(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Reduce ``title`` and ``body`` to the ``keywords`` they contain, preserving search results for those keywords."""
    # Use a separator that appears in no keyword, so that a match cannot span two adjacent keywords.
    separator = next(
        char for char in map(chr, count()) if char not in "".join(keywords)
    )

    def concat_matches(column: str) -> Column:
        matches = [
            when(contains_any_keyword([column], [keyword]), keyword)
            for keyword in keywords
        ]
        return when(isnotnull(column), concat_ws(separator, *matches))

    return df.withColumns({column: concat_matches(column) for column in SEARCH_COLUMNS})


def find_issue_mentions(
    posts: DataFrame, models: Sequence[str], defects: Sequence[str]
) -> DataFrame:
    """Return one row per post and mentioned issue, with ``post_date`` added."""
    return with_post_date(explode_issues(posts, models, defects))


def count_daily_mentions(
    posts: DataFrame, models: Sequence[str] = MODELS, defects: Sequence[str] = DEFECTS
) -> DataFrame:
    """Return each issue's daily and cumulative post counts for every day from its first mention to its last."""
    daily_counts = count_by_day(
        find_issue_mentions(posts, models, defects), "post_date", "posts", by=ISSUE_KEY
    )
    filled_counts = fill_date_gaps(daily_counts, "post_date", ["posts"], by=ISSUE_KEY)
    return add_cumulative_counts(
        filled_counts, "post_date", "posts", "cumulative_posts", by=ISSUE_KEY
    )


def similar_issues(
    posts: DataFrame, models: Sequence[str] = MODELS, defects: Sequence[str] = DEFECTS
) -> DataFrame:
    """For each issue, rank the others by the DTW distance between their curves, ignoring scale and speed.

    A curve is an issue's daily post count normalized by its peak. Pairs are generated from the watchlists, so their
    number does not grow with the number of posts, and each pair is compared only once.
    """
    curves = materialize(
        count_daily_mentions(posts, models, defects)
        .groupBy(struct(ISSUE_KEY).alias("issue"))
        .agg(
            collect_ordered("posts", "post_date").alias("posts"),
            F.max("posts").alias("busiest"),
        )
        .selectExpr("issue", "transform(posts, day -> day / busiest) AS curve")
    )
    distances = (
        curves.withColumn("model", _explode_distinct([lit(model) for model in models]))
        .withColumn("defect", _explode_distinct([lit(defect) for defect in defects]))
        .withColumn("other", struct(ISSUE_KEY))
        .where("issue < other")
        .join(curves.toDF("other", "other_curve"), "other")
        .select(
            "issue", "other", dtw_distance("curve", "other_curve").alias("distance")
        )
    )
    symmetric_distances = distances.selectExpr(
        "distance", "stack(2, issue, other, other, issue) AS (issue, other)"
    )
    rank_window = Window.partitionBy("issue").orderBy(F.round("distance", 9), "other")
    return symmetric_distances.withColumn(
        "similarity_rank", row_number().over(rank_window)
    ).selectExpr(
        "issue.*",
        "other.model AS other_model",
        "other.defect AS other_defect",
        "distance",
        "similarity_rank",
    )
