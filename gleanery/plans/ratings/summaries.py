"""Rating summaries per item. All use partial aggregation, so a hot key shuffles only one row per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    lit,
    nullif,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from gleanery.functions.numbers import round_to_tenth
from gleanery.operators.exact import compute_exact_mean
from gleanery.parallel import coalesce_for_sketches
from gleanery.plans.ratings.lines import (
    select_valid_ratings,
    validate_movie_lines,
    validate_product_lines,
)
from gleanery.scratch import checkpoint
from gleanery.sources.text_files import scan_text, write_text

SKETCH_SIZE_LOG2 = 14


def mean_rating(ratings: DataFrame) -> DataFrame:
    """Return each movie's mean rating to one decimal place. The mean is exact, so row order cannot affect rounding."""
    means = compute_exact_mean(ratings, "item", "rating", "mean")
    return means.select(
        col("item").alias("movie_id"), round_to_tenth(col("mean")).alias("mean_rating")
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Return each product's rating count and unrounded mean rating. Also supports streaming DataFrames."""
    by_product = ratings.groupBy(col("item").alias("prod_id"))
    return by_product.agg(
        count("*").alias("ratings"),
        avg(col("rating").cast("double")).alias("mean_rating"),
    )


def estimate_distinct_users(
    ratings: DataFrame, size_log2: int = SKETCH_SIZE_LOG2
) -> DataFrame:
    """Return each product's rating count and approximate distinct user count.

    The theta sketch grows with the number of distinct users and is exact up to ``2 ** size_log2``. Above that, its
    standard error is ``2 ** (-size_log2 / 2)``. Row order and duplicates do not affect the estimate.
    """
    approx_user_count = theta_sketch_estimate(
        theta_sketch_agg(nullif("user", lit("")), size_log2)
    )
    by_product = coalesce_for_sketches(ratings).groupBy(col("item").alias("prod_id"))
    return by_product.agg(
        count("*").alias("ratings"), approx_user_count.alias("reviewers")
    )


def summarize_movie_files(
    spark: SparkSession, ratings_path: str, means_path: str
) -> DataFrame:
    """Read a directory of movie rating files and write each movie's mean rating, sorted by movie id."""
    means = checkpoint(
        mean_rating(
            select_valid_ratings(validate_movie_lines(scan_text(spark, ratings_path)))
        )
    )
    write_text(
        means.withColumn("mean_rating", format_string("%.1f", "mean_rating")),
        means_path,
        order=["movie_id"],
    )
    return means


def summarize_product_files(
    spark: SparkSession, ratings_path: str, summary_path: str
) -> DataFrame:
    """Read a directory of plain or gzipped category files and write each product's count and mean, sorted by id."""
    summary = checkpoint(
        rating_summary(
            select_valid_ratings(validate_product_lines(scan_text(spark, ratings_path)))
        )
    )
    write_text(summary, summary_path, order=["prod_id"])
    return summary
