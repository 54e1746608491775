"""Queries over the rating files in ``file_lines``."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.parallel import spread
from gleanery.plans.ratings.lines import (
    select_valid_ratings,
    validate_product_lines,
    quarantine,
)
from gleanery.plans.ratings.summaries import (
    estimate_distinct_users,
    summarize_movie_files,
    summarize_product_files,
)
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import read_lines
from gleanery.sources.text_files import write_text


def movie_mean_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each movie's mean rating to one decimal place from raw files and write a sorted result file."""
    out_dir = out_dir or new_scratch_path(spark, "movies")
    write_text(
        read_lines(spark, data_dir, "movies").select("line"), f"{out_dir}/ratings"
    )
    return summarize_movie_files(spark, f"{out_dir}/ratings", f"{out_dir}/mean_ratings")


def product_rating_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each product's rating count and mean rating from gzipped files and write a sorted result file."""
    out_dir = out_dir or new_scratch_path(spark, "products")
    write_text(
        spread(read_lines(spark, data_dir, "products").select("line")),
        f"{out_dir}/ratings",
        compression="gzip",
    )
    return summarize_product_files(
        spark, f"{out_dir}/ratings", f"{out_dir}/rating_summary"
    )


def product_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each product."""
    return estimate_distinct_users(
        select_valid_ratings(
            validate_product_lines(
                spread(read_lines(spark, data_dir, "products").select("line"))
            )
        )
    )


def rating_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the rejected rating lines with their reasons, and write them to a quarantine directory."""
    out_dir = out_dir or new_scratch_path(spark, "ratings")
    return quarantine(
        read_lines(spark, data_dir, "movies", "products"), f"{out_dir}/quarantine"
    )
