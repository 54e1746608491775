"""Queries over the ``cars`` table."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators import correlation, profiling
from gleanery.operators.ranking import head_tail
from gleanery.parallel import spread
from gleanery.plans.cars import profile
from gleanery.plans.cars.profile import MEASURES, STRONG_CORRELATION_THRESHOLD
from gleanery.scratch import checkpoint, new_scratch_path
from gleanery.sources.csv_files import write_csv
from gleanery.sources.landing import read_table

PAIRWISE_BYTES_PER_TASK = 64 << 10


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars").drop("row_no")


def _compute_car_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.compute_pairwise_stats(
        spread(_read_cars(spark, data_dir), PAIRWISE_BYTES_PER_TASK), MEASURES
    )


def car_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cars to CSV, profile the export, write all report tables, and return the summary statistics."""
    out_dir = out_dir or new_scratch_path(spark, "cars")
    cars = spread(_read_cars(spark, data_dir), PAIRWISE_BYTES_PER_TASK)
    write_csv(cars.withColumnRenamed("car_name", ""), f"{out_dir}/cars")
    return profile.profile_report(spark, f"{out_dir}/cars", f"{out_dir}/report")


def car_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and each column's data type and non-null count."""
    return profiling.profile_schema(_read_cars(spark, data_dir))


def car_head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last records in source order."""
    return head_tail(read_table(spark, data_dir, "cars"), "row_no", rows)


def car_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return profiling.count_distinct_values(_read_cars(spark, data_dir))


def car_gear_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count automatic and manual cars by number of gears."""
    return profile.build_gear_crosstab(_read_cars(spark, data_dir))


def car_gear_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars and distinct car names for every gear and transmission combination, including empty ones."""
    return profile.build_gear_grid(_read_cars(spark, data_dir))


def car_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each measure."""
    return profiling.histograms(_read_cars(spark, data_dir), MEASURES, bins)


def car_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars at each point of the cylinders vs. horsepower and mileage vs. horsepower scatter plots."""
    return profiling.count_scatter_points(
        _read_cars(spark, data_dir), profile.SCATTER_CHARTS, "cars"
    )


def car_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the measures, and the correlations between that matrix's columns."""
    return profile.correlations(checkpoint(_compute_car_pair_stats(spark, data_dir)))


def car_strong_pairs(
    spark: SparkSession, data_dir: str, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return each strongly correlated pair of measures once."""
    return correlation.filter_strong_pairs(
        _compute_car_pair_stats(spark, data_dir), threshold
    )


def car_linear_fits(
    spark: SparkSession, data_dir: str, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return the least-squares regression lines for the strongly correlated pairs, in both directions."""
    return correlation.select_linear_fits(
        _compute_car_pair_stats(spark, data_dir), threshold
    )
