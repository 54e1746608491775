"""Data profiling for a CSV file of car measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.functions.text import map_codes_to_labels
from gleanery.operators import correlation, profiling
from gleanery.parallel import run_concurrently
from gleanery.scratch import checkpoint, materialize
from gleanery.sources.csv_files import scan_csv, write_csv

# Schema of the CSV file. The first column is unnamed in the header.
FILE_SCHEMA = """car_name string, mpg double, cyl bigint, disp double, hp bigint, drat double, wt double, qsec double,
    vs bigint, am bigint, gear bigint, carb bigint"""
MEASURES = (
    "mpg",
    "cyl",
    "disp",
    "hp",
    "drat",
    "wt",
    "qsec",
    "vs",
    "am",
    "gear",
    "carb",
)

TRANSMISSIONS = ("Auto", "Manual")
STANDARD_GEARS = (3, 4, 5)
SCATTER_CHARTS = (("cyl", "hp"), ("mpg", "hp"))
STRONG_CORRELATION_THRESHOLD = 0.7


def _with_transmission(cars: DataFrame) -> DataFrame:
    automatic, manual = TRANSMISSIONS
    return cars.where("am IS NOT NULL").withColumn(
        "transmission", map_codes_to_labels(col("am"), {0: automatic}, manual)
    )


def build_gear_crosstab(cars: DataFrame) -> DataFrame:
    """Count automatic and manual cars by number of gears."""
    counts = profiling.crosstab(
        _with_transmission(cars), "gear", "transmission", TRANSMISSIONS
    )
    return counts.toDF("gear", "auto_cars", "manual_cars")


def build_gear_grid(cars: DataFrame) -> DataFrame:
    """Count cars and distinct car names for every gear and transmission combination, including empty ones."""
    cells = profiling.count_grid_cells(
        _with_transmission(cars),
        "gear",
        STANDARD_GEARS,
        "transmission",
        TRANSMISSIONS,
        "car_name",
    )
    return cells.toDF("gear", "transmission", "cars", "distinct_names")


def correlations(pair_stats: DataFrame) -> DataFrame:
    """Build the correlation matrix from materialized pairwise statistics, adding second-order correlation ``r_of_r``."""
    matrix = pair_stats.select("col_a", "col_b", "n", "r").coalesce(1)
    second_order = correlation.correlation_matrix(
        correlation.to_correlation_matrix(matrix, MEASURES), MEASURES
    )
    return matrix.join(
        second_order.selectExpr("col_a", "col_b", "r AS r_of_r"), ["col_a", "col_b"]
    )


def profile_report(spark: SparkSession, csv_path: str, report_dir: str) -> DataFrame:
    """Profile a CSV file of cars, write each report table as CSV, and return the summary statistics.

    The tables are ``summary``, ``schema``, ``crosstab``, ``histograms``, ``correlations`` and ``fitted_lines``.
    """
    cars = materialize(scan_csv(spark, csv_path, FILE_SCHEMA))

    def write_report_table(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, f"{report_dir}/{name}")
        return df

    def write_correlation_tables() -> None:
        pair_stats = checkpoint(correlation.compute_pairwise_stats(cars, MEASURES))
        write_report_table("correlations", correlations(pair_stats))
        write_report_table(
            "fitted_lines",
            correlation.select_linear_fits(pair_stats, STRONG_CORRELATION_THRESHOLD),
        )

    summary, *_ = run_concurrently(
        spark,
        lambda: write_report_table(
            "summary", checkpoint(profiling.describe(cars, MEASURES))
        ),
        lambda: write_report_table("schema", profiling.profile_schema(cars)),
        lambda: write_report_table("crosstab", build_gear_crosstab(cars)),
        lambda: write_report_table("histograms", profiling.histograms(cars, MEASURES)),
        write_correlation_tables,
    )
    return summary
