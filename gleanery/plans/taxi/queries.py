"""Queries over ``taxi_trips``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.plans.taxi import trips
from gleanery.scratch import checkpoint, new_scratch_path
from gleanery.sources.csv_files import write_csv
from gleanery.sources.landing import read_table, get_table_path
from gleanery.sources.parquet_files import list_months
from gleanery.sources.storage import exists


def taxi_hourly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return valid trip counts by hour of day, with the peak hour and the overall mean duration and distance.

    The hourly counts are also written as CSV, sorted by hour.
    """
    out_dir = out_dir or new_scratch_path(spark, "taxi")
    report = checkpoint(
        trips.build_hourly_report(
            spark.read.parquet(get_table_path(data_dir, "taxi_trips"))
        )
    )
    hourly_counts = report.selectExpr("pickup_hour AS hour", "trip_count").coalesce(1)
    write_csv(hourly_counts.orderBy("hour"), f"{out_dir}/hourly_trips")
    return report


def taxi_month_range_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = "2023-12",
    end: str = "2024-02",
) -> DataFrame:
    """Return the valid trips in a range of monthly files. The month comes from the file, not the pickup date."""
    monthly_dir = f"{out_dir or new_scratch_path(spark, 'taxi')}/monthly_files"
    months = list_months(start, end)
    required_cols = ("file_month", trips.PICKUP_COL, "trip_distance", "fare_amount")
    raw_trips = (
        read_table(spark, data_dir, "taxi_trips")
        .where(col("file_month").isin(months))
        .select(*required_cols)
    )
    raw_trips.write.partitionBy("file_month").parquet(monthly_dir, mode="overwrite")
    for month in months:
        if not exists(spark, f"{monthly_dir}/file_month={month}"):
            raw_trips.drop("file_month").where("false").write.parquet(
                f"{monthly_dir}/file_month={month}"
            )
    return trips.merge_months(
        spark, monthly_dir, start, end, pattern="file_month={month}"
    )


def taxi_cleaning_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each monthly file's valid trips and its rejected trips by reason, and write out the rejected trips."""
    out_dir = out_dir or new_scratch_path(spark, "taxi")
    return trips.audit_trip_validation(
        read_table(spark, data_dir, "taxi_trips"), f"{out_dir}/rejected_trips"
    )


def taxi_day_part_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips by date and day part: night, morning, daytime and evening."""
    return trips.count_trips_by_day_part(read_table(spark, data_dir, "taxi_trips"))


def taxi_zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's peak hour and mean trip metrics."""
    return trips.find_zone_peak_hours(read_table(spark, data_dir, "taxi_trips"))


def taxi_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of distance, fare and duration for each monthly file."""
    return trips.compute_monthly_quartiles(read_table(spark, data_dir, "taxi_trips"))
