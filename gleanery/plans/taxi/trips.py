"""Reports on raw taxi trips. Each report scans the trips once and aggregates before its first shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hour,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    to_date,
)

from gleanery.functions.times import DAY_PARTS, day_part, duration_minutes
from gleanery.operators.cleaning import (
    first_failed_check,
    is_complete,
    filter_positive,
    quote_identifier,
)
from gleanery.operators.profiling import QUARTILES, crosstab
from gleanery.operators.ranking import argmax
from gleanery.parallel import coalesce_for_sketches
from gleanery.scratch import checkpoint
from gleanery.sources.catalog import reconcile_counts
from gleanery.sources.exports import write_parquet
from gleanery.sources.parquet_files import scan_month_range

PICKUP_COL = "tpep_pickup_datetime"
DROPOFF_COL = "tpep_dropoff_datetime"
DAY_PART_TRIP_COLS = [f"{part.lower()}_trips" for part in DAY_PARTS]

QUARTILE_ACCURACY = 10_000


def _build_validation_rules(trips: DataFrame) -> dict[str, Column]:
    return {
        "missing": is_complete(trips),
        "distance": col("trip_distance") > 0,
        "time": col(DROPOFF_COL) > col(PICKUP_COL),
    }


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with no missing values, a positive distance and a drop-off after pickup, and add ``minutes``."""
    valid_trips = trips.where(reduce(and_, _build_validation_rules(trips).values()))
    return valid_trips.withColumn(
        "minutes", duration_minutes(col(PICKUP_COL), col(DROPOFF_COL))
    )


def aggregate_trips_by_hour(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count valid trips and sum their minutes and miles, grouped by ``group_cols`` and pickup hour."""
    grouped = filter_valid_trips(trips).groupBy(
        *group_cols, hour(PICKUP_COL).alias("pickup_hour")
    )
    return grouped.agg(
        count("*").alias("trip_count"),
        F.sum("minutes").alias("minutes"),
        F.sum("trip_distance").alias("miles"),
    )


def build_hourly_report(trips: DataFrame) -> DataFrame:
    """Return valid trip counts per hour of day, with a peak-hour flag and the overall mean duration and distance."""
    all_hours_window = Window.partitionBy()
    total_trips = F.sum("trip_count").over(all_hours_window)
    return aggregate_trips_by_hour(trips).select(
        "pickup_hour",
        "trip_count",
        (
            col("pickup_hour")
            == argmax("pickup_hour", "trip_count").over(all_hours_window)
        ).alias("is_peak"),
        (F.sum("minutes").over(all_hours_window) / total_trips).alias(
            "overall_minutes"
        ),
        (F.sum("miles").over(all_hours_window) / total_trips).alias("overall_miles"),
    )


def find_zone_peak_hours(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's peak hour and the mean duration and distance of its valid trips."""
    total_trips = F.sum("trip_count")
    by_zone = aggregate_trips_by_hour(trips, "pulocationid").groupBy("pulocationid")
    return by_zone.agg(
        total_trips.alias("trip_count"),
        argmax("pickup_hour", "trip_count").alias("peak_hour"),
        F.max("trip_count").alias("peak_trips"),
        (F.sum("minutes") / total_trips).alias("mean_minutes"),
        (F.sum("miles") / total_trips).alias("mean_miles"),
    )


def count_trips_by_day_part(trips: DataFrame) -> DataFrame:
    """Count valid trips per pickup date, pivoted to one column per day part."""
    labeled_trips = filter_valid_trips(trips).select(
        to_date(PICKUP_COL).alias("trip_date"), day_part(hour(PICKUP_COL)).alias("part")
    )
    return crosstab(labeled_trips, "trip_date", "part", DAY_PARTS).toDF(
        "trip_date", *DAY_PART_TRIP_COLS
    )


def compute_monthly_quartiles(
    trips: DataFrame, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of distance, fare and duration per monthly file.

    The rank error of each quartile is at most ``n / accuracy``.
    """
    measures = {"miles": "trip_distance", "fare": "fare_amount", "minutes": "minutes"}

    def summarize(name: str, column: str) -> Column:
        approx_quartiles = percentile_approx(column, list(QUARTILES.values()), accuracy)
        return struct(
            lit(name).alias("measure"),
            count("*").alias("n"),
            F.min(column).alias("minimum"),
            *(
                approx_quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(column).alias("maximum"),
        )

    summaries = array(
        *(summarize(name, column) for name, column in measures.items())
    ).alias("summaries")
    monthly_stats = (
        coalesce_for_sketches(filter_valid_trips(trips))
        .groupBy("file_month")
        .agg(summaries)
    )
    return monthly_stats.select("file_month", inline("summaries"))


def audit_trip_validation(trips: DataFrame, rejected_path: str) -> DataFrame:
    """Write rejected trips with their reason, and return the count and share of each outcome per monthly file.

    Valid trips are counted by an observation during the write, so the full set of columns is scanned only once.
    The job fails unless the valid count plus the rejected rows on disk equals the input count.
    """
    validated = trips.withColumn(
        "reason", first_failed_check(_build_validation_rules(trips))
    )
    observation = Observation()
    rejected_trips = validated.observe(
        observation, count_if(isnull("reason")).alias("clean")
    ).where("reason IS NOT NULL")
    written_rejects = write_parquet(rejected_trips, rejected_path)

    # Count every input trip as 'clean', then offset each rejected trip with -1 for 'clean' and +1 for its reason.
    baseline_counts = trips.selectExpr("file_month", "'clean' AS outcome", "1 AS trips")
    adjustments = written_rejects.selectExpr(
        "file_month", "stack(2, 'clean', -1, reason, 1)"
    )
    audit = checkpoint(
        baseline_counts.union(adjustments)
        .groupBy("file_month", "outcome")
        .agg(F.sum("trips").alias("trips"))
        .where("trips <> 0")
        .withColumn(
            "share",
            col("trips") / F.sum("trips").over(Window.partitionBy("file_month")),
        )
    )
    total_count, rejected_count = audit.selectExpr(
        "sum(trips)", "sum(trips) FILTER (WHERE outcome <> 'clean')"
    ).first()
    reconcile_counts(total_count or 0, observation.get["clean"] + (rejected_count or 0))
    return audit


def merge_months(
    spark: SparkSession,
    folder: str,
    start: str,
    end: str,
    pattern: str = "trips_{month}.parquet",
    pickup: str = PICKUP_COL,
    miles: str = "trip_distance",
    fare: str = "fare_amount",
) -> DataFrame:
    """Read monthly files from ``start`` to ``end``, keeping trips with a pickup time and positive miles and fare.

    ``pickup``, ``miles`` and ``fare`` are the source column names. For example, for-hire vehicle files use
    ``pickup_datetime``, ``trip_miles`` and ``base_passenger_fare``.
    """
    schema = f"{quote_identifier(pickup)} timestamp_ntz, {quote_identifier(miles)} double, {quote_identifier(fare)} double"
    raw_trips = scan_month_range(spark, folder, pattern, start, end, schema)
    trips = raw_trips.toDF("pickup_datetime", "trip_miles", "fare", "file_month")
    valid_trips = filter_positive(trips, ["pickup_datetime"], ["trip_miles", "fare"])
    return valid_trips.select("file_month", "pickup_datetime", "trip_miles", "fare")
