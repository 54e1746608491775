import math
from datetime import datetime, timedelta

import pytest

from gleanery.plans.taxi import queries
from gleanery.plans.taxi.trips import merge_months
from tests.support import assert_query_matches_sql, assert_rows_equal, read_output_lines


def make_trip(pickup, minutes=10, **overrides):
    start = datetime.fromisoformat(pickup)
    codes = dict.fromkeys(
        ["vendorid", "passenger_count", "pulocationid", "dolocationid", "payment_type"],
        1,
    )
    amounts = dict.fromkeys(
        [
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "congestion_surcharge",
            "total_amount",
        ],
        2.0,
    )
    times = {
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
    }
    return (
        {"file_month": "2024-01", "store_and_fwd_flag": "N"}
        | codes
        | amounts
        | times
        | overrides
    )


TRIPS = [
    make_trip("2024-01-05 18:00"),
    make_trip("2024-01-05 18:00"),
    make_trip("2024-01-05 05:59:59.9", 20, trip_distance=4.0),
    make_trip(
        "2009-01-01 05:00",
        40,
        trip_distance=8.0,
        fare_amount=-1.0,
        file_month="2023-12",
    ),
    make_trip("2024-01-05 07:00", store_and_fwd_flag=None, trip_distance=0.0),
    make_trip("2024-01-05 07:00", trip_distance=math.nan),
    make_trip("2024-01-05 07:00", tip_amount=math.nan, file_month="2023-11"),
    make_trip("2024-01-05 07:00", -1, trip_distance=-1.0),
    make_trip("2024-01-05 07:00", 0),
]


@pytest.fixture(scope="module")
def tables(land):
    return land(taxi_trips=TRIPS)


def test_peak_hour_tie_resolves_to_earliest_hour(spark, tables, tmp_path):
    report = queries.taxi_hourly_report(spark, tables, str(tmp_path))
    assert_rows_equal(report, [(5, 2, True, 20.0, 4.0), (18, 2, False, 20.0, 4.0)])
    assert read_output_lines(tmp_path / "hourly_trips") == [
        "hour,trip_count",
        "5,2",
        "18,2",
    ]


def test_writes_rejected_trips_with_first_rejection_reason(spark, tables, tmp_path):
    queries.taxi_cleaning_audit(spark, tables, str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected_trips"))
    assert_rows_equal(
        rejected.groupBy("reason").count(),
        [("missing", 3), ("distance", 1), ("time", 1)],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.taxi_cleaning_audit,
        queries.taxi_day_part_totals,
        queries.taxi_month_range_clean,
        queries.taxi_zone_peak_hours,
    ],
)
def test_query_matches_sql_on_edge_case_trips(spark, tables, query):
    assert_query_matches_sql(spark, query, tables)


def test_writes_partitions_only_for_months_in_range(spark, tables, tmp_path):
    queries.taxi_month_range_clean(
        spark, tables, str(tmp_path), start="2024-01", end="2024-01"
    )
    (partition_dir,) = (tmp_path / "monthly_files").glob("file_month=*")
    assert (
        partition_dir.name == "file_month=2024-01"
        and len(spark.read.parquet(str(partition_dir)).columns) == 3
    )


def test_merge_months_requires_explicit_column_names_for_other_schemas(spark, tmp_path):
    columns = ("pickup_datetime", "trip_miles", "base_passenger_fare")
    pickup_time = datetime(2024, 1, 5)
    schema = "{} timestamp_ntz, {} float, {} int".format(*columns)
    spark.createDataFrame(
        [(pickup_time, 1.5, 9), (pickup_time, 0.0, 9)], schema
    ).write.parquet(str(tmp_path / "for_hire_2024-01"))
    source_args = spark, str(tmp_path), "2024-01", "2024-01", "for_hire_{month}"
    assert_rows_equal(
        merge_months(*source_args, *columns), [("2024-01", pickup_time, 1.5, 9.0)]
    )
    with pytest.raises(ValueError, match="no column fare_amount"):
        merge_months(*source_args)
