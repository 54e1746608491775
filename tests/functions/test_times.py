from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from gleanery.functions import times
from tests.support import evaluate_expression


@pytest.fixture(autouse=True)
def zone_with_daylight_saving(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})


def assert_cases(spark, cases, column_fn):
    assert evaluate_expression(
        spark, "text string", cases, column_fn(col("text"))
    ) == list(cases.values())


def test_parse_dotted_date_uses_first_match_even_if_invalid(spark):
    invalid_cases = dict.fromkeys(
        ["2023.02.29 2024.01.01", "24.01.05", "2024.1.5", "0000.01.01", "", None]
    )
    assert_cases(
        spark,
        {"on 2024.02.29 (목)": date(2024, 2, 29), **invalid_cases},
        times.parse_dotted_date,
    )


def test_parse_timestamp_requires_complete_valid_timestamp(spark):
    invalid_inputs = [
        "2024-01-05",
        "2024-01-05 24:00:00",
        "2024-01-05 1:02:03",
        " 2024-01-05 01:02:03",
        "2024-01-05 01:02:60",
    ]
    valid_cases = {
        "2024-1-5 01:02:03": datetime(2024, 1, 5, 1, 2, 3),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_cases(
        spark, valid_cases | dict.fromkeys(invalid_inputs), times.parse_timestamp
    )


def test_parse_long_date(spark):
    invalid_cases = dict.fromkeys(
        ["February 30, 2024", "Jan 5, 2024", "January 5 2024", "N/A", ""]
    )
    assert_cases(
        spark,
        {
            "January 5, 2024": date(2024, 1, 5),
            "May 05, 1500": date(1500, 5, 5),
            **invalid_cases,
        },
        times.parse_long_date,
    )


def test_combine_date_time(spark):
    cases = {
        "02:30": datetime(2024, 3, 10, 2, 30),
        "25:61": None,
        "2:30": None,
        "02:30:00": None,
        None: None,
    }
    assert_cases(
        spark, cases, lambda text: times.combine_date_time(lit(date(2024, 3, 10)), text)
    )


def test_extract_date_time_requires_korean_weekday(spark):
    cases = {
        "조회9|2024.07.29\xa0(월)13:05": ["2024.07.29", "13:05"],
        "2024.07.29 13:05": ["", ""],
    }
    assert_cases(spark, cases, lambda text: array(*times.extract_date_time(text)))


def test_wall_clock_arithmetic_ignores_session_time_zone(spark):
    duration_cases = {
        ("2024-03-10 01:59:59.9", "2024-03-10 03:00:29.1"): 60.5,
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00"): 120.0,
        ("1969-12-31 23:59:59.9", "1970-01-01 00:00:02.1"): 0.05,
    }
    start, end = (col(name).cast("timestamp_ntz") for name in "ab")
    assert evaluate_expression(
        spark, "a string, b string", duration_cases, times.duration_minutes(start, end)
    ) == list(duration_cases.values())
    floor_cases = {
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2),
        "1969-12-31 23:59:59.9": datetime(1969, 12, 31, 23),
    }
    assert_cases(
        spark,
        floor_cases,
        lambda text: times.floor_time(text.cast("timestamp_ntz"), 3600),
    )


def test_day_part_changes_every_six_hours(spark):
    day_parts = evaluate_expression(
        spark, "hour int", [0, 5, 6, 11, 12, 17, 18, 23], times.day_part(col("hour"))
    )
    assert day_parts == [
        "Night",
        "Night",
        "Morning",
        "Morning",
        "Day",
        "Day",
        "Evening",
        "Evening",
    ]


def test_parse_time_with_custom_format(spark):
    texts = [
        "05.01.2024 (07h08)",
        "30.02.2024 (07h08)",
        "5.1.2024 (07h08)",
        "05x01x2024 (07h08)",
        "05.01.2024",
        None,
    ]
    actual = evaluate_expression(
        spark,
        "text string",
        texts,
        times.parse_time_as(col("text"), "dd.MM.yyyy (HHhmm)"),
    )
    assert actual == [datetime(2024, 1, 5, 7, 8), *[None] * 5]
    with pytest.raises(ValueError):
        times.parse_time_as(col("text"), "HH:mm")
