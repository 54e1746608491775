"""Wall-clock dates and times. Everything stays ``timestamp_ntz``, so daylight saving never shifts a value."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    last_day,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    trunc,
    try_to_date,
)

# Labels for the four six-hour periods of a day, starting at midnight.
DAY_PARTS = ("Night", "Morning", "Day", "Evening")

_TIME_FIELD_PATTERN = "yyyy|MM|dd|HH|mm|ss"
_DOTTED_DATE_PATTERN = r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}"
_DATE_WEEKDAY_TIME_PATTERN = (
    rf"(?U)({_DOTTED_DATE_PATTERN})\s*\(\w+\)\s*([0-9]{{2}}:[0-9]{{2}})"
)


def _extract_full_match(text: Column, pattern: str) -> Column:
    return regexp_substr(text, lit(rf"^{pattern}\z"))


def parse_date(text: Column) -> Column:
    """Parse text that exactly matches ``yyyy-MM-dd``. Return null for other formats and invalid dates."""
    return _extract_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def parse_dotted_date(text: Column) -> Column:
    """Parse the first ``yyyy.MM.dd`` date found anywhere in the text."""
    return parse_date(
        replace(regexp_extract(text, _DOTTED_DATE_PATTERN, 0), lit("."), lit("-"))
    )


def parse_long_date(text: Column) -> Column:
    """The date of a text such as ``January 5, 2024``."""
    return try_to_date(
        _extract_full_match(text, "[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}"),
        "MMMM d, yyyy",
    )


def parse_timestamp(text: Column) -> Column:
    """Parse text that exactly matches ``yyyy-MM-dd HH:mm:ss``, where month and day may be unpadded."""
    pattern = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return _extract_full_match(text, pattern).try_cast("timestamp_ntz")


def parse_time_as(text: Column, time_format: str) -> Column:
    """Parse a timestamp that exactly matches a format made of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``.

    All other characters in the format are literals, and missing time-of-day fields default to zero.
    """
    parts = re.split(f"({_TIME_FIELD_PATTERN})", time_format)
    if not {"yyyy", "MM", "dd"} <= set(parts):
        raise ValueError(f"the format {time_format!r} has no whole date")
    pattern = "".join(
        f"(?<{part}>[0-9]{{{len(part)}}})" if i % 2 else re.escape(part)
        for i, part in enumerate(parts)
    )
    replacement = re.sub(
        _TIME_FIELD_PATTERN,
        lambda field: f"${{{field[0]}}}" if field[0] in parts else "00",
        "yyyy-MM-dd HH:mm:ss",
    )
    return parse_timestamp(
        regexp_replace(_extract_full_match(text, pattern), pattern, replacement)
    )


def combine_date_time(date: Column, time_text: Column) -> Column:
    """Combine a date and an ``HH:mm`` string into a timestamp."""
    return parse_timestamp(concat(date.cast("string"), lit(" "), time_text, lit(":00")))


def extract_date_time(text: Column) -> tuple[Column, Column]:
    """Extract the date and time strings of the first ``yyyy.MM.dd (weekday) HH:mm``; both are empty if none matches."""
    return regexp_extract(text, _DATE_WEEKDAY_TIME_PATTERN, 1), regexp_extract(
        text, _DATE_WEEKDAY_TIME_PATTERN, 2
    )


def extract_time_parts(date: Column, timestamp: Column) -> dict[str, Column]:
    """Return the calendar fields that reports group by."""
    return {
        "hour": F.hour(timestamp),
        "month_start": trunc(date, "month"),
        "month_end": last_day(date),
    }


def _seconds_since_year_one(timestamp: Column) -> Column:
    """Return whole seconds since year 1. This epoch keeps values non-negative, so truncation always rounds down."""
    return (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds``. Unlike ``date_trunc``, this involves no time zone conversion."""
    elapsed = _seconds_since_year_one(timestamp)
    floored_interval = expr("INTERVAL 1 SECOND") * (elapsed - elapsed % seconds)
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'") + floored_interval


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the minutes between two timestamps, each truncated to whole seconds first."""
    return (_seconds_since_year_one(end) - _seconds_since_year_one(start)) / 60


def day_part(hour: Column) -> Column:
    """Map an hour (0 to 23) to its label in ``DAY_PARTS``."""
    return get(lit(list(DAY_PARTS)), (hour / 6).cast("int"))
