"""Numeric parsing and reproducible rounding. Unparseable text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_substr,
    rint,
    signum,
    translate,
    when,
)

_DECIMAL_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def parse_digits(
    text: Column, data_type: str = "bigint", max_digits: int | None = 18
) -> Column:
    """Parse a number consisting only of the digits 0-9, with no sign, decimal point or whitespace."""
    return regexp_substr(text, lit(rf"^[0-9]{{1,{max_digits or ''}}}\z")).try_cast(
        data_type
    )


def extract_decimal_text(text: Column) -> Column:
    """Return ``text`` trimmed if it is a decimal number with optional sign and exponent, else the empty string.

    A plain cast would also accept ``nan``, ``Infinity``, ``0x1p3`` and ``4d``.
    """
    return regexp_extract(text, _DECIMAL_PATTERN, 1)


def parse_temperature(text: Column) -> Column:
    """Parse integer degrees from a reading such as ``+41°`` or ``−3°`` (with the Unicode minus, U+2212)."""
    normalized = translate(text, "−°+", "-")
    return regexp_extract(normalized, r"(?U)^\s*(-?[0-9]+)\s*\z", 1).try_cast("int")


def to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit.cast("double") - 32) * 5 / 9


def rescale(value: Column, divisor: float, digits: int) -> Column:
    """Divide, then round the way NumPy does: scale up, round half to even, scale down, all in doubles."""
    scale = 10.0**digits
    return rint(value / float(divisor) * scale) / scale


def round_to_tenth(value: Column) -> Column:
    """Round a double to one decimal by its exact binary value, as ``printf`` does: 4.35 gives 4.3, 4.45 gives 4.5.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead. Here ``value * 10`` is computed
    as the sum of two exact products, so its rounding error can be recovered and used to break apparent ties.
    """
    tenths = value * 8 + value * 2
    error = value * 2 - (tenths - value * 8)
    tie_break = when(F.abs(tenths - rint(tenths)) == 0.5, signum(error) / 2).otherwise(
        0.0
    )
    return when(F.abs(value) < 2.0**49, rint(tenths + tie_break) / 10).otherwise(value)
