"""Means of decimal numbers that are exact at any magnitude and therefore independent of row order."""

import decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    sequence,
    split_part,
    struct,
    substring,
    translate,
    when,
)

_DIGITS_PER_TERM = 18
_LARGEST_EXPONENT = 10**15
# Exceeds the digits needed to represent any double, or the midpoint between two doubles, exactly.
_PRECISION = 1600


def compute_exact_mean(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact mean of ``value_col`` per ``key``, rounded to the nearest double.

    ``value_col`` holds numeric strings such as ``-4.5e3``. Each distinct string is split into terms of up to 18 digits
    times a power of ten, and Spark sums the terms for each power as integers. Only these few partial sums per key are
    combined in Python.
    """
    text = lower(value_col)
    mantissa, raw_exponent = (split_part(text, lit("e"), lit(part)) for part in (1, 2))
    limit = lit(_LARGEST_EXPONENT)
    exponent = greatest(
        least(coalesce(raw_exponent.try_cast("double"), lit(0)), limit), -limit
    ).cast("bigint")
    scale = F.length(split_part(mantissa, lit("."), lit(2)))
    value_counts = df.groupBy(key, value_col).agg(count("*").alias("_rows"))
    value_counts = value_counts.select(
        key,
        "_rows",
        translate(mantissa, "+-.", "").alias("_digits"),
        when(text.startswith("-"), -1).otherwise(1).alias("_sign"),
        (exponent - scale).alias("_exponent"),
    )
    start = col("_start")
    length = F.length("_digits")
    digits = substring("_digits", start + 1, _DIGITS_PER_TERM)
    terms = value_counts.withColumn(
        "_start", explode(sequence(lit(0), length - 1, lit(_DIGITS_PER_TERM)))
    )
    partial_sums = terms.groupBy(
        key, (col("_exponent") + length - start - F.length(digits)).alias("power")
    ).agg(
        F.sum(digits.cast("decimal(18, 0)") * (col("_rows") * col("_sign"))).alias(
            "amount"
        ),
        F.sum(when(start == 0, col("_rows")).otherwise(0)).alias("rows"),
    )
    mean_udf = arrow_udf(_compute_group_means, "double")
    return partial_sums.groupBy(key).agg(
        mean_udf(collect_list(struct("power", "amount", "rows"))).alias(output_col)
    )


def _compute_group_means(groups: pa.Array) -> pa.Array:
    # ROUND_05UP records in the last digit that digits were dropped, so the final rounding to a double stays correct.
    context = decimal.Context(
        _PRECISION, decimal.ROUND_05UP, decimal.MIN_EMIN, decimal.MAX_EMAX
    )

    def compute_mean(partial_sums: list[dict]) -> float:
        total = decimal.Decimal(0)
        for term in sorted(partial_sums, key=lambda term: -term["power"]):
            total = context.add(total, context.scaleb(term["amount"], term["power"]))
        return float(context.divide(total, sum(term["rows"] for term in partial_sums)))

    return pa.array(map(compute_mean, groups.to_pylist()), pa.float64())
