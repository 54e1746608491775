"""Parse and validate rating lines of the form ``user,item,rating,time``.

The reports and the quarantine share the same validation rules, so every line is either counted or quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split

from gleanery.functions.numbers import extract_decimal_text, is_finite
from gleanery.functions.text import parse_csv_fields, strip_trailing_cr
from gleanery.operators.cleaning import with_columns_no_pushdown, first_failed_check
from gleanery.sources.exports import write_parquet


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Validate movie lines, which are unquoted and must have exactly four fields."""
    return _validate_lines(lines, split("line", ","), size("fields") == 4)


def validate_product_lines(lines: DataFrame) -> DataFrame:
    """Validate product lines, which are quoted CSV with at least four fields. A trailing CR is ignored."""
    return _validate_lines(
        lines, parse_csv_fields(strip_trailing_cr(col("line"))), size("fields") >= 4
    )


def _validate_lines(
    lines: DataFrame, fields: Column, has_valid_field_count: Column
) -> DataFrame:
    """Add ``user``, ``item``, ``rating`` as decimal text, and the rejection ``reason`` (null for valid lines)."""
    parsed = with_columns_no_pushdown(lines, fields=fields).withColumns(
        {"user": get("fields", 0), "item": get("fields", 1)}
    )
    checks = {
        "blank": col("line").rlike(r"(?U)\S"),
        "fields": has_valid_field_count,
        "key": col("item") != "",
        "rating": is_finite(nullif("rating", lit("")).try_cast("double")),
    }
    with_rating = with_columns_no_pushdown(
        parsed, rating=extract_decimal_text(get("fields", 2))
    )
    return with_rating.withColumn("reason", first_failed_check(checks)).drop("fields")


def select_valid_ratings(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where("reason IS NULL").select("user", "item", "rating")


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected lines of the ``movies`` and ``products`` datasets with their reasons, and return them."""
    movies = validate_movie_lines(lines.where("dataset = 'movies'"))
    products = validate_product_lines(lines.where("dataset = 'products'"))
    rejected = (
        movies.union(products)
        .where("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )
    return write_parquet(rejected, path)
