"""Row-level validation and filtering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, struct, when

from gleanery.functions.numbers import parse_digits
from gleanery.functions.text import contains_any_keyword


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true for rows with no null or NaN in ``columns`` (all columns by default)."""
    dtypes = dict(df.dtypes)
    names = list(columns or dtypes)
    conditions = [f"{quote_identifier(name)} IS NOT NULL" for name in names]
    conditions += [
        f"NOT isnan({quote_identifier(name)})"
        for name in names
        if dtypes[name] in ("double", "float")
    ]
    return expr(" AND ".join(conditions))


def filter_positive(
    df: DataFrame, required_columns: Sequence[str], positive_columns: Sequence[str]
) -> DataFrame:
    """Keep rows with all ``required_columns`` present and all ``positive_columns`` above 0. NaN counts as missing."""
    valid_df = df.where(is_complete(df, [*required_columns, *positive_columns]))
    for name in positive_columns:
        valid_df = valid_df.where(col(name) > 0)
    return valid_df


def filter_numeric(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` contains only digits, and cast it to double."""
    number = parse_digits(col(column), "double", max_digits=None)
    return df.withColumn(column, number).where(col(column).isNotNull())


def keyword_search(
    df: DataFrame, columns: Sequence[str], keywords: Sequence[str]
) -> DataFrame:
    """Keep rows where any of the columns contains any keyword. Matching is case-insensitive for ASCII letters only."""
    return df.where(contains_any_keyword(columns, keywords))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check a row fails, or null if all pass. A null result counts as a failure."""
    return coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in checks.items())
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from recomputing them.

    After a plain ``withColumn``, Spark pushes a filter down by inlining the expression into each of its conditions.
    Filters on a generator's output cannot be pushed below it, so a single-row generator ensures a single evaluation.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
