"""Column profiling and summary statistics. For measures, null, NaN and infinite values all count as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gleanery.functions.numbers import is_finite
from gleanery.operators.cleaning import is_complete, quote_identifier
from gleanery.operators.ranking import add_running_total
from gleanery.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and non-missing count, plus the table's row and column counts."""
    column_names, data_types = map(list, zip(*df.dtypes))
    non_missing_counts = array(
        *(count_if(is_complete(df, [name])) for name in column_names)
    )
    totals_df = df.agg(
        non_missing_counts.alias("filled"), count("*").alias("row_count")
    )
    return totals_df.select(
        posexplode("filled").alias("index", "filled"), "row_count"
    ).select(
        get(lit(column_names), "index").alias("column_name"),
        (col("index") + 1).alias("column_pos"),
        get(lit(data_types), "index").alias("data_type"),
        "filled",
        "row_count",
        lit(len(column_names)).alias("column_count"),
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, excluding null and NaN."""
    counts = [
        count_distinct(when(is_complete(df, [name]), df[quote_identifier(name)])).alias(
            name
        )
        for name in df.columns
    ]
    return df.agg(*counts).unpivot([], None, "column_name", "distinct_values")


def count_by_group(
    df: DataFrame, keys: Sequence[str], output_column: str = "n"
) -> DataFrame:
    """Count the rows for each observed combination of keys. Rows with a missing key are excluded."""
    return (
        df.where(is_complete(df, keys))
        .groupBy(*keys)
        .agg(count("*").alias(output_column))
    )


def crosstab(
    df: DataFrame,
    row_key: str,
    column_key: str,
    column_values: Sequence,
    mean_of: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``row_key`` value and one column per listed ``column_key`` value, with 0 in empty cells.

    Each cell holds a row count, or the mean of the ``mean_of`` column if given.
    """

    def aggregate_cell(value: object) -> Column:
        in_cell = col(column_key) == value
        aggregate = avg(when(in_cell, col(mean_of))) if mean_of else count_if(in_cell)
        return coalesce(aggregate, lit(0)).alias(str(value))

    return (
        df.where(is_complete(df, [row_key, column_key]))
        .groupBy(row_key)
        .agg(*map(aggregate_cell, column_values))
    )


def count_scatter_points(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], output_column: str = "n"
) -> DataFrame:
    """Return the distinct scatter plot points for each column pair, with the row count at each point."""
    point_structs = [
        struct(
            lit(x).alias("x_col"),
            lit(y).alias("y_col"),
            col(quote_identifier(x)).cast("double").alias("x"),
            col(quote_identifier(y)).cast("double").alias("y"),
        )
        for x, y in column_pairs
    ]
    points_df = df.select(inline(array(*point_structs))).where(
        is_finite(col("x")) & is_finite(col("y"))
    )
    return count_by_group(points_df, points_df.columns, output_column)


def count_grid_cells(
    df: DataFrame,
    row_key: str,
    row_values: Sequence,
    column_key: str,
    column_values: Sequence,
    distinct_column: str,
) -> DataFrame:
    """Return ``rows`` and ``distinct_values`` counts for every grid cell in long format, including empty cells.

    The grid's columns are ``column_values``. Its rows are ``row_values`` plus any other values found in the data.
    """
    cells = df.where(is_complete(df, [row_key, column_key])).groupBy(
        row_key, column_key
    )
    cells = cells.agg(
        count("*").alias("rows"),
        count_distinct(distinct_column).alias("distinct_values"),
    )
    row_values_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(row_values))).alias(row_key)
    )

    def sum_metric(metric: str, value: object) -> Column:
        return coalesce(
            F.sum(when(col(column_key) == value, col(metric))), lit(0)
        ).alias(metric)

    cell_structs = [
        struct(
            lit(value).alias(column_key),
            sum_metric("rows", value),
            sum_metric("distinct_values", value),
        )
        for value in column_values
    ]
    grid_df = (
        cells.unionByName(row_values_df, allowMissingColumns=True)
        .groupBy(row_key)
        .agg(array(*cell_structs).alias("line"))
    )
    return grid_df.select(row_key, inline("line"))


def unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-missing value, with the measure's zero-based position in ``index``."""
    values = expr(
        "array({})".format(
            ", ".join(f"double({quote_identifier(name)})" for name in measures)
        )
    )
    return df.select(posexplode(values).alias("index", "value")).where(
        is_finite(col("value"))
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Spark's exact ``percentile`` collects all of a column's values in one task. This instead computes value counts,
    then uses a distributed running total of those counts to find the value at each rank.
    """
    value_counts = materialize(
        unpivot_measures(df, measures)
        .groupBy("index", "value")
        .agg(count("*").alias("copies"))
    )
    value = col("value")
    frequency = col("copies")
    n = col("n")
    totals_df = value_counts.groupBy("index").agg(
        F.sum(frequency).alias("n"), F.sum(value * frequency).alias("total")
    )
    ranked_df = add_running_total(
        value_counts, "copies", ["value"], "last_rank", by=["index"]
    )
    ranked_df = ranked_df.join(broadcast(totals_df), "index").withColumn(
        "mean", col("total") / n
    )

    def quantile(fraction: float) -> Column:
        position = (n - 1) * fraction
        low, high = (
            F.min(when(col("last_rank") > rank, value))
            for rank in (floor(position), ceil(position))
        )
        return low + (high - low) * (position - floor(position))

    summary_df = ranked_df.groupBy("index", "n", "mean").agg(
        sqrt(try_divide(F.sum(F.pow(value - col("mean"), 2) * frequency), n - 1)).alias(
            "stddev"
        ),
        F.min(value).alias("minimum"),
        *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        F.max(value).alias("maximum"),
    )
    measures_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(list(measures))).alias("index", "measure")
    )
    return measures_df.join(summary_df, "index", "left").drop("index").fillna({"n": 0})


def histograms(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram over each measure's range. The last bin includes the maximum.

    Empty bins are kept. The range of a constant measure is padded by 0.5 on each side.
    """
    values_df = unpivot_measures(df, measures)
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy("index").agg(
        (F.min("value") - padding).alias("lo"), (F.max("value") + padding).alias("hi")
    )
    lo = col("lo")
    range_width = col("hi") - col("lo")
    bin_index = least(
        floor(try_divide((col("value") - lo) * bins, range_width)), lit(bins - 1)
    ).cast("int")
    bin_counts = (
        values_df.join(broadcast(bounds_df), "index")
        .groupBy("index", "lo", "hi", bin_index.alias("bin"))
        .count()
    )
    counts_by_bin = map_from_entries(collect_list(struct("bin", "count")))
    histograms_df = bin_counts.groupBy("index", "lo", "hi").agg(
        counts_by_bin.alias("sizes")
    )
    return histograms_df.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        get(lit(list(measures)), "index").alias("measure"),
        "bin",
        (lo + col("bin") * range_width / bins).alias("bin_start"),
        (lo + (col("bin") + 1) * range_width / bins).alias("bin_end"),
        coalesce(try_element_at("sizes", "bin"), lit(0)).alias("n"),
    )
