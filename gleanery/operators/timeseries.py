"""Daily time series operators. Rows are aggregated by day first, so each window holds at most one row per day."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    pandas_udf,
    when,
)


def count_by_day(
    df: DataFrame, date: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per series and day. Rows with a null date are dropped, and days without rows are omitted."""
    return (
        df.where(col(date).isNotNull())
        .groupBy(*by, date)
        .agg(count("*").alias(output_col))
    )


def add_cumulative_counts(
    daily: DataFrame, date: str, count_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a running total for each series, including the current day."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(date)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(output_col, F.sum(count_col).over(running_window))


def fill_date_gaps(
    daily: DataFrame, date: str, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing day between a series' first and last date, with ``count_cols`` set to zero."""
    day = col(date)
    gap_end = coalesce(
        date_sub(lead(day).over(Window.partitionBy(*by).orderBy(day)), 1), day
    )
    expanded = daily.withColumn("_gap", datediff(gap_end, day)).withColumn(
        "_ahead", expr("explode(sequence(0, _gap))")
    )
    filled_counts = [
        when(col("_ahead") == 0, col(name)).otherwise(0).alias(name)
        for name in count_cols
    ]
    return expanded.select(*by, date_add(day, "_ahead").alias(date), *filled_counts)


def dtw_distance(left: Column | str, right: Column | str) -> Column:
    """Return the dynamic time warping (DTW) distance between two non-empty ``array<double>`` series.

    This is the minimum sum of absolute differences over all warping paths from start to end, where each step
    advances one or both series (Sakoe and Chiba, 1978).
    """

    @pandas_udf("double")
    def dtw_udf(left_batch: pd.Series, right_batch: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_dtw(a, b) for a, b in zip(left_batch, right_batch)],
            dtype="float64",
        )

    return dtw_udf(left, right)


def _compute_dtw(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the DTW cost matrix one anti-diagonal at a time, as each depends only on the previous two."""
    shorter, longer = sorted((a, b), key=len)
    padding = np.full(len(shorter) - 1, np.inf)
    padded_reversed = np.concatenate([padding, longer[::-1], padding])
    prev_diag, curr_diag = np.full((2, len(shorter) + 1), np.inf)
    prev_diag[0] = 0.0
    for start in range(len(padded_reversed) - len(shorter), -1, -1):
        min_costs = np.minimum(
            np.minimum(curr_diag[:-1], curr_diag[1:]), prev_diag[:-1]
        )
        costs = min_costs + np.abs(
            shorter - padded_reversed[start : start + len(shorter)]
        )
        prev_diag = curr_diag
        curr_diag = np.concatenate([[np.inf], costs])
    return float(curr_diag[-1])
