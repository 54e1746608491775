"""Pearson correlation and least-squares regression between the numeric columns of a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    get,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from gleanery.operators.cleaning import quote_identifier

PERFECT_CORRELATION_TOLERANCE = 1e-12


def has_variation(column: str) -> Column:
    """Return whether a group has at least two distinct values. Rounding error can give a constant nonzero variance."""
    return F.min(column) < F.max(column)


def compute_pairwise_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``r`` and the linear regression of ``col_b`` on ``col_a`` for every ordered pair of measures.

    Each pair uses only the rows where both values are finite. ``r``, ``slope`` and ``intercept`` are null if either
    measure is constant over those rows. ``pos_a`` and ``pos_b`` are indices into ``measures``.

    The input is scanned once, and each task writes one small row per unordered pair to a single shuffle.
    """
    r = try_divide("cov", sqrt("var_a") * sqrt("var_b"))

    def build_fit(predictor: str, target: str) -> Column:
        slope = try_divide("cov", f"var_{predictor}")
        intercept = col(f"mean_{target}") - slope * col(f"mean_{predictor}")
        positions = col(predictor).alias("pos_a"), col(target).alias("pos_b")
        return struct(*positions, slope.alias("slope"), intercept.alias("intercept"))

    fits = F.slice(
        array(build_fit("a", "b"), build_fit("b", "a")), 1, expr("if(a = b, 1, 2)")
    )
    clamped_r = when((F.abs(r) > 1) | expr("a = b"), signum(r)).otherwise(r)
    names = lit(list(measures))
    pairs_df = _compute_pairwise_moments(df, measures).select(
        "n", clamped_r.alias("r"), inline(fits)
    )
    return pairs_df.select(
        get(names, "pos_a").alias("col_a"), get(names, "pos_b").alias("col_b"), "*"
    )


def _compute_pairwise_moments(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, means, variances and covariance for each pair of measure indices ``a <= b``."""
    finite_exprs = (
        f"if(abs(double({quote_identifier(name)})) < double('inf'), double({quote_identifier(name)}), NULL)"
        for name in measures
    )
    values_df = df.selectExpr(f"array({', '.join(finite_exprs)}) AS row")
    # Add an all-null row so that every pair appears in the output, even for empty input.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat(double(NULL), {len(measures)})"
    )
    pairs_df = (
        values_df.union(null_row_df)
        .selectExpr("row", f"explode(sequence(0, {len(measures) ** 2 - 1})) AS pair")
        .selectExpr(
            "*", f"int(pair div {len(measures)}) AS a", f"pair % {len(measures)} AS b"
        )
        .where("a <= b")
        .selectExpr(
            "a",
            "b",
            "nvl2(row[b], row[a], NULL) AS x",
            "nvl2(row[a], row[b], NULL) AS y",
        )
    )
    return pairs_df.groupBy("a", "b").agg(
        count("x").alias("n"),
        avg("x").alias("mean_a"),
        avg("y").alias("mean_b"),
        var_pop("x").alias("var_a"),
        var_pop("y").alias("var_b"),
        when(has_variation("x") & has_variation("y"), covar_pop("x", "y")).alias("cov"),
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``n`` and ``r`` for every ordered pair of measures, including the diagonal."""
    return compute_pairwise_stats(df, measures).select("col_a", "col_b", "n", "r")


def to_correlation_matrix(pairs_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot the coefficients to one row per ``col_a`` and one column per measure."""
    pivot_columns = [
        F.max(when(col("col_b") == name, col("r"))).alias(name) for name in measures
    ]
    return pairs_df.groupBy("col_a").agg(*pivot_columns)


def filter_strong_pairs(pairs_df: DataFrame, threshold: float) -> DataFrame:
    """Filter :func:`compute_pairwise_stats` output to unique off-diagonal pairs with ``|r| >= threshold``."""
    strong_pairs_df = pairs_df.where(
        (col("pos_a") < col("pos_b")) & (F.abs("r") >= threshold)
    )
    direction = when(col("r") > 0, "positive").otherwise("negative")
    return strong_pairs_df.select(
        "col_a", "col_b", "n", "r", direction.alias("direction")
    )


def select_linear_fits(pairs_df: DataFrame, threshold: float) -> DataFrame:
    """Select fits in both directions for strongly but not perfectly correlated :func:`compute_pairwise_stats` pairs."""
    strong_pairs_df = pairs_df.where(
        (F.abs("r") >= threshold) & (F.abs("r") < 1 - PERFECT_CORRELATION_TOLERANCE)
    )
    return strong_pairs_df.selectExpr(
        "col_a AS x_col", "col_b AS y_col", "n", "slope", "intercept", "r * r AS r2"
    )


def fit_per_group(
    df: DataFrame, by: Sequence[str], x: str, y: str, min_rows: int = 3
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` for each group, with its ``rmse`` and ``r2``.

    The fit is null for groups with fewer than ``min_rows`` rows or a constant ``x``. A constant ``y`` has null ``r2``.
    """
    can_fit = (count("*") >= min_rows) & has_variation(x)
    slope = when(can_fit, try_divide(covar_pop(x, y), var_pop(x)))
    explained_variance = slope * covar_pop(x, y)
    return (
        df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            sqrt(F.abs(var_pop(y) - explained_variance)).alias("rmse"),
            when(has_variation(y), try_divide(explained_variance, var_pop(y))).alias(
                "r2"
            ),
        )
    )
