"""Read Parquet inputs that are selected by file name or may not exist yet."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gleanery.sources.storage import exists


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .where("false")
        .select(lit(None).cast(to_struct_type(schema)).alias("row"))
        .select("row.*")
    )


def scan_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read ``path``, or return an empty DataFrame if it does not exist. All other errors propagate."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.format(file_format).schema(schema).options(**options).load(path)


def list_months(start: str, end: str) -> list[str]:
    """Return the ``yyyy-MM`` months from ``start`` to ``end``, inclusive."""
    start_index = _to_month_index(start)
    end_index = _to_month_index(end)
    if start_index > end_index:
        raise ValueError(f"the range from {start} to {end} has no months")
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}"
        for index in range(start_index, end_index + 1)
    ]


def _to_month_index(month: str) -> int:
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month of the form yyyy-MM")
    return int(month[:4]) * 12 + int(month[5:]) - 1


def scan_month_range(
    spark: SparkSession,
    folder: str,
    pattern: str,
    start: str,
    end: str,
    schema: StructType | str,
) -> DataFrame:
    """Union the monthly files from ``start`` to ``end``, adding each row's month as ``file_month``.

    ``pattern`` is a file name template, such as ``trips_{month}.parquet``. Files outside the range are never listed
    or opened. Raises an error if a month is missing or a file lacks a ``schema`` column. Column types may differ
    between months and are cast to ``schema``.
    """
    paths = {
        month: f"{folder}/{pattern.format(month=month)}"
        for month in list_months(start, end)
    }
    missing_months = [month for month, path in paths.items() if not exists(spark, path)]
    if missing_months:
        raise FileNotFoundError(f"{folder} has no file for {', '.join(missing_months)}")
    target_schema = to_struct_type(schema)

    def scan_month(month: str) -> DataFrame:
        df = spark.read.parquet(paths[month])
        if missing_cols := {name.lower() for name in target_schema.names} - {
            name.lower() for name in df.columns
        }:
            raise ValueError(
                f"{paths[month]} has no column {', '.join(sorted(missing_cols))}"
            )
        return df.to(target_schema).withColumn("file_month", lit(month))

    return reduce(DataFrame.union, map(scan_month, paths))
