"""Read CSV files whose row order is significant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, monotonically_increasing_id

from gleanery.operators.ranking import assign_ids
from gleanery.scratch import materialize
from gleanery.sources.csv_files import scan_csv_by_name
from gleanery.sources.parquet_files import to_struct_type, create_empty_df


def add_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_no`` to a scan of unsplit files, ordered by file name and then by position within the file."""
    order_cols = {"_file": input_file_name(), "_record": monotonically_increasing_id()}
    return assign_ids(
        materialize(df.withColumns(order_cols)), list(order_cols), "row_no"
    ).drop(*order_cols)


def scan_ordered_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``row_no`` and the ``schema`` columns by header name. Return an empty DataFrame if the file is missing.

    If the files have no ``row_no`` column, rows are numbered in file order.
    """
    full_schema = to_struct_type(f"row_no bigint, {schema}")
    df = scan_csv_by_name(spark, path, full_schema)
    if df is None:
        return create_empty_df(spark, full_schema)
    return (df if "row_no" in df.columns else add_row_numbers(df)).select(
        full_schema.names
    )
