"""Read and write the CSV dialect used by spreadsheets and pandas: doubled-quote escaping and multiline values."""

import csv
import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gleanery.sources.exports import create_overwrite_writer
from gleanery.sources.parquet_files import to_struct_type, create_empty_df
from gleanery.sources.storage import (
    BOM,
    find_first_file,
    read_first_line,
    list_subdirectories,
)

SINGLE_FILE_ROWS = 1_048_575

# Map Python encoding names to the charset names Spark accepts.
_CHARSET_ALIASES = {
    "utf-8-sig": "UTF-8",
    "utf8": "UTF-8",
    "latin-1": "ISO-8859-1",
    "latin1": "ISO-8859-1",
}


def _resolve_charset(encoding: str) -> str:
    return _CHARSET_ALIASES.get(encoding.lower(), encoding)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header and an optional byte order mark. Empty fields are read as null.

    An explicit schema is applied by position, ignoring the header names. Otherwise, names come from the header and
    types are inferred in an extra pass over the data. With ``multi_line``, each file is read by a single task.
    Disable it when values contain no line breaks, so that large files can be split across tasks.
    """
    options = {
        "header": True,
        "multiLine": multi_line,
        "escape": '"',
        "encoding": _resolve_charset(encoding),
    }
    if schema is not None:
        return spark.read.csv(path, schema=schema, **options)
    inferred_df = spark.read.csv(path, inferSchema=True, **options)
    return inferred_df.toDF(*(name.removeprefix(BOM) for name in inferred_df.columns))


def scan_csv_positional(
    spark: SparkSession,
    path: str,
    columns: Mapping[int, str],
    encoding: str = "UTF-8",
    line_end: str = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Read selected columns from headerless CSV files. ``columns`` maps a zero-based position to ``"name type"``.

    ``line_end`` is explicit because Spark would otherwise infer it from the first line break, which may be inside a
    value. See :func:`scan_csv` for ``multi_line``.
    """
    fields = [
        columns.get(position, f"_unused_{position} string")
        for position in range(max(columns) + 1)
    ]
    options = {
        "multiLine": multi_line,
        "escape": '"',
        "encoding": _resolve_charset(encoding),
        "lineSep": line_end,
    }
    df = spark.read.csv(path, schema=", ".join(fields), **options)
    return df.select([df.columns[position] for position in columns])


def scan_csv_by_name(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame | None:
    """Read CSV files that share a header, resolving column types by name from ``schema``.

    Columns not in ``schema`` are read as strings. Return None if there are no files.
    """
    first_file = find_first_file(spark, path)
    if first_file is None:
        return None
    column_types = {field.name: field.dataType for field in to_struct_type(schema)}
    header = next(csv.reader([read_first_line(spark, first_file)]))
    return scan_csv(
        spark,
        path,
        StructType(
            [StructField(name, column_types.get(name, StringType())) for name in header]
        ),
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    bom: bool = False,
    quote_all: bool = False,
    encoding: str = "UTF-8",
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write a directory of CSV files, preserving values as is. Nulls and empty strings both become empty fields.

    ``bom`` prefixes each file with a byte order mark, which spreadsheets need to detect UTF-8. ``single_file``
    writes one file, and raises ``ValueError`` if the data exceeds the spreadsheet row limit.
    """
    if bom and (
        quote_all or not header or _resolve_charset(encoding).upper() != "UTF-8"
    ):
        raise ValueError("a byte order mark needs UTF-8 and an unquoted header")
    if single_file:
        if df.count() > SINGLE_FILE_ROWS:
            raise ValueError(
                f"a single-file export holds at most {SINGLE_FILE_ROWS} rows"
            )
        df = df.coalesce(1)
    if bom:
        df = df.toDF(BOM + df.columns[0], *df.columns[1:])
    writer = (
        create_overwrite_writer(df, path)
        if mode == "overwrite"
        else df.write.mode(mode)
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        header=header,
        escape='"',
        quoteAll=quote_all,
        encoding=_resolve_charset(encoding),
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def append_csv_history(rows: DataFrame, folder: str) -> None:
    """Append rows to a CSV history. Existing files are never rewritten, so a failed write cannot corrupt them.

    Each distinct header gets its own subdirectory, which allows schema evolution: later batches can add or omit
    columns.
    """
    header_hash = hashlib.sha256(",".join(rows.columns).encode()).hexdigest()[:12]
    write_csv(rows, f"{folder}/columns-{header_hash}", bom=True, mode="append")


def scan_csv_history(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV history, matching columns to ``schema`` by name. Return an empty DataFrame if it does not exist."""
    history = create_empty_df(spark, schema)
    for path in [folder, *list_subdirectories(spark, folder)]:
        df = scan_csv_by_name(spark, path, schema)
        if df is not None:
            history = history.unionByName(df, allowMissingColumns=True)
    return history
