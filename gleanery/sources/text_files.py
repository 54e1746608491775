"""Read and write plain UTF-8 text with one record per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    when,
)

from gleanery.functions.text import strip_trailing_cr
from gleanery.sources.exports import create_overwrite_writer
from gleanery.sources.storage import BOM

_KEY_COUNT_PATTERN = r"(?U)^\s*+([^\t]*+)\t\s*+([+-]?[0-9]++)\s*+\z"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` into a ``line`` column. Compression is inferred from the extension.

    Lines end with LF or CRLF. Any other carriage return is preserved as part of the line.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(strip_trailing_cr(col("value")).alias("line"))


def scan_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``key<TAB>count`` lines into ``key`` and integer ``value`` columns, skipping malformed lines.

    Whitespace around the line and around the count is ignored. The count must fit in a signed 64-bit integer.
    """
    count_matches = regexp_extract_all("line", lit(_KEY_COUNT_PATTERN), 2)
    key = regexp_extract("line", _KEY_COUNT_PATTERN, 1)
    matched_df = scan_text(spark, path).select(
        "line", explode(count_matches).alias("count")
    )
    return matched_df.select(
        key.alias("key"), col("count").try_cast("bigint").alias("value")
    ).dropna(subset=["value"])


def write_text(
    df: DataFrame,
    path: str,
    order: Sequence[str] = (),
    separator: str = "\t",
    compression: str | None = None,
) -> None:
    """Write each row as its values joined by ``separator``.

    With ``order``, the output is range-partitioned and sorted, so reading the files in name order gives a global sort.
    """
    ordered_df = df.orderBy(*order) if order else df
    lines_df = ordered_df.select(
        concat_ws(separator, *(col(name).cast("string") for name in df.columns)).alias(
            "line"
        )
    )
    # Readers strip a leading byte order mark, so prepend an extra one if a file's first line already starts with one.
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    bom_prefix = when(is_first_in_partition, when(col("line").startswith(BOM), BOM))
    create_overwrite_writer(
        lines_df.select(concat_ws("", bom_prefix, "line")), path
    ).text(path, compression=compression)
