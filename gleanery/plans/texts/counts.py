"""Counting jobs that read a directory of text files and write sorted, tab-separated counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, raise_error, when

from gleanery.operators.fields import TextStyle, text, trimmed
from gleanery.operators.pages import extract_latest
from gleanery.operators.words import word_count
from gleanery.scratch import checkpoint
from gleanery.sources.text_files import scan_key_values, scan_text, write_text


def page_text(fetches: DataFrame, style: TextStyle = trimmed) -> DataFrame:
    """Extract the full text of the latest page for each URL, stripping tags, scripts, styles and comments."""
    return extract_latest(fetches, page_text=text(style=style)).select(
        "url", "fetch_id", "page_text"
    )


def count_words(spark: SparkSession, text_path: str, counts_path: str) -> DataFrame:
    """Count the words in text files, write the counts sorted by word, and return them."""
    counts = checkpoint(word_count(scan_text(spark, text_path), "line"))
    write_text(counts, counts_path, order=["word"])
    return counts


def merge_counts(spark: SparkSession, partial_path: str, totals_path: str) -> DataFrame:
    """Sum partial counts by key. Totals are written in the input format, so they can be merged again.

    The job fails if a total overflows a 64-bit integer.
    """
    # Sum as decimals to avoid intermediate overflow when large positive and negative counts cancel out.
    decimal_sum = F.sum(col("value").cast("decimal(28, 0)"))
    overflow_error = raise_error(
        format_string("the total of '%s' does not fit 64 bits", "pair_key")
    )
    total = when(
        decimal_sum.between(-(2**63), 2**63 - 1), decimal_sum.try_cast("bigint")
    ).otherwise(overflow_error)
    by_key = scan_key_values(spark, partial_path).groupBy(col("key").alias("pair_key"))
    totals = checkpoint(
        by_key.agg(total.alias("total"), count("*").alias("line_count"))
    )
    write_text(totals.drop("line_count"), totals_path, order=["pair_key"])
    return totals
