"""Queries over book pages, ``documents`` and partial count files."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.fields import verbatim
from gleanery.operators.words import find_frequent_words
from gleanery.parallel import spread
from gleanery.plans.texts.counts import count_words, merge_counts, page_text
from gleanery.scratch import checkpoint, new_scratch_path
from gleanery.sources.landing import read_fetches, read_lines, read_table
from gleanery.sources.text_files import write_text


def book_text_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the plain text of every book page, write it to text files, and return it."""
    out_dir = out_dir or new_scratch_path(spark, "books")
    books = checkpoint(page_text(read_fetches(spark, data_dir, "books")))
    write_text(books.select("page_text"), f"{out_dir}/texts")
    return books


def book_word_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the text of the book pages to files and count the words in those files."""
    out_dir = out_dir or new_scratch_path(spark, "books")
    write_text(
        page_text(read_fetches(spark, data_dir, "books"), verbatim).select("page_text"),
        f"{out_dir}/texts",
    )
    return count_words(spark, f"{out_dir}/texts", f"{out_dir}/word_counts")


def document_word_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all documents to text files, count their words, and write the sorted counts."""
    out_dir = out_dir or new_scratch_path(spark, "documents")
    write_text(
        read_table(spark, data_dir, "documents").select("text"), f"{out_dir}/texts"
    )
    return count_words(spark, f"{out_dir}/texts", f"{out_dir}/word_counts")


def frequent_words_approx(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find words with a relative frequency of at least ``support``, underestimated by at most ``error``."""
    return find_frequent_words(
        spread(read_table(spark, data_dir, "documents").select("text")),
        "text",
        support,
        error,
    )


def pair_count_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge files of tab-separated partial counts into one total per key."""
    out_dir = out_dir or new_scratch_path(spark, "pairs")
    write_text(
        read_lines(spark, data_dir, "pairs").select("line"), f"{out_dir}/partial_counts"
    )
    return merge_counts(spark, f"{out_dir}/partial_counts", f"{out_dir}/totals")
