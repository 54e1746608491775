"""Word frequency operators for text columns."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from gleanery.functions.text import extract_terms, words
from gleanery.operators.ranking import top_k_per_group
from gleanery.scratch import checkpoint

BYTES_PER_SLICE = 4 << 20


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Return each ``word`` with its number of ``occurrences``."""
    return (
        df.select(explode(words(text_col)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def get_top_terms(
    df: DataFrame, label_col: str, text_col: str, k: int, stop_words: Sequence[str]
) -> DataFrame:
    """Return each label's ``k`` most frequent terms for a word cloud, weighted relative to the label's top term."""
    terms = df.select(label_col, explode(extract_terms(text_col)).alias("term")).where(
        ~col("term").isin(list(stop_words))
    )
    counts = terms.groupBy(label_col, "term").agg(count("*").alias("occurrences"))
    top_terms = top_k_per_group(
        counts, [label_col], [desc("occurrences"), "term"], k, "term_rank"
    )
    return top_terms.withColumn(
        "weight",
        col("occurrences") / F.max("occurrences").over(Window.partitionBy(label_col)),
    )


def find_frequent_words(
    df: DataFrame, text_col: str, support: float, error: float
) -> DataFrame:
    """Find all words with a relative frequency of at least ``support`` (heavy hitters) without shuffling rare words.

    Each slice of rows emits only the words whose frequency in that slice exceeds ``error``, at most ``1 / error`` of
    them. An ``estimate`` therefore never overcounts and undercounts by at most ``error * total_words``, and no word
    with a frequency below ``support - error`` is returned.
    """
    if not 0 < error < support:
        raise ValueError("error must lie between 0 and support")
    partial_counts = df.select(text_col).mapInArrow(
        partial(_count_slices, error=error), "word string, estimate bigint"
    )
    merged_counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("estimate").alias("estimate"))
    )
    total_words = merged_counts.where("word IS NULL").select("estimate").scalar()
    estimates = merged_counts.where("word IS NOT NULL").withColumn(
        "total_words", total_words
    )
    return estimates.where(col("estimate") >= col("total_words") * (support - error))


def _count_slices(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """For each slice of rows, yield the counts of its frequent words, then its total word count with a null word."""
    for batch in batches:
        texts = batch.column(0)
        rows_per_slice = max(1, len(texts) * BYTES_PER_SLICE // max(1, texts.nbytes))
        for start in range(0, len(texts), rows_per_slice):
            word_counts = pc.value_counts(
                pc.utf8_split_whitespace(texts.slice(start, rows_per_slice)).flatten()
            )
            word_counts = word_counts.filter(
                pc.not_equal(word_counts.field("values"), "")
            )
            total_words = pc.sum(word_counts.field("counts"), min_count=0).as_py()
            frequent_words = word_counts.filter(
                pc.greater(word_counts.field("counts"), int(error * total_words))
            )
            yield pa.record_batch(frequent_words.flatten(), ["word", "estimate"])
            yield pa.record_batch(
                [pa.nulls(1, texts.type), pa.array([total_words])], ["word", "estimate"]
            )
