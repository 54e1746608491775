"""Read and write tweet files, and compute counts and top terms per sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gleanery.functions.text import map_codes_to_labels
from gleanery.operators.profiling import count_by_group
from gleanery.operators.ranking import sample_per_class
from gleanery.operators.words import get_top_terms
from gleanery.scratch import checkpoint
from gleanery.sources.csv_files import scan_csv_positional, write_csv
from gleanery.sources.text_files import write_text

# Sentiment codes and column layout of the tweet CSV files.
NEGATIVE, NEUTRAL, POSITIVE = 0, 2, 4
LABELS = {NEGATIVE: "negative", NEUTRAL: "neutral", POSITIVE: "positive"}
CSV_COLUMNS = (
    "sentiment",
    "tweet_id",
    "posted_text",
    "query_flag",
    "user_name",
    "tweet_text",
)
ENCODING = "ISO-8859-1"

STOP_WORDS = ("the", "to", "and", "of", "in", "is", "it", "my", "for", "on")
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
WORD_CLOUD_MAX_TERMS = 200


def write_tweets_csv(tweets: DataFrame, path: str) -> None:
    """Write headerless, fully quoted Latin-1 CSV."""
    write_csv(
        tweets.select(*CSV_COLUMNS),
        path,
        header=False,
        quote_all=True,
        encoding=ENCODING,
    )


def scan_tweets_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read ``sentiment``, ``tweet_id`` and ``tweet_text`` from tweet CSV files.

    Disable ``multi_line`` if no tweet contains a line break, so that large files are splittable.
    """
    columns = {0: "sentiment bigint", 1: "tweet_id bigint", 5: "tweet_text string"}
    return scan_csv_positional(spark, path, columns, ENCODING, multi_line=multi_line)


def count_sentiments(
    spark: SparkSession, tweets_path: str, counts_path: str, multi_line: bool = True
) -> DataFrame:
    """Count tweets per label and write the counts sorted by label. Unknown or null codes default to positive."""
    label = map_codes_to_labels(col("sentiment"), LABELS, LABELS[POSITIVE])
    labelled = scan_tweets_csv(spark, tweets_path, multi_line).withColumn(
        "label", label
    )
    counts = checkpoint(count_by_group(labelled, ["label"], "tweets"))
    write_text(counts, counts_path, order=["label"])
    return counts


def sample_balanced_tweets(
    tweets: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    key_col: str = "row_no",
) -> DataFrame:
    """Return a balanced random sample of negative and positive tweets, using ``key_col`` as the sampling key."""
    polar_tweets = tweets.where(col("sentiment").isin(NEGATIVE, POSITIVE))
    return sample_per_class(polar_tweets, "sentiment", size, seed, key_col)


def compute_sentiment_term_weights(
    tweets: DataFrame,
    terms: int = WORD_CLOUD_MAX_TERMS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top terms for each known sentiment, with their word-cloud weights."""
    labelled = tweets.where(col("sentiment").isin(*LABELS)).withColumn(
        "label", map_codes_to_labels(col("sentiment"), LABELS)
    )
    return get_top_terms(labelled, "label", "tweet_text", terms, stop_words)


def sample_terms(
    spark: SparkSession,
    tweets_path: str,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    terms: int = WORD_CLOUD_MAX_TERMS,
    stop_words: Sequence[str] = STOP_WORDS,
    multi_line: bool = True,
) -> DataFrame:
    """Return the top terms in a balanced sample of the tweet files. The sampling key is the tweet's id and text."""
    sampling_key = expr(
        "coalesce(string(tweet_id), '') || ':' || coalesce(tweet_text, '')"
    )
    records = scan_tweets_csv(spark, tweets_path, multi_line).withColumn(
        "content", sampling_key
    )
    return compute_sentiment_term_weights(
        sample_balanced_tweets(records, size, seed, "content"), terms, stop_words
    )
