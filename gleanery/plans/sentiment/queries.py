"""Queries over ``tweets``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.parallel import spread
from gleanery.plans.sentiment import tweets
from gleanery.plans.sentiment.classifier import evaluate_on_holdout
from gleanery.plans.sentiment.custom_jobs import count_words_and_labels
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import read_table


def _prepare_tweet_files(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    tweets_path = f"{out_dir or new_scratch_path(spark, 'tweets')}/tweets"
    tweets.write_tweets_csv(spread(read_table(spark, data_dir, "tweets")), tweets_path)
    return tweets_path


def tweet_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read each tweet's sentiment and text by column position from headerless Latin-1 CSV files."""
    return tweets.scan_tweets_csv(
        spark, _prepare_tweet_files(spark, data_dir, out_dir)
    ).drop("tweet_id")


def sentiment_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the tweets per label in the tweet files and write the counts to a file."""
    out_dir = out_dir or new_scratch_path(spark, "tweets")
    return tweets.count_sentiments(
        spark,
        _prepare_tweet_files(spark, data_dir, out_dir),
        f"{out_dir}/sentiment_counts",
    )


def sentiment_class_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = tweets.SAMPLE_SIZE,
    seed: int = tweets.SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible random sample of ``size`` negative and ``size`` positive tweets."""
    sample = tweets.sample_balanced_tweets(
        read_table(spark, data_dir, "tweets"), size, seed
    )
    return sample.select("sentiment", "draw_no", "row_no", "tweet_text")


def sentiment_sample_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = tweets.SAMPLE_SIZE,
    seed: int = tweets.SAMPLE_SEED,
    terms: int = tweets.WORD_CLOUD_MAX_TERMS,
    stop_words: Sequence[str] = tweets.STOP_WORDS,
) -> DataFrame:
    """Return the word-cloud terms for a balanced sample of the negative and positive tweets in the files."""
    return tweets.sample_terms(
        spark,
        _prepare_tweet_files(spark, data_dir, out_dir),
        size,
        seed,
        terms,
        stop_words,
    )


def sentiment_top_terms(
    spark: SparkSession,
    data_dir: str,
    terms: int = tweets.WORD_CLOUD_MAX_TERMS,
    stop_words: Sequence[str] = tweets.STOP_WORDS,
) -> DataFrame:
    """Return the top terms for each sentiment across all tweets."""
    return tweets.compute_sentiment_term_weights(
        spread(read_table(spark, data_dir, "tweets")), terms, stop_words
    )


def sentiment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on an 80/20 split, return the holdout predictions, and report their accuracy."""
    out_dir = out_dir or new_scratch_path(spark, "classifier")
    return evaluate_on_holdout(
        spread(read_table(spark, data_dir, "tweets")), f"{out_dir}/accuracy"
    )


def custom_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and sentiment counts for the tweets with user-defined mapper and reducer functions."""
    return count_words_and_labels(read_table(spark, data_dir, "tweets"))
