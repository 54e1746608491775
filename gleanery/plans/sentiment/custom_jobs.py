"""Two jobs written as plain mapper and reducer functions, as a pattern for logic that has no built-in form."""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gleanery.operators.mapreduce import Mapper, map_reduce
from gleanery.plans.sentiment.tweets import LABELS, POSITIVE

COUNTS_SCHEMA = "map_key string, total bigint"


def emit_words(tweet: dict[str, Any]) -> Iterator[tuple[str, int]]:
    for word in (tweet["tweet_text"] or "").split():
        yield word, 1


def emit_label(tweet: dict[str, Any]) -> Iterator[tuple[str, int]]:
    yield LABELS.get(tweet["sentiment"], LABELS[POSITIVE]), 1


def add_up(key: str, counts: Iterator[int]) -> int:
    return sum(counts)


def count_words_and_labels(tweets: DataFrame) -> DataFrame:
    """The totals of the ``words`` job and of the ``sentiment`` job."""

    def run(job: str, column: str, mapper: Mapper) -> DataFrame:
        totals = map_reduce(
            tweets.select(column),
            mapper,
            COUNTS_SCHEMA,
            add_up,
            COUNTS_SCHEMA,
            combiner=add_up,
        )
        return totals.select(lit(job).alias("job"), "*")

    return run("words", "tweet_text", emit_words).union(
        run("sentiment", "sentiment", emit_label)
    )
