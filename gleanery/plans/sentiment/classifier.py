"""Naive Bayes classifier that labels tweets as positive or negative based on their terms.

Training is a count aggregation per term. Feature hashing caps the number of rows in the model regardless of the
training set size, so the model can be broadcast for scoring.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    explode_outer,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from gleanery.functions.text import extract_terms
from gleanery.logs import log
from gleanery.plans.sentiment.tweets import NEGATIVE, POSITIVE
from gleanery.scratch import checkpoint
from gleanery.sources.json_files import write_json_lines

NUM_FEATURES = 1 << 20
HOLDOUT_MODULUS = 5

# Additive smoothing: this pseudocount is split between the classes by their prior, so rare terms carry little weight.
SMOOTHING_PSEUDOCOUNT = 10


class SentimentModel(NamedTuple):
    """The prior log odds of the positive class, and the log-odds ``weight`` that each ``feature`` adds."""

    prior: float
    weights: DataFrame


def _hash_features() -> Column:
    return array_distinct(
        transform(
            extract_terms("tweet_text"),
            lambda term: pmod(xxhash64(term), lit(NUM_FEATURES)),
        )
    )


def train(tweets: DataFrame) -> SentimentModel | None:
    """Train a model on negative and positive tweets. Return None if either class is missing."""
    labelled = tweets.withColumn(
        "is_positive", (col("sentiment") == POSITIVE).cast("int")
    )
    positive_rate = labelled.agg(avg("is_positive")).first()[0]
    if positive_rate in (None, 0, 1):
        return None
    prior = math.log(positive_rate / (1 - positive_rate))
    positive_count = F.sum("is_positive") + SMOOTHING_PSEUDOCOUNT * positive_rate
    negative_count = F.sum(1 - col("is_positive")) + SMOOTHING_PSEUDOCOUNT * (
        1 - positive_rate
    )
    # Cast to decimal so that scores do not depend on summation order.
    weight = (
        (F.log(positive_count / negative_count) - prior)
        .cast("decimal(8, 6)")
        .alias("weight")
    )
    return SentimentModel(
        prior,
        labelled.withColumn("feature", explode(_hash_features()))
        .groupBy("feature")
        .agg(weight),
    )


def predict(model: SentimentModel | None, tweets: DataFrame) -> DataFrame:
    """Replace ``tweet_text`` with the positive-class probability (0.5 without a model) and the ``predicted`` code.

    The remaining columns must uniquely identify a tweet.
    """
    key_cols = [name for name in tweets.columns if name != "tweet_text"]
    if model is None:
        scored = tweets.select(*key_cols, lit(0.5).alias("score"))
    else:
        log_odds = coalesce(F.sum("weight").cast("double"), lit(0.0)) + model.prior
        scored = (
            tweets.select(*key_cols, explode_outer(_hash_features()).alias("feature"))
            .join(broadcast(model.weights), "feature", "left")
            .groupBy(key_cols)
            .agg((1 / (1 + exp(-log_odds))).alias("score"))
        )
    return scored.withColumn(
        "predicted",
        when(col("score") >= 0.5, POSITIVE).otherwise(NEGATIVE).cast("bigint"),
    )


def evaluate_on_holdout(
    tweets: DataFrame, report_path: str, holdout_modulus: int = HOLDOUT_MODULUS
) -> DataFrame:
    """Fit a model on the training split, write its holdout accuracy, and return the holdout predictions.

    The split is keyed on ``tweet_id`` so that duplicate tweets cannot leak between the training and holdout sets.
    """
    labelled = tweets.where(col("sentiment").isin(NEGATIVE, POSITIVE))
    is_holdout = (col("tweet_id") % holdout_modulus).eqNullSafe(0)
    holdout = labelled.where(is_holdout).select("row_no", "sentiment", "tweet_text")
    predictions = checkpoint(predict(train(labelled.where(~is_holdout)), holdout))
    report = predictions.selectExpr(
        "count(*) AS held_out", "avg(int(predicted = sentiment)) AS accuracy"
    )
    write_json_lines(report, report_path)
    log.info("on %s held-out tweets the accuracy is %s", *report.first())
    return predictions
