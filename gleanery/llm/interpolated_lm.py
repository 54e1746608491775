"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates for contexts of 0 to
``order - 1`` tokens. The mixture weights are bucketed by the length of the longest context seen in training and the
log2 of its count, so a frequent context can be weighted more heavily than a rare one.

The weights are fitted by expectation-maximization (EM) on leave-one-out counts: the tokens of each training document
are predicted from the counts of all the others. All training text therefore serves as both counts and held-out data,
and no document's own counts leak into its predictions during fitting.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, shiftright

from gleanery.llm.batches import lengths_to_offsets
from gleanery.llm.ngram_counts import (
    BLOCK_BYTES,
    TrainingTotals,
    count_ngrams,
    compress_ints,
    iter_token_counts,
    decompress_ints,
)
from gleanery.scratch import materialize, releasing_shuffles

MAX_ORDER = 4
OCTAVES = 64
EM_MAX_ITERATIONS = 500
EM_TOLERANCE = 1e-6

# Held-out tokens are aggregated into a histogram of their estimates, each quantized to half steps of log2 and packed
# into 8 bits. This bounds the input to each bucket's task, regardless of corpus size.
_STEPS_PER_OCTAVE = 2
_LEVEL_BITS = 8

_COUNTED_BLOCK_SCHEMA = """doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, counts array<binary>,
    own_counts array<binary>, cell array<bigint>, tokens array<bigint>"""
_SCORES_SCHEMA = """doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double,
    deleted_score double"""


class ScoredCorpus(NamedTuple):
    """Scores and fitted model. ``weights[size, octave]`` holds the mixture weights (uniform, then increasing order) for
    tokens whose longest n-gram with a seen context has ``size`` tokens and a context count of about ``2 ** octave``.
    """

    scores: DataFrame
    weights: np.ndarray
    totals: TrainingTotals


def score_documents(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> ScoredCorpus:
    """Train on the documents where ``training`` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is appended. ``scores`` has
    one row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the
    log10 probability of the text) and ``base_score`` (the same under an add-one unigram baseline).
    A training document contributes to the counts used to score it, which inflates its ``score``. ``deleted_score``
    excludes the document's own counts, so use that column to filter a corpus.

    Null or empty text is just the EOS token. A null ``training`` is treated as false. Duplicate rows are counted and
    scored once per occurrence. With no training documents, every token is out of vocabulary and all scores are 0. Long
    texts are scored in full, extra columns are ignored, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    with releasing_shuffles(docs.sparkSession):
        blocks, ngram_counts, totals = count_ngrams(docs, training, order, block_bytes)
        cogrouped = blocks.by_block(blocks.rows).cogroup(blocks.by_block(ngram_counts))
        counted_blocks = materialize(
            cogrouped.applyInArrow(
                lambda block, block_counts: _attach_counts(
                    block, block_counts, order, totals
                ),
                _COUNTED_BLOCK_SCHEMA,
            )
        )
        weights = _learn_weights(counted_blocks, order, totals)
    score_func = partial(_score_blocks, weights=weights, totals=totals)
    scores = counted_blocks.drop("cell", "tokens").mapInArrow(
        score_func, _SCORES_SCHEMA
    )
    return ScoredCorpus(scores, weights.reshape(order + 1, OCTAVES, order + 1), totals)


def _compute_ml_estimates(
    counts: Sequence[np.ndarray],
    doc_offsets: np.ndarray,
    num_tokens: np.ndarray | int,
    num_documents: np.ndarray | int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimates, from the lowest n-gram order to the highest.

    Every token except EOS has a successor, so a context's count equals the count of the previous token's n-gram.
    """
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = []
    context_counts = num_tokens
    for ngram_size, count in enumerate(counts, 1):
        octave = np.frexp(context_counts)[1] - 1 if ngram_size > 1 else 0
        buckets = np.where(context_counts > 0, ngram_size * OCTAVES + octave, buckets)
        estimates.append(count / np.maximum(context_counts, 1))
        context_counts = np.roll(count, 1)
        context_counts[doc_offsets] = num_documents
    return buckets, estimates


def _attach_counts(
    block: pa.Table, ngram_counts: pa.Table, order: int, totals: TrainingTotals
) -> pa.Table:
    """Attach per-token n-gram counts to a block, plus a histogram of its training tokens' leave-one-out estimates."""
    lengths = block["lengths"][0].values.to_numpy()
    is_training = np.array(block["training"][0].as_py())
    counts = []
    own_counts = []
    leave_one_out_counts = []
    is_held_out = np.repeat(is_training, lengths)
    for corpus_counts, doc_counts in iter_token_counts(block, ngram_counts, order):
        counts.append(compress_ints(corpus_counts))
        own_counts.append(compress_ints(doc_counts * is_held_out))
        leave_one_out_counts.append((corpus_counts - doc_counts)[is_held_out])

    lengths = lengths[is_training]
    leave_one_out_tokens = np.repeat(totals.tokens - lengths, lengths)
    cells, estimates = _compute_ml_estimates(
        leave_one_out_counts,
        lengths_to_offsets(lengths)[:-1],
        leave_one_out_tokens,
        totals.documents - 1,
    )
    for estimate in estimates:
        quantized = np.rint(
            -_STEPS_PER_OCTAVE
            * np.log2(estimate, where=estimate > 0, out=np.zeros_like(estimate))
        )
        cells = (cells << _LEVEL_BITS) + quantized.astype(np.int64) + (estimate > 0)
    cells, cell_counts = np.unique(cells, return_counts=True)
    passthrough_columns = {
        name: block[name] for name in ("doc_ids", "training", "lengths")
    }
    return pa.table(
        {
            **passthrough_columns,
            "counts": [counts],
            "own_counts": [own_counts],
            "cell": [cells],
            "tokens": [cell_counts],
        }
    )


def _learn_weights(
    counted_blocks: DataFrame, order: int, totals: TrainingTotals
) -> np.ndarray:
    """Fit one row of mixture weights per bucket. Buckets with no held-out tokens default to equal weights."""
    histogram = (
        counted_blocks.select(inline(arrays_zip("cell", "tokens")))
        .groupBy("cell")
        .agg(F.sum("tokens").alias("n"))
    )
    by_bucket = histogram.withColumn(
        "bucket", shiftright("cell", order * _LEVEL_BITS)
    ).groupBy("bucket")
    fitted = by_bucket.applyInArrow(
        lambda cells: _fit_bucket_weights(cells, order, totals),
        "bucket bigint, weights array<double>",
    )
    weights = np.repeat(
        np.tri(order + 1) / np.arange(1, order + 2)[:, None], OCTAVES, axis=0
    )
    for bucket, bucket_weights in fitted.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _fit_bucket_weights(
    histogram: pa.Table, order: int, totals: TrainingTotals
) -> pa.Table:
    histogram = histogram.sort_by("cell")
    bucket = histogram["bucket"][0].as_py()
    cells = histogram["cell"].to_numpy()
    shifts = _LEVEL_BITS * (order - 1 - np.arange(bucket // OCTAVES))
    levels = (cells[:, None] >> shifts) % (1 << _LEVEL_BITS)
    estimates = np.where(levels > 0, np.exp2((1 - levels) / _STEPS_PER_OCTAVE), 0)
    uniform = np.full((len(cells), 1), 1 / (totals.distinct + 1))
    weights = fit_mixture_weights(
        np.hstack([uniform, estimates]), histogram["n"].to_numpy()
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Use EM to fit mixture weights for the columns of ``estimates``, whose rows were observed ``counts`` times.

    Each component gets a pseudocount of one, so that no weight, and hence no probability, becomes zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(EM_MAX_ITERATIONS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return weights


def _score_blocks(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, totals: TrainingTotals
) -> Iterator[pa.RecordBatch]:
    uniform = 1 / (totals.distinct + 1)

    def compute_scores(
        counts: Sequence[np.ndarray],
        doc_offsets: np.ndarray,
        *corpus_totals: np.ndarray | int,
    ) -> np.ndarray:
        buckets, estimates = _compute_ml_estimates(counts, doc_offsets, *corpus_totals)
        probabilities = sum(
            component_weights.take(buckets) * estimate
            for component_weights, estimate in zip(weights.T, [uniform, *estimates])
        )
        return np.add.reduceat(np.log10(probabilities), doc_offsets)

    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        lengths = np.array(block["lengths"])
        is_training = np.array(block["training"])
        counts, doc_offsets = [
            decompress_ints(compressed) for compressed in block["counts"]
        ], lengths_to_offsets(lengths)[:-1]
        leave_one_out_counts = [
            count - decompress_ints(own_count)
            for count, own_count in zip(counts, block["own_counts"])
        ]
        leave_one_out_totals = (
            np.repeat(totals.tokens - lengths * is_training, lengths),
            totals.documents - is_training,
        )
        add_one_probabilities = (counts[0] + 1) / (totals.tokens + totals.distinct + 1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"],
                "training": is_training,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts[0] > 0, doc_offsets, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10(add_one_probabilities), doc_offsets
                ),
                "score": compute_scores(
                    counts, doc_offsets, totals.tokens, totals.documents
                ),
                "deleted_score": compute_scores(
                    leave_one_out_counts, doc_offsets, *leave_one_out_totals
                ),
            }
        )
