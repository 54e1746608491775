import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gleanery.llm.interpolated_lm import fit_mixture_weights, score_documents
from gleanery.llm.ngram_counts import (
    from_varints,
    compress_ints,
    to_varints,
    decompress_ints,
)
from gleanery.llm.queries import language_model_scores
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows_equal, collect_dicts, stored

START, END = object(), object()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(80, seed, vocabulary=12) for seed in range(30)),
    random_text(30_000, 0, 40),
]


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), END]


def extract_token_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [START, START, *tokenize(text)]
    return [
        [tuple(tokens[end - size : end]) for size in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def count_ngrams_and_contexts(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_token_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_probabilities(token_ngrams, counts, context_counts, vocab_size):
    usable_ngrams = [ngram for ngram in token_ngrams if context_counts[ngram[:-1]]]
    log2_context_count = (
        context_counts[usable_ngrams[-1][:-1]].bit_length() - 1
        if len(usable_ngrams) > 1
        else 0
    )
    return (len(usable_ngrams), log2_context_count), [
        1 / (vocab_size + 1),
        *(counts[ngram] / context_counts[ngram[:-1]] for ngram in usable_ngrams),
    ]


@pytest.fixture(scope="module")
def scored(corpus):
    rows = [*enumerate(TEXTS), (4, TEXTS[4])]
    result = score_documents(
        corpus([*rows, (None, "no id")]), col("doc_id") % 3 != 0, block_bytes=300
    )
    return rows, [text for doc_id, text in rows if doc_id % 3], result


def test_scores_match_in_memory_reference(scored):
    rows, training_texts, result = scored
    counts, context_counts = count_ngrams_and_contexts(training_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    assert result.totals == (len(training_texts), context_counts[()], vocab_size)

    def score_text(text, *model):
        estimates = (
            estimate_probabilities(token_ngrams, *model, vocab_size)
            for token_ngrams in extract_token_ngrams(text)
        )
        return sum(
            math.log10(result.weights[bucket][: len(probs)] @ probs)
            for bucket, probs in estimates
        )

    def build_expected_row(doc_id, text):
        unigram_counts = [
            counts[token_ngrams[0]] for token_ngrams in extract_token_ngrams(text)
        ]
        base_score = sum(
            math.log10((count + 1) / (context_counts[()] + vocab_size + 1))
            for count in unigram_counts
        )
        doc_counts, doc_context_counts = count_ngrams_and_contexts(
            [text] if doc_id % 3 else []
        )
        scores = score_text(text, counts, context_counts), score_text(
            text, counts - doc_counts, context_counts - doc_context_counts
        )
        return (
            doc_id,
            doc_id % 3 != 0,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            base_score,
            *scores,
        )

    assert_rows_equal(result.scores, [build_expected_row(*row) for row in rows])


def test_weights_nearly_maximize_leave_one_out_likelihood(scored):
    _, training_texts, result = scored
    (counts, context_counts), held_out_probs = count_ngrams_and_contexts(
        training_texts
    ), defaultdict(list)
    for text in training_texts:
        doc_counts, doc_context_counts = count_ngrams_and_contexts([text])
        leave_one_out_model = counts - doc_counts, context_counts - doc_context_counts
        for token_ngrams in extract_token_ngrams(text):
            bucket, probs = estimate_probabilities(
                token_ngrams, *leave_one_out_model, result.totals.distinct
            )
            held_out_probs[bucket].append(probs)

    assert len(held_out_probs) > 5 and np.allclose(result.weights.sum(axis=2), 1)
    for bucket, probs in held_out_probs.items():
        probs = np.array(probs)
        optimal_weights = fit_mixture_weights(probs, np.ones(len(probs)))
        learned_weights = result.weights[bucket][: probs.shape[1]]
        assert np.log(probs @ learned_weights).mean() == pytest.approx(
            np.log(probs @ optimal_weights).mean(), abs=0.02
        )


def test_expectation_maximization_recovers_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        components, components @ [0.25, 0.75] * 1e6
    ) == pytest.approx([0.25, 0.75], abs=1e-3)


def test_handles_empty_training_set_and_empty_corpus(corpus):
    untrained = score_documents(
        corpus(["a b", None]), lit(None).cast("boolean"), order=2
    )
    assert_rows_equal(
        untrained.scores,
        [(0, False, 3, 0, 0.0, 0.0, 0.0), (1, False, 1, 0, 0.0, 0.0, 0.0)],
    )
    assert score_documents(corpus([]), lit(True), order=1).scores.isEmpty()


@pytest.mark.parametrize("numbers", [[0], [1, 255, 256], [5, 2**40, 2**63 - 1]])
def test_integer_encodings_round_trip(numbers):
    assert decompress_ints(compress_ints(np.array(numbers))).tolist() == numbers
    encoded_rows = to_varints(
        np.array([300, *numbers]), np.array([0, 1, 2, len(numbers) + 1])
    )
    assert from_varints(encoded_rows[1:]).tolist() == numbers


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    doc_tokens = {
        row["doc_id"]: tokenize(row["text"]) for row in stored(data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in doc_tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in doc_tokens.keys() - held_out_ids
        for token in doc_tokens[doc_id]
    )
    total_tokens = counts.total()
    rows = collect_dicts(language_model_scores(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(doc_tokens)
    for row in rows:
        unigram_counts = np.array(
            [counts[token] for token in doc_tokens[row["doc_id"]]]
        )
        base_score = pytest.approx(
            np.log10((unigram_counts + 1) / (total_tokens + len(counts) + 1)).sum()
        )
        assert list(row.values())[1:6] == [
            row["doc_id"] in held_out_ids,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total_tokens,
            base_score,
        ]
    held_out_rows = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
