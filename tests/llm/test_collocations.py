import random
import re
from collections import Counter, defaultdict

import pytest

from gleanery.llm.collocations import top_collocations, score_collocations
from gleanery.llm.packed_counters import unpack_counters
from gleanery.llm.phrase_counts import PhraseCounts, count_phrases
from gleanery.llm.queries import phrase_collocations
from gleanery.scratch import IterationStateTable
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_query_matches_sql,
    assert_rows_equal,
    assert_scalable_plan,
    collect_dicts,
)


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def brute_force_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[start:] for start in range(size)))
                )
    return counts


def brute_force_collocations(counts, min_count):
    for lang, freqs in counts.items():
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates, rows = {
            " ".join(words): words
            for words in freqs
            if len(words) > 1 and freqs[words] >= min_count
        }, []
        for phrase, words in candidates.items():
            freq = freqs[words]
            superphrase_freqs = [
                freqs[other_words]
                for other, other_words in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            score, split = min(
                (10**6 * freq * freq // (freqs[words[:k]] * freqs[words[k:]]), k)
                for k in range(1, len(words))
            )
            if 2 * max(superphrase_freqs, default=0) < freq:
                rows.append(
                    (
                        phrase,
                        freq,
                        freqs[words[:split]],
                        freqs[words[split:]],
                        total_words,
                        score,
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows, 1))


@pytest.mark.parametrize(
    "max_words, division",
    [
        (3, {"block_bytes": 300}),
        (4, {"shards": 2, "block_bytes": 300, "schedule_cells": 256}),
        (2, {"shards": 1}),
    ],
)
def test_counts_and_scores_match_brute_force(spark, max_words, division):
    rng = random.Random(0)
    tokens = [
        *"aAbcdéÉ🙂\uffee\xa0\x00",
        "New York City",
        "ad hoc",
        *(f"w{n}" for n in range(60)),
        *".;\n\v\r?",
    ]
    weights = [
        1 / (rank + 1) if rank < len(tokens) - 6 else 0.04
        for rank in range(len(tokens))
    ]
    texts = [
        rng.choice([" ", "\t "]).join(rng.choices(tokens, weights, k=rng.randrange(60)))
        for _ in range(150)
    ]
    rows = [(rng.choice(["x", "x", "", None, "und"]), text) for text in texts]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("long", "la " * 300_000 + "end"),
        ("silent", "..."),
    ]
    counts = count_phrases(create_labelled_df(spark, rows), 3, max_words, **division)
    expected_counts = brute_force_counts(rows, max_words)
    expected_phrases = [
        (lang, " ".join(words), len(words), n)
        for lang, freqs in expected_counts.items()
        for words, n in freqs.items()
    ]
    assert_rows_equal(counts.phrases, [row for row in expected_phrases if row[-1] >= 3])
    ranked_df = assert_scalable_plan(top_collocations(score_collocations(counts), 100))
    assert_rows_equal(
        ranked_df,
        [row for row in brute_force_collocations(expected_counts, 3) if row[1] <= 100],
    )


def test_phrase_lengths_are_pipelined_and_require_both_subphrases_to_be_frequent(
    spark, monkeypatch
):
    snapshots = []
    original_save = IterationStateTable.save

    def save_and_record(table, df):
        saved_df = original_save(table, df)
        snapshots.append(collect_dicts(unpack_counters(saved_df)))
        return saved_df

    monkeypatch.setattr(IterationStateTable, "save", save_and_record)
    rows = [("x", f"{'very ' * 3000}. one two three rare{i}") for i in range(60)]
    count_phrases(
        create_labelled_df(spark, rows), min_count=2, shards=3, block_bytes=100
    )
    active_sizes = [
        {row["size"] for row in snapshot if row["last_stop"] >= iteration}
        for iteration, snapshot in enumerate(snapshots)
    ]
    assert active_sizes == [{1}, {1, 2}, {1, 2, 3}, {2, 3}, {3}]
    assert max(sum(row["size"] > 1 for row in snapshot) for snapshot in snapshots) == 5
    assert sorted(row["n"] for row in snapshots[-1])[:6] == [60] * 6


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15 + 1
    phrase_counts = {
        "x": large_count,
        "y": large_count + 1,
        "x y": large_count,
        "p": 3001,
        "q": 9000,
        "r": 3000,
        "p q": 3000,
        "q r": 3000,
        "p q r": 10,
    }
    rows = [
        ("en", phrase, len(phrase.split()), n) for phrase, n in phrase_counts.items()
    ]
    phrases_df = spark.createDataFrame(
        rows, "lang string, phrase string, size int, n bigint"
    )
    scored_df = score_collocations(
        PhraseCounts(phrases_df, spark.sql("SELECT 'en' AS lang, 7L AS words"))
    )
    expected = [
        ("en", "x y", large_count, large_count, large_count + 1, 7, 999_999),
        ("en", "p q r", 10, 3001, 3000, 7, 11),
    ]
    assert_rows_equal(scored_df.where("phrase IN ('x y', 'p q r')"), expected)


def test_empty_input_produces_no_collocations(spark):
    assert (
        top_collocations(
            score_collocations(count_phrases(create_labelled_df(spark, []))), 5
        ).collect()
        == []
    )


def test_phrase_collocations_match_sql_on_full_table(spark, data_dir):
    assert_query_matches_sql(spark, phrase_collocations, data_dir)
