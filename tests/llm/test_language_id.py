import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from gleanery.llm.language_id import (
    compute_containment_scores,
    filter_identified_documents,
    detect_language,
    train_language_filters,
)
from gleanery.llm.queries import document_languages
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    evaluate_expression,
    collect_dicts,
    stored,
    collect_tuples,
)

# Synthetic languages with different alphabets. There are more than eight, so the language bitmask needs two bytes.
ALPHABETS = dict(
    zip(
        "ABCDEFGHIJ",
        [
            "abcd",
            "cdef",
            "ghij",
            "klmn",
            "opqr",
            "stuv",
            "äöüß",
            "αβγδ",
            "жзий",
            "누수소음",
        ],
    )
)


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(1, 7)))
        for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(language, generate_text(language, 3000)) for language in ALPHABETS]
    rows += [
        ("A", generate_text("C", 40)),
        ("A", None),
        ("A", ""),
        (None, "wxyz wxyz"),
        ("digits", "12 34"),
        rows[0],
    ]
    return train_language_filters(create_labelled_df(spark, rows))


def test_identifies_unseen_texts_despite_mixed_language_training_data(spark, filters):
    texts = [
        generate_text(language, 30, seed=1).title() + " 42!" for language in ALPHABETS
    ]
    predictions = evaluate_expression(
        spark, "text string", texts, detect_language(spark, filters)
    )
    assert [pred["lang"] for pred in predictions] == list(ALPHABETS) and min(
        pred["score"] for pred in predictions
    ) > 0.7
    assert (
        compute_containment_scores(pa.array([generate_text("C", 30, seed=1)]), filters)[
            0, filters.languages.index("A")
        ]
        < 0.1
    )


def test_detect_language_handles_edge_case_texts(spark, filters):
    long_text = generate_text("C", 20_000) + " " + generate_text("D", 200_000)
    predictions = evaluate_expression(
        spark,
        "text string",
        [None, "", " 12 + ́", "wxyz", long_text],
        detect_language(spark, filters),
    )
    assert [tuple(pred.values()) for pred in predictions[:4]] == [("und", 0.0)] * 3 + [
        ("A", 0.0)
    ]
    assert predictions[4]["lang"] == "D" and 0.8 < predictions[4]["score"] < 0.92


def test_scores_correct_for_filter_false_positive_rate(spark):
    def generate_random_text(alphabet, num_words):
        rng = random.Random(0)
        return " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(num_words))

    rows = [("wide", generate_random_text("abcdefghijklm", 150)), ("narrow", "ж")]
    filters = train_language_filters(
        create_labelled_df(spark, rows), sizes=(2, 4, 5), slots=4001
    )
    assert (
        filters.languages == ("wide", "narrow")
        and filters.false_positive_rates[0] > 0.4
    )
    foreign_text = generate_random_text(
        [chr(code_point) for code_point in range(0xAC00, 0xAE00)], 3000
    )
    assert compute_containment_scores(pa.array([foreign_text, rows[0][1]]), filters)[
        :, 0
    ] == pytest.approx([0, 1], abs=0.02)


def test_filter_drops_unidentified_documents_and_preserves_columns(spark, filters):
    rows = [
        ("B", generate_text("C", 9)),
        (None, generate_text("D", 9)),
        (None, generate_text("D", 9)),
        ("A", "wxyz"),
        ("A", "7"),
        ("A", None),
    ]
    docs_df = create_labelled_df(spark, rows)
    identified_df = filter_identified_documents(docs_df, filters)
    assert identified_df.columns == docs_df.columns
    assert collect_tuples(identified_df.select("lang", "found")) == [
        ("B", "clash"),
        ("D", "clash"),
        ("D", "clash"),
    ]
    assert filter_identified_documents(docs_df.limit(0), filters).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    empty_filters = train_language_filters(create_labelled_df(spark, []))
    assert evaluate_expression(
        spark, "text string", ["abc"], detect_language(spark, empty_filters)
    ) == [{"lang": "und", "score": 0.0}]
    assert (
        filter_identified_documents(
            create_labelled_df(spark, [(None, "abc"), (None, "1")]), empty_filters
        ).count()
        == 1
    )


def extract_ngrams(text):
    words = regex.findall(r"[\p{L}\p{M}]+", text.lower())
    multichar_ngrams = (
        f" {word} "[start : start + size]
        for word in words
        for size in (3, 4, 5)
        for start in range(len(word) + 3 - size)
    )
    return [*"".join(words), *multichar_ngrams]


def test_predictions_match_exact_ngram_sets_and_ignore_held_out_labels(spark, land):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    rng = random.Random(0)
    counts = defaultdict(Counter)
    rows = []
    for doc_id in range(200):
        primary_lang, secondary_lang = rng.sample("ABCH", 2)
        text = f"{generate_text(primary_lang, 40, doc_id).title()}, 12-{generate_text(secondary_lang, rng.randrange(20), doc_id)}"
        # Mislabel held-out documents so that any leakage into training would change every filter.
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "wrong" if is_held_out(doc_id) else primary_lang,
            }
        )
        counts[primary_lang].update([] if is_held_out(doc_id) else extract_ngrams(text))

    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    max_freqs = {
        ngram: max(counts[lang][ngram] / totals[lang] for lang in counts)
        for lang_counts in counts.values()
        for ngram in lang_counts
    }
    ngram_sets = {
        lang: {
            ngram
            for ngram in lang_counts
            if 4 * lang_counts[ngram] / totals[lang] >= max_freqs[ngram]
        }
        for lang, lang_counts in counts.items()
    }
    expected = []
    for row in rows:
        ngrams = extract_ngrams(row["text"])
        hits, _, lang = max(
            (sum(ngram in ngram_sets[lang] for ngram in ngrams), totals[lang], lang)
            for lang in ngram_sets
        )
        expected.append(
            (row["doc_id"], is_held_out(row["doc_id"]), lang, hits / len(ngrams))
        )
    predictions_df = document_languages(spark, land(documents=rows))
    assert_rows_equal(predictions_df.drop("score"), [row[:3] for row in expected])
    assert [row[3] for row in sorted(collect_tuples(predictions_df))] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["text"] and row["lang"]
        for row in stored(data_dir, "documents")
    }
    rows = collect_dicts(document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and labels[row["doc_id"]]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.97
    )
