import pytest

from gleanery.plans.sentiment import queries
from tests.support import (
    assert_rows_equal,
    with_row_numbers,
    collect_tuples,
    read_output_json,
    read_output_lines,
)


def tweets(*rows):
    """Build numbered tweet rows. All tweets in this module are synthetic."""
    return with_row_numbers(
        [dict(zip(("sentiment", "tweet_id", "tweet_text"), row)) for row in rows]
    )


@pytest.fixture(scope="module")
def tables(land):
    texts = [
        'first\r"line", \\',
        " Café\xa0CAFÉ &amp; the\n",
        "",
        None,
        "don't 4u",
        "don't 4u",
    ]
    return land(
        tweets=tweets(
            *[(code, None, text) for code in (0, 2, 4, 7, None) for text in texts]
        )
    )


def test_unknown_codes_count_as_positive(spark, tables, tmp_path):
    queries.sentiment_counts(spark, tables, str(tmp_path))
    assert read_output_lines(tmp_path / "sentiment_counts") == [
        "negative\t6",
        "neutral\t6",
        "positive\t18",
    ]


def test_characters_outside_latin_1_become_question_marks(spark, land):
    assert_rows_equal(
        queries.tweet_csv_ingest(spark, land(tweets=tweets((4, 1, "é 누 🚗")))),
        [(4, "é ? ?")],
    )


def test_held_out_labels_do_not_leak_into_scores(spark, land, tmp_path):
    training = [
        (4, 1, "lovely day"),
        (4, None, "lovely"),
        (0, 2, "awful day"),
        (2, 3, "awful"),
    ] * 10

    def score_held_out(pos_label, neg_label):
        held_out = [
            (pos_label, 5, "lovely"),
            (pos_label, 10, "lovely"),
            (neg_label, 0, "awful"),
            (neg_label, 15, None),
            (pos_label, -5, "unseen"),
        ]
        result = queries.sentiment_classifier(
            spark, land(tweets=tweets(*training, *held_out)), str(tmp_path)
        )
        return [
            score
            for (score,) in collect_tuples(result.orderBy("row_no").select("score"))
        ]

    assert score_held_out(0, 4) == (scores := score_held_out(4, 0))
    assert scores[0] == scores[1] > 2 / 3 > 0.5 > scores[2]
    assert scores[3:] == pytest.approx([2 / 3, 2 / 3], abs=1e-4)
    assert read_output_json(tmp_path / "accuracy") == [{"held_out": 5, "accuracy": 0.8}]


def test_term_seen_once_has_small_effect_on_score(spark, land):
    tables = land(tweets=tweets((4, 1, "lovely"), (0, 2, "awful"), (0, 5, "awful")))
    assert 0.4 < queries.sentiment_classifier(spark, tables).first()["score"] < 0.5


def test_predicts_minority_class_despite_common_words(spark, land):
    common_words = "some words that every tweet has"
    training = [(4, 1, f"lovely {common_words}")] * 90 + [
        (0, 1, f"awful {common_words}")
    ] * 10
    tables = land(tweets=tweets(*training, (0, 5, f"awful {common_words}")))
    assert_rows_equal(
        queries.sentiment_classifier(spark, tables).select("predicted"), [(0,)]
    )


def test_score_defaults_to_half_with_single_class_training_data(spark, land):
    tables = land(tweets=tweets((0, 1, "awful"), (0, 5, "awful")))
    assert_rows_equal(queries.sentiment_classifier(spark, tables), [(2, 0, 0.5, 4)])
