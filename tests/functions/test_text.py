import csv
import io
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gleanery.functions.arrays import remove_path_cycles
from gleanery.functions.text import (
    parse_csv_fields,
    map_codes_to_labels,
    contains_any_keyword,
    slugify,
    extract_terms,
    words,
)
from tests.support import evaluate_expression


def test_words_matches_python_str_split(spark):
    unicode_text = "x".join(
        chr(code) for code in range(sys.maxunicode // 8) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [unicode_text, "", " \t\n", "Hello, hello!"]
    assert evaluate_expression(spark, "t string", [*texts, None], words("t")) == [
        *(text.split() for text in texts),
        None,
    ]


def test_extract_terms_returns_lowercase_letter_sequences(spark):
    assert evaluate_expression(
        spark, "t string", ["Don't CAFÉ a b2b 누수_x"], extract_terms("t")
    ) == [["don", "café", "누수"]]


def test_keyword_matching_is_literal_and_ignores_only_ascii_case(spark):
    cases = {
        ("new 가람ev", None): True,
        (None, "up 5% (a.k.a.)"): True,
        ("CAFÉ", ""): False,
        ("CAFé", ""): True,
        ("가람", "EV"): False,
        ("5x (a-k-a-)", None): False,
        (None, None): False,
    }
    has_keyword = contains_any_keyword(
        ["title", "body"], ["가람EV", "5% (A.K.A.)", "café"]
    )
    assert evaluate_expression(
        spark, "title string, body string", cases, has_keyword
    ) == list(cases.values())
    assert evaluate_expression(
        spark, "title string", ["anything"], contains_any_keyword(["title"], [])
    ) == [False]


def test_slugify_replaces_separators_in_order(spark):
    cases = {
        "St.   Anne & Oak": "st-anne-oak",
        "A - B": "a-b",
        "Île Jr.": "île-jr-",
        "U.S.  Mint": "u-s--mint",
    }
    assert evaluate_expression(
        spark, "name string", cases, slugify(col("name"))
    ) == list(cases.values())


def test_unmapped_codes_get_default_label(spark):
    label = map_codes_to_labels(col("code"), {0: "zero", 2: "two"}, "other")
    assert evaluate_expression(spark, "code int", [0, 2, 7, None], label) == [
        "zero",
        "two",
        "other",
        "other",
    ]


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b,c', 'a,"b"c,d', 'a,b"c', '"']
    assert evaluate_expression(
        spark, "line string", lines, parse_csv_fields(col("line"))
    ) == [None] * len(lines)


def test_parse_csv_fields_handles_very_long_quoted_lines(spark):
    line = '"' + 'x""' * 50_000 + '"' + ",y" * 50_000
    assert evaluate_expression(
        spark, "line string", [line], parse_csv_fields(col("line"))
    ) == [['x"' * 50_000] + ["y"] * 50_000]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_expression(
            spark,
            "line string",
            buffer.getvalue().splitlines(),
            parse_csv_fields(col("line")),
        )
        == rows
    )


def test_remove_path_cycles(spark):
    paths = [[1, 2, 3], [1, 2, 3, 2, 4], [1, 2, 1, 3, 2, 3, 4], [5], None]
    expected = [[1, 2, 3], [1, 2, 4], [1, 3, 4], [5], None]
    assert (
        evaluate_expression(
            spark, "path array<bigint>", paths, remove_path_cycles(col("path"))
        )
        == expected
    )
