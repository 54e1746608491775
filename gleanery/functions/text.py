"""Text tokenization, keyword matching and label mapping."""

import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
TERM_PATTERN = r"\p{L}{2,}"

# Separators that slugify replaces with a single hyphen, in order of replacement.
SLUG_SEPARATORS = (".   ", ". ", ".", " & ", " - ", " ")

_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def words(text: Column | str) -> Column:
    """Split text on Unicode whitespace and the separators U+001C to U+001F, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract lowercased runs of at least two Unicode letters."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any_keyword(columns: Sequence[str], keywords: Sequence[str]) -> Column:
    """Check whether any column contains any literal keyword, ignoring ASCII case only. Never returns null."""
    conditions = [
        _contains(col(column), keyword) for column in columns for keyword in keywords
    ]
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def _contains(text: Column, keyword: str) -> Column:
    if re.search("[A-Za-z]", keyword):
        return text.rlike("(?i)" + re.escape(keyword))
    return text.contains(keyword)


def slugify(name: Column) -> Column:
    """Convert a place name to a URL slug: ``St. Anne & Oak`` becomes ``st-anne-oak``."""
    for separator in SLUG_SEPARATORS:
        name = replace(name, lit(separator), lit("-"))
    return lower(name)


def map_codes_to_labels(
    code: Column, labels: Mapping[int | str, str], default: str | None = None
) -> Column:
    """Map a code to its label. Unmapped codes and nulls get ``default``."""
    cases = [when(code == value, label) for value, label in labels.items()]
    return coalesce(*cases, lit(default).cast("string"))


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage returns left by CRLF line endings."""
    return when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)


def parse_csv_fields(line: Column) -> Column:
    """Split one CSV line into fields (double quotes, escaped by doubling), or return null if its quoting is malformed.

    ``from_csv`` cannot do this: it neither reports a line's field count nor rejects an unclosed quote.
    """

    def unquote(field: Column) -> Column:
        return replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(
        rf"^(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(raw_fields, unquote)
    )
