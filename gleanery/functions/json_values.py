"""Strict parsing of JSON from external sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    schema_of_variant,
    size,
    when,
)

from gleanery.functions.arrays import find_first

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strictly(text: Column, schema: str) -> Column:
    """Parse ``text`` as ``schema``, returning null unless the entire text is valid JSON that matches the schema.

    ``from_json`` alone returns partial results for truncated documents and ignores anything after the first value.
    To detect both, the text is wrapped in an array that must have exactly one element, followed by a sentinel field.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"whole":true}'))
    parsed = array(
        from_json(
            wrapped,
            f"values array<{schema}>, whole boolean, damage string",
            _STRICT_JSON_OPTIONS,
        )
    )
    valid_record = find_first(
        parsed, lambda x: x["whole"] & x["damage"].isNull() & (size(x["values"]) == 1)
    )
    return valid_record["values"][0]


def json_string(value: Column) -> Column:
    """Cast a ``variant`` to string if it holds a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Cast a ``variant`` to double if it holds a JSON number; otherwise return null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.cast("double")
    )
