"""Declarative field extractors for HTML pages. Each has a Spark type, so together they define the output schema.

For example, ``every("li.comment", record(date=text("span.date"), link=attribute("a", "href")))`` declares an
``array<struct<date, link>>``. An empty selector refers to the current element. Values missing from a page are null.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from gleanery.operators.markup import Page, compile_selector

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INLINE_TAGS = frozenset({"a", "b", "em", "i", "span", "strong"})
MAX_SPAN = 1000

_WHITESPACE_PATTERN = re.compile(f"[{WHITESPACE}]+")
_SPAN_PATTERN = re.compile(r"\s*0*([1-9][0-9]{0,3})\s*")

TextStyle = Callable[[list[str]], str]


class Field(NamedTuple):
    read: Callable[[Page, int], Any]
    data_type: DataType


def verbatim(nodes: list[str]) -> str:
    """Text style: concatenate the text nodes unchanged."""
    return "".join(nodes)


def trimmed(nodes: list[str]) -> str:
    """Text style: strip leading and trailing whitespace."""
    return "".join(nodes).strip(WHITESPACE)


def collapsed(nodes: list[str]) -> str:
    """Text style: trim the text and collapse each run of whitespace to a single space."""
    return _WHITESPACE_PATTERN.sub(" ", trimmed(nodes))


def packed(nodes: list[str]) -> str:
    """Text style: trim each text node, then concatenate them without a separator."""
    return "".join([node.strip(WHITESPACE) for node in nodes])


def first(selector: str, field: Field) -> Field:
    """Extract ``field`` from the first matching element."""
    find = compile_selector(selector)
    read = field.read
    return Field(
        lambda page, scope: next((read(page, e) for e in find(page, scope)), None),
        field.data_type,
    )


def every(selector: str, field: Field, nested: bool = True) -> Field:
    """Extract ``field`` from every match in document order. If ``nested`` is false, skip matches inside other ones."""
    find = compile_selector(selector)
    read = field.read

    def read_all(page: Page, scope: int) -> list:
        matches = find(page, scope)
        return [
            read(page, element)
            for element in (matches if nested else _iter_outermost(page, matches))
        ]

    return Field(read_all, ArrayType(field.data_type))


def record(**fields: Field) -> Field:
    """Extract several fields from the same element as a struct."""
    readers = [field.read for field in fields.values()]
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    return Field(
        lambda page, scope: tuple([read(page, scope) for read in readers]), data_type
    )


def visible_text(selector: str = "", skip_tags: Iterable[str] = ("aside",)) -> Field:
    """Extract the visible text with whitespace collapsed, omitting elements in ``skip_tags`` and replacing each
    non-inline tag with a space."""

    def read(page: Page, scope: int) -> str:
        fragments = [page.text_after(scope)] if page.ends[scope] > scope else []
        pos = scope + 1
        while pos < page.ends[scope]:
            if page.tags[pos] and page.tags[pos].lstrip("/") not in INLINE_TAGS:
                fragments.append(" ")
            if page.tags[pos] in skip_tags and page.ends[pos] > pos:
                pos = page.ends[pos]
            else:
                fragments.append(page.text_after(pos))
                pos += 1
        return collapsed(fragments)

    return _scope_to_selector(selector, Field(read, StringType()))


def text(selector: str = "", style: TextStyle = packed) -> Field:
    return _scope_to_selector(
        selector,
        Field(lambda page, element: style(page.text_nodes(element)), StringType()),
    )


def attribute(selector: str, name: str) -> Field:
    return _scope_to_selector(
        selector,
        Field(
            lambda page, element: page.attribute(element, name.lower()), StringType()
        ),
    )


def script(selector: str = "") -> Field:
    """Extract the raw, undecoded content of a script element."""
    return _scope_to_selector(
        selector, Field(lambda page, element: page.scripts[element], StringType())
    )


def has_element(selector: str) -> Field:
    find = compile_selector(selector)
    return Field(lambda page, scope: any(find(page, scope)), BooleanType())


def table_grid(style: TextStyle = collapsed) -> Field:
    """Extract a table's top-level rows as arrays of ``(is_header, text)``, expanding ``rowspan`` and ``colspan``.

    A cell is repeated at every position it spans. Where spans overlap, the earlier cell takes precedence. Positions
    not covered by any cell are null.
    """
    find_rows = compile_selector("tr")

    def read(page: Page, table: int) -> list[list]:
        rows = list(_iter_outermost(page, find_rows(page, table)))
        grid = [{} for _ in rows]
        for row_idx, row in enumerate(rows):
            col_idx = 0
            for cell in _iter_outermost(
                page,
                [e for e in range(row, page.ends[row]) if page.tags[e] in ("td", "th")],
            ):
                while col_idx in grid[row_idx]:
                    col_idx += 1
                value = grid[row_idx][col_idx] = (
                    page.tags[cell] == "th",
                    style(page.text_nodes(cell)),
                )
                rowspan = page.attribute(cell, "rowspan")
                colspan = page.attribute(cell, "colspan")
                if rowspan or colspan:
                    for grid_row, column in product(
                        grid[row_idx : row_idx + _parse_span(rowspan)],
                        range(col_idx, col_idx + _parse_span(colspan)),
                    ):
                        grid_row.setdefault(column, value)
        return [
            [grid_row.get(column) for column in range(max(grid_row, default=-1) + 1)]
            for grid_row in grid
        ]

    cell_type = StructType(
        [StructField("is_header", BooleanType()), StructField("text", StringType())]
    )
    return Field(read, ArrayType(ArrayType(cell_type)))


def _scope_to_selector(selector: str, field: Field) -> Field:
    return first(selector, field) if selector else field


def _parse_span(value: str | None) -> int:
    match = _SPAN_PATTERN.fullmatch(value or "")
    return int(match[1]) if match and int(match[1]) <= MAX_SPAN else 1


def _iter_outermost(page: Page, elements: Iterable[int]) -> Iterator[int]:
    end = 0
    for element in elements:
        if element >= end:
            yield element
            end = page.ends[element]
