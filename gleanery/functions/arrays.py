"""Helpers for ordered array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    get,
    size,
    sort_array,
    struct,
    when,
)


def collect_ordered(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. The whole array must fit in a single row."""
    item = (col(value) if isinstance(value, str) else value).alias("item")
    return sort_array(collect_list(struct(struct(*order_by).alias("place"), item)))[
        "item"
    ]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return get(F.filter(items, predicate), 0)


def remove_path_cycles(path: Column) -> Column:
    """Remove cycles from an array of node ids by dropping each subpath that returns to an earlier node."""
    acyclic_path = aggregate(
        path,
        array().cast("array<bigint>"),
        lambda acc, node: when(
            array_contains(acc, node),
            F.slice(acc, 1, array_position(acc, node).cast("int")),
        ).otherwise(array_append(acc, node)),
    )
    return when(size(array_distinct(path)) == size(path), path).otherwise(acyclic_path)
