"""Test helpers for comparing query results and reading job output."""

import csv
import json
import math
import os
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from gleanery.registry import get_equivalent_sql
from gleanery.scratch import checkpoint
from gleanery.sources.landing import SCHEMAS, get_table_path

_fetch_ids = count(1)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(record.values()) for record in collect_dicts(df)]


def stored(data_dir, table):
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def with_row_numbers(rows, column="row_no"):
    return [{column: number, **row} for number, row in enumerate(rows, 1)]


def make_fetch(site, url, html, timestamp="2024-01-01T00:00", fetch_id=None):
    """Build a ``crawl_pages`` row. By default, ``fetch_id`` auto-increments with each call."""
    fetched_at = datetime.fromisoformat(timestamp)
    return {
        "fetch_id": fetch_id or next(_fetch_ids),
        "site": site,
        "url": url,
        "fetched_at": fetched_at,
        "html": html,
    }


def evaluate_expression(spark, schema, inputs, expression):
    """Evaluate ``expression`` for each input, in order. Each input is a row tuple or a single column value."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in collect_tuples(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(df, expected):
    """Assert that rows match in any order. Expected rows are tuples, or dicts with at least the columns of ``df``."""
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual_rows = collect_tuples(df)
    for got, want in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def prefetch_query_results(spark, data_dir, queries):
    """Run queries concurrently in the background and yield a function that returns a result by name. For fixtures."""

    def run_query(name):
        return checkpoint(assert_scalable_plan(queries[name](spark, data_dir)))

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in queries}
    yield lambda name: (
        run_query(name) if futures[name].cancel() else futures[name].result()
    )
    pool.shutdown(cancel_futures=True)


def assert_query_matches_sql(spark, query, data_dir):
    assert_result_matches_sql(
        query(spark, data_dir), get_equivalent_sql(query), data_dir
    )


def assert_result_matches_sql(result, statement, data_dir):
    connection = duckdb.connect()
    # Copy the tables into DuckDB so it does not rely on Parquet statistics, which do not account for NaN.
    for name in (name for name in SCHEMAS if name in statement):
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{get_table_path(data_dir, name)}'"
        )
    expected = connection.sql(statement)
    assert result.columns == list(expected.columns)
    assert_rows_equal(result, expected.fetchall())


def assert_scalable_plan(df):
    """Assert that the physical plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    return df


def list_part_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def corrupt_file(path):
    """Zero out a file but preserve its size and timestamps, so only a job that reads it detects the corruption."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_output_lines(folder):
    return [
        line
        for part in list_part_files(folder)
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_json(folder):
    return [json.loads(line) for line in read_output_lines(folder)]


def read_output_csv(folder):
    csv.field_size_limit(1 << 30)
    rows = []
    for part in list_part_files(folder):
        with open(part, encoding="utf-8-sig", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df):
    """Run the query and return the total size of its shuffled data in bytes."""

    def sum_shuffle_bytes(plan):
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(plan.plan())
        node_bytes = (
            plan.metrics().apply("dataSize").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
