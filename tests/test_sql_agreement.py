"""Check that each query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import pytest

from gleanery.registry import get_all_queries, get_equivalent_sql
from tests.support import assert_result_matches_sql, prefetch_query_results

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def run(spark, data_dir):
    yield from prefetch_query_results(spark, data_dir, QUERIES_WITH_SQL)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(run, data_dir, name):
    assert_result_matches_sql(
        run(name), get_equivalent_sql(QUERIES_WITH_SQL[name]), data_dir
    )
