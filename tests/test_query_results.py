"""Tests that every query with a SQL spec matches the result of running that spec in DuckDB."""

import pytest

from starkiln.catalogue import folder_queries
from starkiln.specs import spec_path
from tests.support.results import (
    SOURCE_DIR_FIXTURES,
    assert_matches_sql_spec,
    running_ahead,
)

QUERIES = {
    name: query for name, query in folder_queries().items() if spec_path(query).exists()
}


@pytest.fixture(scope="module")
def results(request):
    with running_ahead(request, QUERIES) as futures:
        yield futures


@pytest.mark.parametrize("folder", SOURCE_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(name, folder, results, request):
    assert_matches_sql_spec(
        QUERIES[name], request.getfixturevalue(folder), *results[name, folder].result()
    )
