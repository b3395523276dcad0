"""Helpers for precomputing query results concurrently and validating them against their SQL specs."""

import contextlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import Row

from starkiln.specs import spec_sql
from tests.support.compare import query_duckdb, assert_same_rows
from tests.support.sessions import without_broadcasts

# Fixtures that provide a directory of source tables.
SOURCE_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")

# The SQL specs cannot express these surrogate keys. Separate tests check that they are unique, stable and consistent.
SURROGATE_IDS = {
    "category_id",
    "service_id",
    "accessibility_id",
    "restaurant_id",
    "checkin_id",
}


@contextlib.contextmanager
def running_ahead(
    request: pytest.FixtureRequest, queries: Mapping[str, Callable]
) -> Iterator[dict[tuple, Future]]:
    """Submit the query for each selected test in the module and yield the futures, keyed by `(name, folder)`.

    Queries run concurrently because a single one leaves most cores idle. The edge-case tables run with
    broadcasts disabled, so they get the same salted join plans as large tables.
    """
    spark = request.getfixturevalue("spark")
    paths = {folder: request.getfixturevalue(folder) for folder in SOURCE_DIR_FIXTURES}

    def run_query(name: str, folder: str) -> tuple[list[str], list[Row]]:
        session = (
            without_broadcasts(spark) if folder == "awkward_dir" else spark.newSession()
        )
        result_df = queries[name](session, paths[folder])
        return result_df.columns, result_df.collect()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            (case["name"], case["folder"]): pool.submit(run_query, **case)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def assert_matches_sql_spec(
    query: Callable, source_dir: str, columns: list[str], rows: list[Row]
) -> None:
    spec_columns, expected = query_duckdb(source_dir, spec_sql(query))
    assert [
        column for column in columns if column not in SURROGATE_IDS
    ] == spec_columns, f"{columns} instead of {spec_columns}"
    assert_same_rows(
        [[row[column] for column in spec_columns] for row in rows], expected
    )
