"""Helpers for order-insensitive row comparison and for computing expected results with DuckDB."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from starkiln.sources.schemas import SOURCE_SCHEMAS
from starkiln.specs import with_definitions

Rows = DataFrame | Iterable[Sequence]


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates floating-point rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left!r:.400} instead of {right!r:.400}"


def query_duckdb(source_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against the source tables in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def expected_rows(source_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a statement that may use the library's shared SQL definitions, such as `kept_reviews`."""
    return query_duckdb(source_dir, with_definitions(statement))[1]
