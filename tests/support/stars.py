"""Helpers for comparing the contents of star schema warehouses."""

from collections.abc import Mapping

from starkiln.session import run_concurrently
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.star import Star
from tests.support.compare import assert_same_rows, to_sorted_tuples


def collect_star_tables(star: Star) -> dict[str, list[tuple]]:
    return run_concurrently(
        star.spark, lambda name: to_sorted_tuples(star.table(name)), TABLES
    )


def round_to_four_decimals(
    rows_by_table: Mapping[str, list[tuple]],
) -> dict[str, list[tuple]]:
    def round_row(row: tuple) -> tuple:
        return tuple(
            round(value, 4) if isinstance(value, float) else value for value in row
        )

    return {
        name: [round_row(row) for row in rows] for name, rows in rows_by_table.items()
    }


def assert_star_matches(star: Star, expected: Mapping[str, list[tuple]]) -> None:
    actual = collect_star_tables(star)
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)
