"""Tests that the summary view persists beyond the job that created it and reflects reloads."""

import pytest

from starkiln.cli import main
from starkiln.plans.load import full_refresh
from starkiln.plans.queries import warehouse_lasting_catalog
from starkiln.sources.stores import CatalogStore, FolderStore
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.views import SUMMARY_VIEW
from tests.support.compare import assert_same_rows
from tests.support.tables import make_valid_tables, make_review, write_sources

TOTAL_REVIEWS_QUERY = f"SELECT state, total_reviews FROM {SUMMARY_VIEW}"


@pytest.fixture
def with_a_late_review():
    return make_valid_tables() | {
        "reviews": [
            *make_valid_tables()["reviews"],
            make_review("late", loaded_at="2023-10-01", useful=3),
        ]
    }


def test_cli_view_query_reflects_reload(
    spark, clean, sources_of, with_a_late_review, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    definition_mtimes = set()
    for sources, total in ((clean, 3), (sources_of(**with_a_late_review), 5)):
        full_refresh(sources, FolderStore(spark, str(warehouse_dir)))
        definition_mtimes.add(
            (warehouse_dir / "_views" / f"{SUMMARY_VIEW}.sql").stat().st_mtime_ns
        )
        spark.catalog.dropTempView(SUMMARY_VIEW)
        main(
            [
                "sql",
                TOTAL_REVIEWS_QUERY,
                "--warehouse",
                str(warehouse_dir),
                "--output",
                f"{tmp_path}/{total}",
            ]
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{total}"), [("VQ", total), ("KZ", 1)]
        )
    assert len(definition_mtimes) == 1


def test_catalog_persists_view_for_sql_queries(
    spark, clean, sources_of, with_a_late_review
):
    spark.sql("CREATE DATABASE lasting")
    for sources, total in ((clean, 3), (sources_of(**with_a_late_review), 5)):
        full_refresh(sources, CatalogStore(spark, "lasting"))
        reader_session = spark.newSession()
        reader_session.sql("USE lasting")
        assert_same_rows(
            reader_session.sql(TOTAL_REVIEWS_QUERY), [("VQ", total), ("KZ", 1)]
        )


def test_new_sessions_resolve_all_tables_and_view_after_each_load(
    spark, with_a_late_review, tmp_path
):
    def build_expected_rows(
        load_number, review_count, review_votes, fact_votes, weighted_review_count
    ):
        overrides = {
            "review": (review_count, review_votes),
            "tendency": (3, fact_votes),
        }
        table_rows = [
            (load_number, name, "table", *overrides.get(name, (3, None)))
            for name in TABLES
        ]
        return [
            *table_rows,
            (load_number, SUMMARY_VIEW, "view", 2, weighted_review_count),
        ]

    result_df = warehouse_lasting_catalog(
        spark, write_sources(tmp_path, **with_a_late_review)
    )
    assert_same_rows(
        result_df,
        build_expected_rows(1, 3, 5, 8, 4) + build_expected_rows(2, 4, 8, 20, 6),
    )
