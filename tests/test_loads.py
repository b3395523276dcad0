"""Tests for full loads: overwriting tables, resuming after failure and validating before publishing."""

import json
from pathlib import Path

import pytest

from starkiln.plans import landing, load, publish
from starkiln.sources.schemas import SchemaMismatchError
from starkiln.sources.stores import CatalogStore, FolderStore
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.layout import BUCKET_COLUMNS, LISTING_TABLES, TABLES
from starkiln.warehouse.star import StoredStar
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.sessions import get_query_plan
from tests.support.stars import assert_star_matches
from tests.support.tables import (
    make_valid_tables,
    make_elite_years,
    make_dataframe,
    make_listing,
    make_review,
)


class SimulatedFailure(Exception):
    pass


class FailingReviewStore(FolderStore):
    """Store that simulates a killed job by failing after a partial write of the review table."""

    def write(self, name, df):
        if name == "review":
            super().write(name, df.limit(1))
            raise SimulatedFailure
        return super().write(name, df)


def get_file_mtimes(directory: Path, pattern: str = "**/*") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.glob(pattern)}


def make_invalid_tables() -> dict[str, list[dict]]:
    tables = make_valid_tables()
    tables["businesses"].append(make_listing("wide", address="x" * 4001))
    tables["elite_years"] += [
        *make_elite_years("bob", 2021, 2021, None),
        *make_elite_years("deleted", 2020),
    ]
    tables["reviews"] += [
        make_review("orphan", user_id="deleted", business_id="unknown"),
        make_review("r5", business_id="wide"),
    ]
    return tables


def test_full_refresh_from_json_lines_overwrites_all_tables(
    spark, awkward, clean, clean_contents, tmp_path
):
    target = FolderStore(spark, str(tmp_path / "warehouse"))
    load.full_refresh(awkward, target)
    json_path = tmp_path / "businesses.json"
    json_path.write_text("\n".join(map(json.dumps, make_valid_tables()["businesses"])))
    summary = load.full_refresh(
        clean.with_json_lines(businesses=str(json_path)), target
    )

    assert_same_rows(
        summary, [(name, 3, len(columns)) for name, columns in TABLES.items()]
    )
    assert_star_matches(StoredStar(target), clean_contents)
    assert to_sorted_tuples(target.read("service").select("outdoor_seating")) == [
        (0,),
        (0,),
        (1,),
    ]
    assert (4.3333,) in to_sorted_tuples(
        target.read("tendency").select("average_stars")
    )


def test_interrupted_load_resumes_without_rewriting_completed_tables(
    spark, clean, clean_contents, tmp_path
):
    def run_load(store_cls):
        journal = VersionedStore(spark, str(tmp_path / "journal"))
        return load.resumable_load(
            clean, store_cls(spark, str(tmp_path)), "monday", journal
        )

    with pytest.raises(SimulatedFailure):
        run_load(FailingReviewStore)
    listing_mtimes = [
        get_file_mtimes(tmp_path, f"{name}.parquet/*") for name in LISTING_TABLES
    ]
    summary = to_sorted_tuples(run_load(FolderStore))

    assert_same_rows(
        summary, [(name, 3, 1 if name in LISTING_TABLES else 2) for name in TABLES]
    )
    assert [
        get_file_mtimes(tmp_path, f"{name}.parquet/*") for name in LISTING_TABLES
    ] == listing_mtimes
    assert_star_matches(StoredStar(FolderStore(spark, str(tmp_path))), clean_contents)

    all_mtimes = get_file_mtimes(tmp_path)
    assert to_sorted_tuples(run_load(FolderStore)) == summary
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_blocked_publish_keeps_previous_release_and_records_violations(
    spark, clean, clean_contents, sources_of, tmp_path
):
    root = str(tmp_path)
    assert_same_rows(
        publish.validated_publish(clean, root), [(name, 3, 0, True) for name in TABLES]
    )
    blocked_summary = publish.validated_publish(
        sources_of(**make_invalid_tables()), root
    ).collect()

    assert not any(row.published for row in blocked_summary)
    assert_star_matches(StoredStar(VersionedStore(spark, root)), clean_contents)
    invalid_df = publish.get_quarantine_store(spark, root).read(publish.BAD_ROWS_TABLE)
    expected = [
        ("business", ["WIDTH_ADDRESS"]),
        *[("elite", ["PK_ELITE"])] * 4,
        ("review", ["FK1_REVIEW", "FK2_REVIEW"]),
    ]
    assert_same_rows(invalid_df.select("table_name", "broken_rules"), expected)
    assert (
        json.loads(invalid_df.filter("table_name = 'business'").first().record)[
            "address"
        ]
        == "x" * 4001
    )


def test_parts_from_blocked_first_publish_are_listed_as_unused(
    spark, sources_of, tmp_path
):
    publish.validated_publish(sources_of(**make_invalid_tables()), str(tmp_path))
    unused_paths = VersionedStore(spark, str(tmp_path)).unused_parts()
    assert [Path(path).parent.name for path in unused_paths] == sorted(TABLES)


def test_repaired_publish_succeeds_and_records_rejected_rows(
    spark, clean_contents, sources_of, tmp_path
):
    root = str(tmp_path)
    publish.repaired_publish(sources_of(**make_invalid_tables()), root)

    assert_star_matches(StoredStar(VersionedStore(spark, root)), clean_contents)
    expected = [
        ("businesses", "too_wide", 1),
        ("elite_years", "repeated", 2),
        ("elite_years", "no_year", 1),
        ("elite_years", "no_account", 1),
        *[("reviews", "no_business", 1)] * 2,
    ]
    assert_same_rows(
        publish.get_quarantine_store(spark, root)
        .read(publish.REJECTED_ROWS_TABLE)
        .drop("record"),
        expected,
    )


def test_rows_exceeding_column_width_are_quarantined(spark, tmp_path):
    target = FolderStore(spark, str(tmp_path))
    stored_df = publish.publish_in_storage_types(
        make_dataframe(spark, "text string", [[""], ["x" * 4001]]), target, "notes"
    )
    assert to_sorted_tuples(stored_df) == [("",)]
    assert to_sorted_tuples(target.read("notes_quarantine")) == [("x" * 4001, ["text"])]


def test_tables_bucketed_by_business_are_joined_without_a_shuffle(
    spark, shuffling_spark, clean
):
    spark.sql("CREATE DATABASE bucketed")
    load.full_refresh(clean, CatalogStore(spark, "bucketed", BUCKET_COLUMNS))
    joined_df = StoredStar(CatalogStore(shuffling_spark, "bucketed")).businesses(
        "state", "wifi", "rating"
    )

    assert "Exchange" not in get_query_plan(joined_df)
    assert ("cafe", "VQ", "free", 4.3333) in to_sorted_tuples(joined_df)


def test_extract_rejects_schema_mismatch_before_writing(spark, clean_dir, tmp_path):
    class SchemaDriftStore(FolderStore):
        def read(self, name, schema=None):
            df = super().read(name)
            return (
                df.selectExpr("CAST(year AS STRING) AS year")
                if name == "elite_years"
                else df
            )

    with pytest.raises(
        SchemaMismatchError,
        match="user_id should be string but is missing; year should be int",
    ):
        landing.extract_tables(
            SchemaDriftStore(spark, clean_dir), FolderStore(spark, str(tmp_path))
        )
    assert not get_file_mtimes(tmp_path)


def test_extract_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be the source"):
        landing.extract_tables(
            FolderStore(spark, str(tmp_path)), FolderStore(spark, f"file:{tmp_path}/")
        )


def test_extract_detects_row_count_mismatch(spark, clean_dir, tmp_path):
    class RowDroppingStore(FolderStore):
        def write(self, name, df):
            return super().write(name, df.limit(3))

    with pytest.raises(
        landing.RowCountMismatchError,
        match="reviews: the source has 4 rows but the copy has 3",
    ):
        landing.extract_tables(
            FolderStore(spark, clean_dir), RowDroppingStore(spark, str(tmp_path))
        )
