"""Tests for analytics and audit queries, using small inputs with hand-computed results."""

import pytest

from starkiln.analytics import queries as analytics
from starkiln.merges import queries as merges
from starkiln.plans import publish
from starkiln.plans import queries as plans
from starkiln.quality import queries as quality
from starkiln.reports.catalogue import REPORTS
from starkiln.sources.feed import FEED_QUARANTINE
from starkiln.sources.stores import FolderStore
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse import queries as warehouse
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import (
    parse_timestamp,
    make_valid_tables,
    make_elite_years,
    make_feed_line,
    make_listing,
    make_review,
    write_sources,
)


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes the valid source tables, with optional overrides, to a new folder."""
    return lambda **overrides: write_sources(
        tmp_path_factory.mktemp("sources"), **make_valid_tables() | overrides
    )


def test_chain_ratings(spark, folder_of):
    outlets = [
        make_listing("cafe", name="Tea  Room"),
        make_listing("bar", name=" tea room", state="KZ", is_open=0),
    ]
    folder = folder_of(
        businesses=[
            *outlets,
            make_listing("shop", name="TEA ROOM"),
            make_listing("alone"),
        ]
    )
    assert_same_rows(
        analytics.chain_ratings(spark, folder),
        [("tea room", 3, 2, 2, (4.3333 + 2) / 2, 2.0, 4.3333)],
    )


def test_neighbourhood_ratings(spark, folder_of):
    longitudes = {"cafe": 179.995, "bar": -179.995, "shop": -179.985}
    folder = folder_of(
        businesses=[
            make_listing(name, longitude=longitude)
            for name, longitude in longitudes.items()
        ]
    )
    expected = [
        ("cafe", 4.3333, 1, 1, 2.0),
        ("bar", 2.0, 2, 1, 4.3333),
        ("shop", None, 1, 1, 2.0),
    ]
    assert_same_rows(analytics.neighbourhood_ratings(spark, folder), expected)


def test_elite_cohort_retention(spark, folder_of):
    folder = folder_of(
        elite_years=[
            *make_elite_years("ann", 2020, 2021),
            *make_elite_years("bob", 2020),
        ]
    )
    expected = [
        (2020, 2020, 2, 0, 0, 1.0),
        (2020, 2021, 1, 0, 0, 0.5),
        (2020, 2022, 0, 2, 3, 0.0),
    ]
    assert_same_rows(analytics.elite_cohort_retention(spark, folder), expected)


def test_category_peak_hours(spark, folder_of):
    monday_and_sunday_checkins = "2023-01-02 09:10:00, 2023-01-09 09:50:00, 2023-01-08 20:00:00, 2023-01-08 20:00:00"
    folder = folder_of(
        checkins=[{"business_id": "cafe", "date": monday_and_sunday_checkins}]
    )
    assert_same_rows(
        analytics.category_peak_hours(spark, folder),
        [("Food", 3, 1, 9, 2), ("Tea", 3, 1, 9, 2)],
    )


def test_checkins_around_reviews(spark, folder_of):
    days = [
        "2022-03-31",
        "2022-04-01",
        "2022-05-01",
        "2022-05-02",
        "2022-05-31",
        "2022-06-01",
    ]
    folder = folder_of(
        checkins=[
            {
                "business_id": "cafe",
                "date": ", ".join(f"{day} 12:00:00" for day in days),
            }
        ]
    )
    expected = [(5.0, 1, 1.0, 2.0), (3.0, 1, 1.0, 2.0), (2.0, 1, 0.0, 0.0)]
    assert_same_rows(analytics.checkins_around_reviews(spark, folder), expected)


def test_load_delay(spark, folder_of):
    load_dates = [
        "2022-04-30",
        "2022-05-01",
        "2022-05-02",
        "2022-05-08",
        "2022-05-09",
        "2023-05-03",
    ]
    folder = folder_of(
        reviews=[
            *(make_review(day, loaded_at=day) for day in load_dates),
            make_review("undated", date=None),
        ]
    )
    buckets = [
        ("before_date", 1, -1),
        ("next_day", 2, 1),
        ("within_week", 1, 7),
        ("within_month", 1, 8),
    ]
    expected = [
        *((2022, *bucket) for bucket in buckets),
        (2022, "later", 1, 367),
        (None, "undated", 1, None),
    ]
    assert_same_rows(quality.audit_load_delay(spark, folder), expected)


def test_review_revisions(spark, folder_of):
    reverted = [
        make_review("a"),
        make_review("a", loaded_at="2022-06-01", stars=1.0),
        make_review("a", loaded_at="2022-07-01"),
    ]
    changed = [
        make_review("b"),
        make_review("b", loaded_at="2022-06-01", text=None, useful=9),
    ]
    result_df = quality.audit_review_revisions(
        spark,
        folder_of(reviews=[*reverted, *changed, make_review("c"), make_review("c")]),
    )
    counts = {
        "user_id": 0,
        "business_id": 0,
        "stars": 0,
        "useful": 1,
        "text": 1,
        "date": 0,
    }
    assert_same_rows(
        result_df, [(column, 2, count) for column, count in counts.items()]
    )


def test_opening_hours(spark, folder_of):
    hours = {
        "Monday": "9:0-17:30",
        "Tuesday": "18:0-2:0",
        "Wednesday": "0:0-0:0",
        "Thursday": "25:0-1:0",
    }
    expected_days = [
        ("valid", 540, 1050),
        ("valid", 1080, 1560),
        ("valid", 0, 1440),
        ("invalid", None, None),
    ]
    expected_days += [("not_given", None, None)] * 3
    result_df = warehouse.dim_opening_hours(
        spark, folder_of(businesses=[make_listing("cafe", hours=hours)])
    )
    assert_same_rows(
        result_df,
        [("cafe", weekday, *day) for weekday, day in enumerate(expected_days, 1)],
    )


def test_feed_audit_counts_all_fields_despite_duplicate_json_key(spark, folder_of):
    folder = folder_of(
        business_feed=[
            make_feed_line(1, '{"business_id":"a","name":"x","name":"y","city":"c"}')
        ]
    )
    expected = [
        (field, "string", 1, parse_timestamp("2024-01-10"))
        for field in ("business_id", "name", "city")
    ]
    assert_same_rows(quality.audit_feed_fields(spark.newSession(), folder), expected)


def test_quarantines_lines_exceeding_parser_limits_but_accepts_long_numbers(
    spark, folder_of, tmp_path
):
    # These extreme inputs are synthetic test data.
    digits = "7" * 1_001
    extras = [
        digits,
        f"0.{digits}e-{digits}",
        "[" * 1_001 + "]" * 1_001,
        '"' + "x" * 20_000_001 + '"',
    ]
    lines = [
        f'{{"business_id": "a", "name": "\\"{digits}", "extra": {extra}}}'
        for extra in extras
    ]
    folder = folder_of(
        business_feed=[
            make_feed_line(line_id, line) for line_id, line in enumerate(lines)
        ]
    )
    expected = [
        (0, "ok", f'"{digits}'),
        (1, "ok", f'"{digits}'),
        (2, "malformed", None),
        (3, "malformed", None),
    ]
    assert_same_rows(
        plans.ingest_business_json(spark, folder).select("line_id", "status", "name"),
        expected,
    )
    merges.merge_business_history(spark, folder, str(tmp_path))
    assert to_sorted_tuples(
        VersionedStore(spark, str(tmp_path)).read(FEED_QUARANTINE).select("line_id")
    ) == [(2,), (3,)]


def test_repair_does_not_restore_superseded_reviews_or_reject_non_violating_rows(
    spark, folder_of, tmp_path
):
    missing_business = [
        make_review("r1", stars=5.0),
        make_review("r1", loaded_at="2023-01-01", business_id="unknown", stars=1.0),
    ]
    missing_member = [
        make_review("r2"),
        make_review("r2", loaded_at="2023-01-01", user_id="deleted"),
    ]
    corrected = [
        make_review("r3", business_id="unknown"),
        make_review("r3", loaded_at="2023-01-01", stars=3.0),
    ]
    never_loaded = [make_review("r4", user_id="cy", business_id="unknown")]
    elite_years = [*make_elite_years("ann", 2020), *make_elite_years("deleted", 2020)]
    folder = folder_of(
        reviews=missing_business + missing_member + corrected + never_loaded,
        elite_years=elite_years,
    )
    root = str(tmp_path)
    plans.warehouse_repaired_publish(spark, folder, root)

    assert to_sorted_tuples(
        VersionedStore(spark, root).read("review").select("review_id", "stars")
    ) == [("r3", 3.0)]
    rejected_df = (
        publish.get_quarantine_store(spark, root)
        .read(publish.REJECTED_ROWS_TABLE)
        .filter("source_table = 'reviews'")
    )
    expected = [("r1", "no_business"), ("r2", "no_member")] * 2
    assert_same_rows(
        rejected_df.selectExpr("get_json_object(record, '$.review_id')", "reason"),
        expected,
    )


def test_review_batch_rerun_merges_newly_arrived_records(spark, folder_of, tmp_path):
    assert merges.merge_review_batches(spark, folder_of(), str(tmp_path)).count() == 3
    updated_folder = folder_of(
        reviews=[
            *make_valid_tables()["reviews"],
            make_review("late", loaded_at="2024-05-01"),
        ]
    )
    merged_df = merges.merge_review_batches(
        spark, updated_folder, str(tmp_path)
    ).select("review_id", "first_batch", "last_batch")
    assert_same_rows(
        merged_df, [("r1", 1, 1), ("r2", 1, 1), ("r3", 1, 1), ("late", 3, 3)]
    )


def test_dashboard_refresh_writes_all_reports(spark, clean_dir, tmp_path):
    summary_df = plans.dashboard_refresh(
        spark, clean_dir, str(tmp_path), "KZ", "Joe's", "Bars"
    )
    report_store = FolderStore(spark, str(tmp_path / "dashboard"))
    assert_same_rows(
        summary_df, [(name, report_store.read(name).count()) for name in REPORTS]
    )
    assert_same_rows(
        report_store.read("report_state_rating"), [("VQ", 4.3), ("KZ", 2.0)]
    )
    assert_same_rows(report_store.read("report_state_elite"), [(1, 1.0)])
    assert_same_rows(report_store.read("report_category_detail"), [(2, 10)])
    assert_same_rows(
        report_store.read("report_review_summary_view"),
        [("VQ", 4, 2, 1, 3), ("KZ", 1, 0, 0, 1)],
    )
