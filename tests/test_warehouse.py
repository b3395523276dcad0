"""Tests for star schema tables and storage types, using small inputs with hand-computed results."""

from decimal import Decimal

import pytest

from starkiln.sources.schemas import CHECKINS
from starkiln.warehouse import checkins, storage
from starkiln.warehouse.star import LiveStar
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import (
    make_elite_years,
    make_dataframe,
    make_listing,
    make_review,
    make_reviewer,
)

MEASURE_COLUMNS = (
    "business_id",
    "average_stars",
    "useful_reviews",
    "category_count",
    "elite_average_stars",
    "elite_count",
)


def test_fact_weights_reviews_by_elite_years_and_votes_also_by_category_count(clean):
    expected = [
        ("cafe", (2 * 5 + 3) / 3, (2 * 1 + 0) * 2, 2, (2 * 4.5 + 3) / 3, 2),
        ("bar", 2.0, 4, 1, 3.0, 1),
        ("shop", None, None, 0, None, 0),
    ]
    assert_same_rows(
        LiveStar(clean).table("tendency").select(*MEASURE_COLUMNS), expected
    )


def test_member_without_reviewer_record_counts_once_as_non_elite(star_of):
    star = star_of(
        businesses=[make_listing("cafe")],
        reviewers=[make_reviewer("ann", 4.5)],
        elite_years=[
            *make_elite_years("ann", 2020, 2020),
            *make_elite_years("deleted", 2019, 2020, 2021),
        ],
        reviews=[
            make_review("r1", stars=5.0),
            make_review("r2", user_id="deleted", stars=2.0),
        ],
    )
    assert_same_rows(
        star.table("tendency").select(*MEASURE_COLUMNS), [("cafe", 4.0, 3, 1, 4.5, 1)]
    )


def test_deduplicates_reviews_to_latest_valid_version(star_of):
    versions = [
        make_review("r", loaded_at="2022-06-01", text="first"),
        make_review("r", loaded_at="2022-06-02", text="2nd try!", stars=None),
        make_review("r", loaded_at="2022-06-03", text="x" * 4000),
        make_review("r", loaded_at="2022-06-04", text=None),
        make_review("r", loaded_at="2022-06-05", user_id="not elite"),
    ]
    star = star_of(
        reviews=versions * 2, elite_years=make_elite_years("ann", 2019, None, 2021)
    )
    assert_same_rows(
        star.reviews().select("text", "stars", "year"), [(" nd try ", None, 2021)]
    )


def test_duplicate_checkins_get_unique_order_independent_ids(spark):
    records = [
        ("a", "x"),
        ("a", "x"),
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
    ]
    rows_with_ids = to_sorted_tuples(
        checkins.build_checkin_table(make_dataframe(spark, CHECKINS, records))
    )

    assert_same_rows([row[:2] for row in rows_with_ids], records)
    assert len({row[2] for row in rows_with_ids}) == len(records)
    assert (
        to_sorted_tuples(
            checkins.build_checkin_table(
                make_dataframe(spark, CHECKINS, records[::-1]).repartition(3)
            )
        )
        == rows_with_ids
    )


def test_sql_binds_parameters_as_literals(clean):
    query = "SELECT elite_count FROM tendency JOIN business USING (business_id) WHERE name = :name"
    assert to_sorted_tuples(LiveStar(clean).sql(query, name="Joe's")) == [(1,)]


def test_storage_types_are_derived_from_column_types(spark):
    schema = "flag boolean, tiny tinyint, small smallint, whole int, large bigint, single float, fraction double"
    df = make_dataframe(
        spark, schema, [(True, -128, 1, 2, 2**63 - 1, 1.00005, -2.00005), (None,) * 7]
    )
    valid_df, _ = storage.to_storage_types(df)

    precisions_and_scales = [
        (field.dataType.precision, field.dataType.scale) for field in valid_df.schema
    ]
    assert precisions_and_scales == [
        (1, 0),
        (3, 0),
        (5, 0),
        (10, 0),
        (19, 0),
        (19, 4),
        (19, 4),
    ]
    assert_same_rows(
        valid_df,
        [
            (1, -128, 1, 2, 2**63 - 1, Decimal("1.0001"), Decimal("-2.0001")),
            (None,) * 7,
        ],
    )


def test_overflowing_rows_are_rejected_without_truncation(spark):
    rows = [("é" * 4000, 999999999999999.9), ("x" * 4001, -1e15), ("", 1e15)]
    valid_df, overflow_df = storage.to_storage_types(
        make_dataframe(spark, "text string, number double", rows)
    )

    assert_same_rows(valid_df, [("é" * 4000, Decimal("999999999999999.9"))])
    assert_same_rows(
        overflow_df, [("x" * 4001, -1e15, ["text", "number"]), ("", 1e15, ["number"])]
    )


def test_nested_columns_have_no_storage_type(spark):
    with pytest.raises(TypeError, match="array<int>"):
        storage.to_storage_types(make_dataframe(spark, "numbers array<int>", []))
