"""Tests for erasing accounts from a stored star schema."""

import pytest

from starkiln.merges.members import MEMBERS
from starkiln.merges.warehouse import initialise_warehouse
from starkiln.plans.erasure import erase_accounts
from starkiln.plans.load import write_tables
from starkiln.plans.queries import warehouse_erase_accounts
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.star import LiveStar, StoredStar
from tests.support.compare import assert_same_rows, expected_rows, to_sorted_tuples
from tests.support.stars import (
    assert_star_matches,
    round_to_four_decimals,
    collect_star_tables,
)
from tests.support.tables import (
    make_valid_tables,
    make_elite_years,
    make_review,
    make_reviewer,
    write_rows,
    write_sources,
)


def test_erasure_purges_all_files_and_updates_facts(any_spark, tmp_path):
    tables = make_valid_tables()
    reassigned_reviews = [
        make_review("r5", business_id="shop"),
        make_review("r5", loaded_at="2023-01-01", user_id="bob"),
    ]
    tables["reviews"] += [
        *reassigned_reviews,
        make_review("r6", user_id="bob", business_id=None),
    ]
    source_dir = write_sources(tmp_path / "sources", **tables)
    root = tmp_path / "warehouse"
    write_rows(
        tmp_path / "sources" / "reviewers_later.parquet",
        "reviewers",
        [make_reviewer("ann", 1.0), make_reviewer("BOB")],
    )

    expected = [
        ("cafe", 2, 1, 5.0, 4, 4.5, 1),
        ("bar", 1, 0, None, None, None, 0),
        ("shop", 0, 0, None, None, None, 0),
    ]
    assert_same_rows(
        warehouse_erase_accounts(any_spark, source_dir, str(root)), expected
    )
    all_files_df = any_spark.read.schema("user_id string").parquet(
        *map(str, root.glob("**/*.parquet"))
    )
    assert to_sorted_tuples(all_files_df.dropna().distinct()) == [("ann",)]

    files = set(root.glob("**/*"))
    rerun_df = warehouse_erase_accounts(any_spark, source_dir, str(root))
    assert_same_rows(
        rerun_df, [(business_id, 0, *rest) for business_id, _, *rest in expected]
    )
    assert set(root.glob("**/*")) == files


def test_erasure_lists_but_does_not_delete_parts_from_another_run(
    spark, clean, star_of, tmp_path
):
    initialise_warehouse(VersionedStore(spark, str(tmp_path)), clean)
    store = VersionedStore(spark, str(tmp_path))
    erase_accounts(store, clean.reviewers.filter("user_id != 'bob'"))

    star_without_bob = star_of(
        **make_valid_tables() | {"elite_years": make_elite_years("ann", 2020, 2021)}
    )
    assert_star_matches(
        StoredStar(VersionedStore(spark, str(tmp_path))),
        collect_star_tables(star_without_bob),
    )
    assert [path.split("/")[-2] for path in store.unused_parts()] == [
        "elite",
        MEMBERS,
        "review",
        "tendency",
    ]


def test_interrupted_erasure_leaves_tables_unchanged(spark, clean, tmp_path):
    class FailingFactStore(VersionedStore):
        def write(self, name, df, key=None):
            if name == "tendency":
                raise InterruptedError
            return super().write(name, df, key)

    store = VersionedStore(spark, str(tmp_path))
    write_tables(clean, store)
    store.commit()
    with pytest.raises(InterruptedError):
        erase_accounts(FailingFactStore(spark, str(tmp_path)), clean.reviewers.limit(0))
    assert_star_matches(
        StoredStar(VersionedStore(spark, str(tmp_path))),
        round_to_four_decimals(collect_star_tables(LiveStar(clean))),
    )


def test_erasure_matches_reference_sql_on_sample_data(spark, sample_dir):
    sql = f"""
        WITH remaining AS (FROM kept_reviews SEMI JOIN '{sample_dir}/reviewers_later.parquet' USING (user_id)),
        held AS (SELECT business_id, count(*) AS reviews FROM kept_reviews GROUP BY ALL)
        SELECT business_id, coalesce(any_value(held.reviews), 0) - count(DISTINCT review_id), count(DISTINCT review_id),
            avg(r.stars), sum(r.useful)::BIGINT, avg(e.average_stars), count(DISTINCT e.user_id)
        FROM businesses
        LEFT JOIN held USING (business_id)
        LEFT JOIN category_links USING (business_id)
        LEFT JOIN remaining r USING (business_id)
        LEFT JOIN dim_elite e ON e.user_id = r.user_id
        GROUP BY business_id
    """
    expected = expected_rows(sample_dir, sql)
    assert any(erased_count for _, erased_count, *_ in expected)
    assert_same_rows(
        warehouse_erase_accounts(spark, sample_dir), expected, tolerance=5.1e-5
    )
