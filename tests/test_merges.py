"""Tests that incremental loads give the same result regardless of batching, ordering, replays or interruptions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull, lit, pmod, raise_error, xxhash64

from starkiln.merges import history, listings, members, queries, reviews, warehouse
from starkiln.plans.load import full_refresh
from starkiln.sources.feed import FEED_QUARANTINE, current_listings, split_feed
from starkiln.sources.raw import Sources
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.star import LiveStar, StoredStar
from tests.support.awkward import BAD_LINES
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.results import assert_matches_sql_spec
from tests.support.stars import assert_star_matches, collect_star_tables
from tests.support.tables import (
    make_valid_tables,
    make_elite_years,
    make_feed_line,
    make_listing,
    make_review,
    make_reviewer,
)


def test_out_of_order_increments_match_full_load(spark, awkward, tmp_path):
    def make_batch(batch_id):
        return awkward.replacing(
            business_feed=awkward.business_feed.filter(
                col("line_id") % 2 == batch_id % 2
            ),
            reviews=awkward.reviews.filter(
                pmod(xxhash64("review_id", "loaded_at"), lit(3)) == batch_id
            ),
        )

    root = str(tmp_path)
    warehouse.initialise_warehouse(VersionedStore(spark, root), make_batch(0))
    for batch_id in (2, 1, 2):
        warehouse.merge_increment(VersionedStore(spark, root), make_batch(batch_id))

    store = VersionedStore(spark, root)
    full_load = LiveStar(
        awkward.replacing(
            businesses=current_listings(awkward.businesses, awkward.business_feed)
        )
    )
    assert store.version == 4
    expected = collect_star_tables(full_load)
    categories = {
        *expected.pop("category"),
        *to_sorted_tuples(LiveStar(awkward).table("category")),
    }
    assert_star_matches(StoredStar(store), expected)
    assert categories <= set(to_sorted_tuples(StoredStar(store).table("category")))
    assert_same_rows(
        store.read(FEED_QUARANTINE).select("line"), [[line] for line in BAD_LINES]
    )


def test_merge_increment_rejects_stored_reviews_without_load_time(
    spark, clean, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    full_refresh(clean, store)
    with pytest.raises(ValueError, match="when its reviews were loaded"):
        warehouse.merge_increment(store, clean)


def test_stale_line_does_not_restore_deleted_category_links_after_compaction(
    spark, sources_of, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    star = LiveStar(sources_of(businesses=[make_listing("cafe")]))
    for name in ("category", "business_category"):
        store.write(name, star.table(name))

    for line in (
        make_feed_line(1, make_listing("cafe", categories=None), "2024-03-01"),
        make_feed_line(2, make_listing("cafe")),
    ):
        feed_df = sources_of(business_feed=[line]).business_feed
        listings.merge_category_links(
            store, listings.validate_and_quarantine_feed(store, feed_df)
        )
        store.compact("business_category")
        assert store.read("business_category").isEmpty()
    assert_same_rows(store.read("category"), star.table("category"))


def test_incremental_history_matches_full_rebuild(
    shuffling_spark, awkward_dir, tmp_path
):
    sources = Sources.from_folder(shuffling_spark, awkward_dir)
    valid_df, _ = split_feed(sources.business_feed)
    for remainder in (1, 0):
        batch_df = valid_df.filter(col("source_line_id") % 2 == remainder)
        history_df = history.merge_history(
            VersionedStore(shuffling_spark, str(tmp_path)), sources.businesses, batch_df
        )
    assert_matches_sql_spec(
        queries.merge_business_history,
        awkward_dir,
        history_df.columns,
        history_df.collect(),
    )


def test_late_arriving_line_that_reverts_a_change_removes_its_versions(
    spark, sources_of, tmp_path
):
    rename_and_revert = [
        make_feed_line(1, make_listing("cafe", name="Typo")),
        make_feed_line(2, make_listing("cafe"), "2024-02-01"),
    ]
    version_counts = []
    for feed in (rename_and_revert, [make_feed_line(3, make_listing("cafe"))]):
        sources = sources_of(businesses=[make_listing("cafe")], business_feed=feed)
        valid_df, _ = split_feed(sources.business_feed)
        versions = to_sorted_tuples(
            history.merge_history(
                VersionedStore(spark, str(tmp_path)), sources.businesses, valid_df
            )
        )
        version_counts.append(len(versions))
    assert version_counts == [3, 1]
    assert versions == [("cafe", 1, "Cafe", "VQ", 4.0, 1, None, None)]


def test_review_batches_resume_after_failure_and_replay_idempotently(
    spark, awkward, tmp_path
):
    root = str(tmp_path)
    batches = reviews.batches_by_load_time(
        awkward.reviews, ["2023-01-01", "2024-01-01"]
    )
    failing_batches = batches | {
        2: batches[2].withColumn("stars", raise_error("stopped").cast("double"))
    }
    with pytest.raises(PySparkException, match="stopped"):
        reviews.load_review_batches(
            VersionedStore(spark, root), failing_batches, awkward.elite_years
        )
    assert VersionedStore(spark, root).progress == {reviews.LAST_BATCH: 1}

    store = VersionedStore(spark, root)
    reviews.load_review_batches(store, batches, awkward.elite_years)
    assert store.version == 3
    assert_same_rows(
        store.read("review", TABLES["review"]), LiveStar(awkward).reviews()
    )

    rows_before_replay = to_sorted_tuples(store.read("review"))
    reviews.merge_review_batch(store, 1, batches[1], awkward.elite_years)
    assert to_sorted_tuples(store.read("review")) == rows_before_replay
    assert store.progress == {reviews.LAST_BATCH: 3}


def test_reassigned_review_rewrites_facts_for_old_and_new_business_only(
    spark, sources_of, tmp_path
):
    tables = make_valid_tables()
    store = VersionedStore(spark, str(tmp_path))
    reviews.initialise_facts(store, sources_of(**tables))
    reassigned_review = make_review(
        "r1", loaded_at="2024-01-01", business_id="bar", stars=5.0
    )
    for _ in range(2):
        reviews.merge_into_facts(
            store, sources_of(**tables | {"reviews": [reassigned_review]})
        )

    full_load = LiveStar(
        sources_of(**tables | {"reviews": [*tables["reviews"], reassigned_review]})
    )
    assert_same_rows(
        store.read("tendency", TABLES["tendency"]), full_load.table("tendency")
    )
    rewritten_df = store.read_unmerged("tendency").filter(isnotnull("refreshed_in"))
    assert to_sorted_tuples(rewritten_df.select("business_id")) == [("bar",), ("cafe",)]


def test_merging_new_members_and_updated_profiles_matches_full_load(
    spark, sources_of, tmp_path
):
    tables = make_valid_tables()
    tables["reviews"].append(
        make_review(
            "r2", loaded_at="2022-06-01", user_id="cy", business_id="shop", stars=1.0
        )
    )
    initial_sources = sources_of(**tables)
    tables["elite_years"] += [
        *make_elite_years("ann", 2022),
        *make_elite_years("cy", None),
    ]
    tables["reviewers"] = [make_reviewer("ann", 4.5), make_reviewer("bob", 1.5)]
    updated_sources = sources_of(**tables)

    store = VersionedStore(spark, str(tmp_path))
    warehouse.initialise_warehouse(store, initial_sources)
    members.merge_members(store, updated_sources)
    with pytest.raises(members.EliteStatusWithdrawnError):
        members.merge_members(store, initial_sources)
    assert_star_matches(
        StoredStar(VersionedStore(spark, str(tmp_path))),
        collect_star_tables(LiveStar(updated_sources)),
    )


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_sorted_tuples(
        queries.merge_business_feed(spark, awkward_dir, str(tmp_path))
    )
    assert (
        to_sorted_tuples(queries.merge_business_feed(spark, awkward_dir, str(tmp_path)))
        == first_result
    )
