"""Tests that streaming results match batch results, even if a job fails just before or just after a commit."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from starkiln.catalogue import STREAMS
from starkiln.sources.feed import FEED_QUARANTINE, current_listings
from starkiln.sources.raw import Sources
from starkiln.sources.versioned import VersionedStore
from starkiln.streaming import checkins, dimensions, ratings
from starkiln.streaming.runner import read_stream
from starkiln.warehouse.listings import build_amenity_dimension
from tests.support.awkward import BAD_LINES, awkward_tables
from tests.support.compare import assert_same_rows, expected_rows
from tests.support.sessions import without_broadcasts
from tests.support.tables import make_review, write_rows

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def stores(spark, awkward_dir, tmp_path_factory):
    """Return a future for each job's final store, injecting failures before batch 1's commit and after batch 2's."""
    attempted_batches = set()
    original_commit = VersionedStore.commit

    def commit_with_failures(store, progress=None):
        batch_id = max((progress or {}).values(), default=0)
        should_fail = batch_id > 0 and (store.root, batch_id) not in attempted_batches
        attempted_batches.add((store.root, batch_id))
        if not should_fail or batch_id == 2:
            original_commit(store, progress)
        if should_fail:
            raise ConnectionError("stopped by the test")

    def run_with_restarts(name):
        table, start_query, _ = STREAMS[name]
        input_dir = base_dir / name / "inbox"
        root = str(base_dir / name / "tables")
        for offset in range(NUM_BATCHES):
            write_rows(input_dir, table, awkward_tables()[table][offset::NUM_BATCHES])
        session = without_broadcasts(spark)
        stream_df = read_stream(session, table, str(input_dir), maxFilesPerTrigger=1)
        sources = Sources.from_folder(session, awkward_dir)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query(stream_df, sources, root).awaitTermination()
        start_query(stream_df, sources, root).awaitTermination()
        return VersionedStore(session, root)

    base_dir = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(VersionedStore, "commit", commit_with_failures)
        return {name: pool.submit(run_with_restarts, name) for name in STREAMS}


def test_reviews_match_batch_result(stores, awkward_dir):
    expected = expected_rows(awkward_dir, "SELECT * FROM kept_reviews")
    assert_same_rows(
        dimensions.maintained_reviews(stores["reviews"].result()), expected
    )


def test_services_match_batch_result_and_invalid_lines_are_quarantined(stores, awkward):
    store = stores["services"].result()
    expected_df = build_amenity_dimension(
        current_listings(awkward.businesses, awkward.business_feed), "service"
    )
    assert_same_rows(
        dimensions.maintained_services(store).drop("source_line_id"), expected_df
    )
    assert_same_rows(
        store.read_unmerged(FEED_QUARANTINE).select("line"),
        [[line] for line in BAD_LINES],
    )


def test_state_ratings_match_batch_result(stores, awkward_dir):
    query = "SELECT state, count(*), avg(rating) FROM rated_businesses WHERE rating NOTNULL GROUP BY state"
    assert_same_rows(
        ratings.state_ratings(stores["state_ratings"].result()),
        expected_rows(awkward_dir, query),
    )


def test_monthly_ratings_match_batch_result(stores, awkward_dir):
    query = """
        SELECT business_id, date_trunc('month', date)::DATE, count(*), avg(stars)
        FROM kept_reviews SEMI JOIN businesses USING (business_id) WHERE date NOTNULL GROUP BY ALL
    """
    assert_same_rows(
        ratings.monthly_ratings(stores["monthly_ratings"].result()),
        expected_rows(awkward_dir, query),
    )


def test_daily_checkins_match_batch_result(stores, awkward_dir):
    query = "SELECT state, visited_at::DATE, count(*) FROM visits JOIN businesses USING (business_id) GROUP BY ALL"
    assert_same_rows(
        checkins.daily_checkins(stores["daily_checkins"].result()),
        expected_rows(awkward_dir, query),
    )


def test_job_fails_when_tables_are_ahead_of_checkpoint(spark, clean, tmp_path):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "tables")
    write_rows(input_dir, "reviews", [make_review("r")])
    VersionedStore(spark, root).commit({"streams/review": 5})
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, but its tables are at 5"
    ):
        dimensions.maintain_reviews(
            read_stream(spark, "reviews", str(input_dir)), clean, root
        ).awaitTermination()
