"""Update dimension tables from streams, using the same merge logic as batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starkiln.merges.listings import validate_and_quarantine_feed, merge_amenities
from starkiln.merges.reviews import merge_reviews
from starkiln.operators.narrowing import prefilter_by_keys
from starkiln.sources.raw import Sources
from starkiln.sources.schemas import REVIEWS
from starkiln.sources.versioned import VersionedStore
from starkiln.streaming.runner import start_job
from starkiln.warehouse import listings
from starkiln.warehouse.layout import TABLES


def maintain_reviews(
    reviews: DataFrame, sources: Sources, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of extracted reviews into the `review` table of the store at `root`."""
    store = VersionedStore(sources.spark, root)

    def process_batch(batch_df: DataFrame) -> None:
        merge_reviews(
            store, batch_df, prefilter_by_keys(sources.elite_years, batch_df, "user_id")
        )

    return start_job("review", reviews, store, process_batch, every)


def maintained_reviews(store: VersionedStore) -> DataFrame:
    """Return the current stored version of each streamed review, with its extract timestamp."""
    return store.read("review", REVIEWS)


def maintain_services(
    feed: DataFrame, sources: Sources, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of feed lines into the `service` table, initializing it from the snapshot if missing."""
    store = VersionedStore(sources.spark, root)
    if "service" not in store:
        snapshot_df = listings.build_amenity_dimension(sources.businesses, "service")
        store.write(
            "service", snapshot_df.withColumn("source_line_id", lit(None).cast("long"))
        )
        store.commit()

    def process_batch(batch_df: DataFrame) -> None:
        merge_amenities(store, validate_and_quarantine_feed(store, batch_df), "service")

    return start_job("service", feed, store, process_batch, every)


def maintained_services(store: VersionedStore) -> DataFrame:
    """Return the service dimension with each row's source feed line ID, which is null for snapshot rows."""
    return store.read("service").select(*TABLES["service"].names, "source_line_id")
