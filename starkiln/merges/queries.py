"""Entry points that each run one incremental load on a directory of source tables.

Each function writes to a versioned store at `target_dir`, or to a scratch directory if none is given. Missing
tables are first initialised from the snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from starkiln.merges import history, listings, members, reviews, warehouse
from starkiln.sources.raw import Sources
from starkiln.sources.stores import write_all
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.layout import AMENITY_IDS
from starkiln.warehouse.reviews import loaded_before
from starkiln.warehouse.star import LiveStar


def _open(
    spark: SparkSession, source_dir: str, target_dir: str | None, *tables: str
) -> tuple[Sources, VersionedStore]:
    star = LiveStar.from_folder(spark, source_dir)
    store = VersionedStore.or_scratch(spark, target_dir)
    if missing := {name: star.table(name) for name in tables if name not in store}:
        write_all(store, missing)
        store.commit()
    return star.sources, store


def merge_business_feed(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the business dimension and label each listing as inserted, updated or kept."""
    sources, store = _open(spark, source_dir, target_dir, "business")
    listings.merge_businesses(
        store, listings.validate_and_quarantine_feed(store, sources.business_feed)
    )
    store.commit()

    snapshot = sources.businesses.select("business_id", lit(True).alias("in_snapshot"))
    outcome = (
        when(isnull("in_snapshot"), "inserted")
        .when(isnull("source_line_id"), "kept")
        .otherwise("updated")
    )
    output_columns = (
        "name",
        "city",
        "state",
        "stars",
        "review_count",
        "is_open",
        "saturday",
        "source_line_id",
    )
    merged = store.read("business").join(snapshot, "business_id", "left")
    return merged.select("business_id", *output_columns, outcome.alias("outcome"))


def merge_business_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the SCD Type 2 history of each listing's name, state, stars and open status."""
    sources, store = _open(spark, source_dir, target_dir)
    return history.merge_history(
        store,
        sources.businesses,
        listings.validate_and_quarantine_feed(store, sources.business_feed),
    )


def merge_category_links(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the category dimension and bridge table, and label each link as added, removed or kept."""
    sources, store = _open(
        spark, source_dir, target_dir, "category", "business_category"
    )
    before = store.read("business_category")
    listings.merge_category_links(
        store, listings.validate_and_quarantine_feed(store, sources.business_feed)
    )
    store.commit()
    return listings.diff_category_links(
        before, store.read("business_category"), store.read("category")
    )


def merge_review_batches(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    borders: Sequence[str] = ("2023-01-01", "2024-01-01"),
) -> DataFrame:
    """Load the review dimension in batches by extraction time, and report each review's first and last batch."""
    sources, store = _open(spark, source_dir, target_dir)
    reviews.load_review_batches(
        store,
        reviews.batches_by_load_time(sources.reviews, borders),
        sources.elite_years,
    )
    output_columns = (
        "review_id",
        "business_id",
        "stars",
        "useful",
        "loaded_at",
        "first_batch",
        "last_batch",
    )
    return store.read("review").select(*output_columns)


def merge_fact_tendency(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: str = "2023-10-01",
) -> DataFrame:
    """Apply reviews loaded since `cutoff` to the fact table as of that time, and flag the recomputed rows."""
    sources, store = _open(spark, source_dir, target_dir)
    is_before_cutoff = loaded_before(cutoff)
    if "tendency" not in store:
        reviews.initialise_facts(
            store, sources.replacing(reviews=sources.reviews.filter(is_before_cutoff))
        )
    reviews.merge_into_facts(
        store, sources.replacing(reviews=sources.reviews.filter(~is_before_cutoff))
    )
    measures = ("average_stars", "useful_reviews", "elite_average_stars", "elite_count")
    return store.read("tendency").select(
        "business_id", *measures, isnotnull("refreshed_in").alias("touched")
    )


def merge_warehouse_increment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Apply the feed and reviews loaded since `cutoff` to the star schema in one commit, and return the fact table."""
    sources, store = _open(spark, source_dir, target_dir)
    is_before_cutoff = loaded_before(cutoff)
    if "tendency" not in store:
        warehouse.initialise_warehouse(
            store, sources.replacing(reviews=sources.reviews.filter(is_before_cutoff))
        )
    warehouse.merge_increment(
        store, sources.replacing(reviews=sources.reviews.filter(~is_before_cutoff))
    )
    return store.read("tendency").drop(*AMENITY_IDS.values(), "refreshed_in")


def merge_elite_awards(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_new_year: int = 2023,
) -> DataFrame:
    """Apply elite years from `first_new_year` on to a star schema built without them, and return the fact table."""
    sources, store = _open(spark, source_dir, target_dir)
    if "tendency" not in store:
        is_before_cutoff = isnull("year") | (col("year") < first_new_year)
        initial_sources = sources.replacing(
            elite_years=sources.elite_years.filter(is_before_cutoff)
        )
        members.record_members(store, initial_sources)
        reviews.initialise_facts(store, initial_sources)
    members.merge_members(store, sources)
    return store.read("tendency").drop(*AMENITY_IDS.values(), "refreshed_in")
