"""Batch job entry points. Each reads a folder of source tables and writes to `target_dir` or a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starkiln.operators.summaries import literal_table
from starkiln.plans import database, erasure, landing, load, publish, serving
from starkiln.quality.repair import repair_sources
from starkiln.reports.catalogue import (
    DEFAULT_BUSINESS_NAME,
    DEFAULT_CATEGORY,
    DEFAULT_STATE,
)
from starkiln.sources.handover import ExportFolder
from starkiln.sources.jdbc import JdbcStore
from starkiln.sources.raw import Sources
from starkiln.sources.schemas import REVIEWERS
from starkiln.sources.scratch import scratch_path
from starkiln.sources.stores import FolderStore
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse import listings
from starkiln.warehouse.reviews import loaded_before
from starkiln.warehouse.star import StoredStar

TYPED_LISTING_COLUMNS = (
    *(
        "business_id",
        "name",
        "address",
        "review_count",
        "stars",
        "latitude",
        "longitude",
    ),
    *("accepts_credit_cards", "take_out"),
)


def ingest_business_json(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest valid lines from the business feed and quarantine invalid ones with a rejection reason."""
    feed_df = Sources.from_folder(spark, source_dir).business_feed
    return landing.ingest_feed(feed_df, FolderStore.or_scratch(spark, target_dir))


def extract_relational_sources(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy the user, elite and review tables into staging, verify row counts and return column profiles."""
    return landing.extract_tables(
        FolderStore(spark, source_dir), FolderStore.or_scratch(spark, target_dir)
    )


def warehouse_validated_publish(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and publish it only if no row violates a key or column width constraint."""
    root = target_dir or scratch_path(spark, "warehouse")
    return publish.validated_publish(Sources.from_folder(spark, source_dir), root)


def warehouse_repaired_publish(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine source rows with key or column width violations, then build, validate and publish the rest."""
    root = target_dir or scratch_path(spark, "warehouse")
    return publish.repaired_publish(Sources.from_folder(spark, source_dir), root)


def warehouse_database_delivery(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    database_file: str | None = None,
) -> DataFrame:
    """Export the repaired release to a TOML-configured database (or a folder by default) and profile its columns."""
    export_dir = target_dir or scratch_path(spark, "delivery")
    target = (
        JdbcStore.from_file(spark, database_file)
        if database_file
        else ExportFolder(spark, export_dir)
    )
    repaired_sources, _ = repair_sources(Sources.from_folder(spark, source_dir))
    release_store = FolderStore.or_scratch(spark, None)
    load.write_tables(repaired_sources, release_store)
    return database.profile_exported_columns(
        database.export_tables(StoredStar(release_store), target), target
    )


def warehouse_lasting_catalog(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: str = "2023-10-01",
) -> DataFrame:
    """Load the warehouse as of `cutoff`, then in full, and return control totals from a new session after each load."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = FolderStore.or_scratch(spark, target_dir)
    result_rows = []
    for load_number, reviews_df in enumerate(
        [sources.reviews.filter(loaded_before(cutoff)), sources.reviews], 1
    ):
        load.write_tables(sources.replacing(reviews=reviews_df), warehouse)
        totals_df = serving.control_totals(
            StoredStar(FolderStore(spark.newSession(), warehouse.root))
        )
        result_rows += [(load_number, *row) for row in totals_df.collect()]
    return literal_table(
        spark, f"load_number int, {totals_df.schema.toDDL()}", result_rows
    )


def warehouse_erase_accounts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    accounts: str = "reviewers_later",
) -> DataFrame:
    """Erase warehouse users missing from a newer `accounts` snapshot and return the updated facts."""
    store = VersionedStore.or_scratch(spark, target_dir)
    if "tendency" not in store:
        load.write_tables(Sources.from_folder(spark, source_dir), store)
        store.commit()
    erased_counts_df = erasure.erase_accounts(
        store, FolderStore(spark, source_dir).read(accounts, REVIEWERS)
    )
    review_counts_df = (
        store.read("review")
        .groupBy("business_id")
        .agg(count("*").alias("number_of_reviews"))
    )
    summary_df = (
        store.read("tendency")
        .join(erased_counts_df, "business_id", "left")
        .join(review_counts_df, "business_id", "left")
    )
    count_columns = ["erased_reviews", "number_of_reviews"]
    measure_columns = [
        "average_stars",
        "useful_reviews",
        "elite_average_stars",
        "elite_count",
    ]
    return summary_df.select("business_id", *count_columns, *measure_columns).fillna(
        0, count_columns
    )


def publish_storage_types(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the main listing fields using the warehouse's storage types, quarantining rows that overflow."""
    listings_df = listings.project_listings(
        Sources.from_folder(spark, source_dir).businesses, *TYPED_LISTING_COLUMNS
    )
    return publish.publish_in_storage_types(
        listings_df, FolderStore.or_scratch(spark, target_dir), "typed_listings"
    )


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    state: str = DEFAULT_STATE,
    business_name: str = DEFAULT_BUSINESS_NAME,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Load the warehouse, then run all twenty reports against its stored tables and save the results."""
    star, results_store = _load_warehouse(spark, source_dir, target_dir, "dashboard")
    parameters = {"state": state, "business_name": business_name, "category": category}
    return serving.refresh_dashboard(star, results_store, parameters)


def business_profile_export(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, then export one denormalized row per business from its stored tables."""
    return serving.export_profiles(
        *_load_warehouse(spark, source_dir, target_dir, "export")
    )


def _load_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None, output: str
) -> tuple[StoredStar, FolderStore]:
    """Load the warehouse and return it along with an output store in a sibling folder."""
    root = target_dir or scratch_path(spark, output)
    warehouse = FolderStore(spark, f"{root}/warehouse")
    load.write_tables(Sources.from_folder(spark, source_dir), warehouse)
    return StoredStar(warehouse), FolderStore(spark, f"{root}/{output}")
