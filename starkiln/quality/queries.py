"""Entry points that run a data quality check or audit on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.quality import checks, listing_audits, releases, review_audits
from starkiln.sources.feed import current_listings
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.stores import FolderStore
from starkiln.warehouse.reviews import loaded_before, with_text_digests
from starkiln.warehouse.star import LiveStar


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in the nine tables that a load would write."""
    return checks.validate_primary_keys(LiveStar.from_folder(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned rows in the tables that a load would write."""
    return checks.validate_foreign_keys(LiveStar.from_folder(spark, source_dir))


def check_column_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count string and numeric values that would overflow the warehouse's storage types."""
    return checks.validate_column_widths(LiveStar.from_folder(spark, source_dir))


def audit_review_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count the source review rows that the load keeps or drops, by reason, and quarantine the dropped rows."""
    target = FolderStore.or_scratch(spark, target_dir)
    return review_audits.reconcile_review_load(
        Sources.from_folder(spark, source_dir), target
    )


def audit_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate and orphaned keys in the raw sources."""
    return review_audits.find_source_key_violations(
        Sources.from_folder(spark, source_dir)
    )


def audit_declared_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each listing's declared review count and star rating with its actual reviews."""
    return review_audits.reconcile_declared_totals(
        Sources.from_folder(spark, source_dir)
    )


def audit_review_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count changes per column between the first and latest versions of revised reviews."""
    return review_audits.count_revisions_by_column(
        Sources.from_folder(spark, source_dir)
    )


def audit_load_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the lag from review date to load, showing how long late-arriving data changes a past period."""
    return review_audits.summarize_load_delay(Sources.from_folder(spark, source_dir))


def audit_release_changes(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Diff each warehouse table before and after applying the feed and the reviews loaded since `cutoff`."""
    sources = Sources.from_folder(spark, source_dir)
    sources = sources.replacing(
        reviews=stage(with_text_digests(sources.reviews), "digests")
    )
    before = sources.replacing(reviews=sources.reviews.filter(loaded_before(cutoff)))
    after = sources.replacing(
        businesses=stage(
            current_listings(sources.businesses, sources.business_feed), "listings"
        )
    )
    return releases.diff_releases(LiveStar(before), LiveStar(after))


def audit_attribute_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw values of each business attribute and flag whether the load can parse them."""
    return listing_audits.profile_attribute_values(
        Sources.from_folder(spark, source_dir)
    )


def audit_feed_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the business feed."""
    return listing_audits.profile_feed_fields(Sources.from_folder(spark, source_dir))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot keys: the most frequent businesses and users in the raw review table."""
    return review_audits.find_hot_review_keys(Sources.from_folder(spark, source_dir))


def approx_text_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of review length per star rating."""
    return review_audits.text_length_quantiles(Sources.from_folder(spark, source_dir))
