"""Build one warehouse table from a folder of source tables.

Each function overwrites its table under `target_dir`, or in a scratch folder if none is given, then
reads the table back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators.joins import lookup_join
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.stores import FolderStore
from starkiln.warehouse import listings
from starkiln.warehouse.star import LiveStar


def _build_table(
    spark: SparkSession, source_dir: str, target_dir: str | None, table: str
) -> DataFrame:
    df = LiveStar.from_folder(spark, source_dir).table(table)
    return FolderStore.or_scratch(spark, target_dir).write(table, df)


def dim_business(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the business dimension: scalar listing fields, with opening hours flattened to seven columns."""
    return _build_table(spark, source_dir, target_dir, "business")


def dim_opening_hours(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build opening hours in minutes per business and weekday, distinguishing invalid from missing hours."""
    df = listings.parse_opening_hours(Sources.from_folder(spark, source_dir).businesses)
    return FolderStore.or_scratch(spark, target_dir).write("opening_hours", df)


def dim_category(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the category dimension: distinct category names with surrogate ids."""
    return _build_table(spark, source_dir, target_dir, "category")


def bridge_business_category(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the business-category bridge. Only ids are stored; the result also includes category names."""
    star = LiveStar.from_folder(spark, source_dir)
    categories = stage(star.table("category"), "category")
    bridge = listings.business_category(star.sources.businesses, categories)
    stored_bridge = FolderStore.or_scratch(spark, target_dir).write(
        "business_category", bridge.drop("category_name")
    )
    return lookup_join(stored_bridge, categories, "category_id").select(*bridge.columns)


def dim_service(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the service dimension: three flags and the Wi-Fi value per business, defaulting unknowns to no."""
    return _build_table(spark, source_dir, target_dir, "service")


def dim_accessibility(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the accessibility dimension: three flags per business, defaulting unknowns to false."""
    return _build_table(spark, source_dir, target_dir, "accessibility")


def dim_restaurant(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the restaurant dimension: six flags per business, leaving unknowns null."""
    return _build_table(spark, source_dir, target_dir, "restaurant")


def dim_elite(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the elite dimension: each year of elite status with the member's profile statistics."""
    return _build_table(spark, source_dir, target_dir, "elite")


def dim_review(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the review dimension: deduplicated elite reviews with letter-only text within the length limit."""
    return _build_table(spark, source_dir, target_dir, "review")


def fact_tendency(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the fact table: one row per business with dimension ids and review, category and elite measures."""
    return _build_table(spark, source_dir, target_dir, "tendency")
