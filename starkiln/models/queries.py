"""Entry points that each fit one model to a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.models import amenities, families, offsets, recommend, text
from starkiln.warehouse.star import LiveStar


def reviewer_adjusted_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return business ratings adjusted for author bias and low review counts."""
    return offsets.adjusted_ratings(LiveStar.from_folder(spark, source_dir))


def category_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group co-occurring categories into families."""
    return families.category_families(LiveStar.from_folder(spark, source_dir))


def model_amenity_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the effect of each service and accessibility feature on a business's star rating."""
    return amenities.amenity_effects(LiveStar.from_folder(spark, source_dir))


def model_business_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster businesses into eight segments with similar amenities."""
    return amenities.business_segments(LiveStar.from_folder(spark, source_dir))


def model_stars_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict star ratings for the most recent reviews from their text."""
    return text.stars_from_text(LiveStar.from_folder(spark, source_dir))


def recommend_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each elite member, recommend ten open businesses that they haven't reviewed."""
    return recommend.recommend(LiveStar.from_folder(spark, source_dir))
