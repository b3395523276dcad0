"""Entry points that each run one analysis on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.analytics import (
    activity,
    breakdowns,
    members,
    peers,
    trends,
    unweighted,
    vocabulary,
)
from starkiln.sources.raw import Sources
from starkiln.sources.stores import FolderStore
from starkiln.warehouse.star import LiveStar


def fact_tendency_unweighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fact table measures, counting each review and author once."""
    return unweighted.tendency(LiveStar.from_folder(spark, source_dir))


def state_usefulness_unweighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate elite reviews by state and useful-vote bucket, counting each review once."""
    return unweighted.state_usefulness(LiveStar.from_folder(spark, source_dir))


def elite_vs_other_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare reviews written during elite status with all other reviews, per year."""
    return unweighted.elite_vs_other(Sources.from_folder(spark, source_dir))


def price_range_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ratings and review counts by price level."""
    return breakdowns.price_range_rating(LiveStar.from_folder(spark, source_dir))


def top_categories_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten top-rated categories per state."""
    return breakdowns.top_categories_per_state(LiveStar.from_folder(spark, source_dir))


def service_profile_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean rating for every combination of services and wifi, with all subtotals."""
    return breakdowns.service_profile_cube(LiveStar.from_folder(spark, source_dir))


def geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the map's metrics by city, by state and overall."""
    return breakdowns.geography_rollup(LiveStar.from_folder(spark, source_dir))


def approx_elite_reach_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct elite authors by state and category, with totals."""
    return breakdowns.elite_reach_cube(LiveStar.from_folder(spark, source_dir))


def chain_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the outlet count, state count and rating range for each business chain."""
    return peers.chain_ratings(LiveStar.from_folder(spark, source_dir))


def neighbourhood_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each business's rating with the mean rating of nearby businesses."""
    return peers.neighbourhood_ratings(LiveStar.from_folder(spark, source_dir))


def elite_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the members still elite and still reviewing each year, grouped by first elite year."""
    return members.cohort_retention(LiveStar.from_folder(spark, source_dir))


def business_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly, trailing twelve-month and cumulative ratings per business."""
    return trends.business_rating_trend(LiveStar.from_folder(spark, source_dir))


def state_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly review counts and year-over-year growth per state."""
    return trends.state_year_growth(LiveStar.from_folder(spark, source_dir))


def checkins_by_opening_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total check-ins and check-ins during opening hours, per business and weekday."""
    star = LiveStar.from_folder(spark, source_dir)
    return activity.checkins_by_opening_hours(star, star.sources.checkins)


def business_month_activity(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the monthly fact table of check-ins and reviews, and read it back."""
    star = LiveStar.from_folder(spark, source_dir)
    activity_df = activity.business_month_activity(star, star.sources.checkins)
    return FolderStore.or_scratch(spark, target_dir).write(
        activity.MONTH_ACTIVITY, activity_df
    )


def category_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the hour of the week with the most check-ins for each category."""
    star = LiveStar.from_folder(spark, source_dir)
    return activity.category_peak_hours(star, star.sources.checkins)


def checkins_around_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean check-ins in the 30 days before and after an elite review, per star rating."""
    star = LiveStar.from_folder(spark, source_dir)
    return activity.checkins_around_reviews(star, star.sources.checkins)


def review_word_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the frequency and mean star rating for each word in the reviews."""
    return vocabulary.word_ratings(LiveStar.from_folder(spark, source_dir))
