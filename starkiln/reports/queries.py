"""Run individual reports directly on a folder of source tables, without loading a warehouse first."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.reports import amenities, categories, states, trends, usefulness
from starkiln.reports.catalogue import (
    DEFAULT_BUSINESS_NAME,
    DEFAULT_CATEGORY,
    DEFAULT_STATE,
)
from starkiln.warehouse.star import LiveStar


def report_credit_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count businesses by whole-star rating and credit card acceptance."""
    return amenities.credit_cards(LiveStar.from_folder(spark, source_dir))


def report_category_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all categories sorted by mean business rating."""
    return categories.category_rating(LiveStar.from_folder(spark, source_dir))


def report_category_detail(
    spark: SparkSession, source_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the distinct pairs of whole-star rating and declared review count in the given category."""
    return categories.category_detail(LiveStar.from_folder(spark, source_dir), category)


def report_state_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean business rating per state for the dashboard map."""
    return states.state_rating(LiveStar.from_folder(spark, source_dir))


def report_state_businesses(
    spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Count the businesses in the given state."""
    return states.state_businesses(LiveStar.from_folder(spark, source_dir), state)


def report_state_review_count(
    spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the mean declared review count in the given state."""
    return states.state_review_count(LiveStar.from_folder(spark, source_dir), state)


def report_state_elite(
    spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the mean number of elite reviewers per business in the given state."""
    return states.state_elite(LiveStar.from_folder(spark, source_dir), state)


def report_monthly_rating(
    spark: SparkSession, source_dir: str, business_name: str = DEFAULT_BUSINESS_NAME
) -> DataFrame:
    """Return the monthly mean stars of each business with the given name."""
    return trends.monthly_rating(LiveStar.from_folder(spark, source_dir), business_name)


def report_wheelchair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean declared stars by wheelchair accessibility."""
    return amenities.wheelchair(LiveStar.from_folder(spark, source_dir))


def report_service_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean rating by number of services offered."""
    return amenities.service_count(LiveStar.from_folder(spark, source_dir))


def report_wifi_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean rating of businesses with free, paid and no wifi."""
    return amenities.wifi_rating(LiveStar.from_folder(spark, source_dir))


def report_wifi_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean declared review count of businesses with free, paid and no wifi."""
    return amenities.wifi_reviews(LiveStar.from_folder(spark, source_dir))


def report_restaurant_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean rating of restaurants and non-restaurants."""
    return amenities.restaurant_rating(LiveStar.from_folder(spark, source_dir))


def report_restaurant_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean declared review count of restaurants and non-restaurants."""
    return amenities.restaurant_reviews(LiveStar.from_folder(spark, source_dir))


def report_weekend_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean rating by weekend opening days."""
    return amenities.weekend_rating(LiveStar.from_folder(spark, source_dir))


def report_state_year_reviews(
    spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Count elite members' reviews per year in the given state."""
    return trends.state_year_reviews(LiveStar.from_folder(spark, source_dir), state)


def report_elite_useful_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each state's business rating with the mean stars of reviews with one useful vote or none."""
    return usefulness.elite_useful_rating(LiveStar.from_folder(spark, source_dir))


def report_elite_useful_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each state's review volume with the counts of reviews with one useful vote or none."""
    return usefulness.elite_useful_count(LiveStar.from_folder(spark, source_dir))


def report_review_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return review volume and usefulness per state through a view available to later SQL queries."""
    return usefulness.review_summary_view(LiveStar.from_folder(spark, source_dir))


def report_state_category_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean declared stars by state and category, with subtotals and a grand total."""
    return categories.state_category_cube(LiveStar.from_folder(spark, source_dir))
