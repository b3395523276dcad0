"""Reports for the state map and the selected state's metrics. State filters use exact matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_first, lit

from starkiln.functions.means import mean_of_stored
from starkiln.warehouse.star import Star


def state_rating(star: Star) -> DataFrame:
    """Return the mean business rating per state, rounded to one decimal place, highest first."""
    return (
        star.businesses("state", "rating")
        .groupBy("state")
        .agg(F.round(mean_of_stored("rating"), 1).alias("average_rating"))
        .orderBy(desc_nulls_first("average_rating"))
    )


def state_businesses(star: Star, state: str) -> DataFrame:
    """Count the businesses in the given state."""
    return businesses_in_state(star, state).agg(count("*").alias("business_count"))


def state_review_count(star: Star, state: str) -> DataFrame:
    """Return the mean declared review count of the businesses in the given state."""
    return businesses_in_state(star, state, "review_count").agg(
        avg("review_count").alias("average_review_count")
    )


def state_elite(star: Star, state: str) -> DataFrame:
    """Return the business count and the mean number of elite reviewers per business in the given state."""
    return star.with_measure(businesses_in_state(star, state), "elite_count").agg(
        count("*").alias("business_count"),
        avg("elite_count").alias("average_elite_count"),
    )


def businesses_in_state(star: Star, state: str, *columns: str) -> DataFrame:
    """Return `star.businesses(*columns)` filtered to the given state."""
    return star.businesses("state", *columns).filter(col("state") == lit(state))
