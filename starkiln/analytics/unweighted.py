"""Unweighted metrics: each review counts once, regardless of how many elite years its author has."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
    year,
)

from starkiln.sources.raw import Sources
from starkiln.warehouse.reviews import get_latest_reviews
from starkiln.warehouse.star import Star


def tendency(star: Star) -> DataFrame:
    """Compute the fact table measures for every business, counting each review and author once."""
    grouped_reviews = star.weighted_reviews().groupBy(
        "business_id", "user_id", "has_account", "author_stars"
    )
    author_stats_df = grouped_reviews.agg(
        count("*").alias("reviews"),
        count("stars").alias("rated"),
        F.sum("stars").alias("stars"),
        F.sum("useful").alias("useful"),
    )
    measures_df = author_stats_df.groupBy("business_id").agg(
        F.sum("reviews").alias("number_of_reviews"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("average_stars"),
        F.sum("useful").alias("useful_reviews"),
        count_if("has_account").alias("elite_count"),
        avg("author_stars").alias("elite_average_stars"),
    )
    return (
        star.businesses()
        .join(measures_df, "business_id", "left")
        .fillna(0, ["number_of_reviews", "elite_count"])
    )


def state_usefulness(star: Star) -> DataFrame:
    """Aggregate account holders' reviews by state and useful-vote bucket: 'none', 'one', 'several' or 'unknown'."""
    useful = col("useful")
    vote_bucket = (
        when(useful == 0, "none")
        .when(useful == 1, "one")
        .when(useful > 1, "several")
        .otherwise("unknown")
    )
    return (
        star.with_business(star.weighted_reviews().filter("has_account"), "state")
        .groupBy("state", vote_bucket.alias("votes"))
        .agg(
            count("*").alias("number_of_reviews"),
            count_distinct("user_id").alias("author_count"),
            avg("stars").alias("average_stars"),
        )
    )


def elite_vs_other(sources: Sources) -> DataFrame:
    """Aggregate all current reviews by year and author's elite status, to show what an elite-only warehouse omits.

    `standing` is 'elite' in a year of elite status, 'other_year' in a member's other years, and 'never'
    for everyone else.
    """
    author_stats_df = (
        get_latest_reviews(sources.reviews)
        .filter(isnotnull("date"))
        .groupBy("user_id", year("date").alias("year"))
        .agg(
            count("*").alias("reviews"),
            *(F.sum(name).alias(f"{name}_sum") for name in ("stars", "useful")),
            *(count(name).alias(f"{name}_count") for name in ("stars", "useful")),
        )
    )
    # The collected set is bounded: at most one entry per calendar year for each member.
    members_df = sources.elite_years.groupBy("user_id").agg(
        collect_set("year").alias("elite_in")
    )
    elite_status = (
        when(isnull("elite_in"), "never")
        .when(array_contains("elite_in", col("year")), "elite")
        .otherwise("other_year")
    )
    return (
        author_stats_df.join(members_df, "user_id", "left")
        .groupBy("year", elite_status.alias("standing"))
        .agg(
            F.sum("reviews").alias("number_of_reviews"),
            count("user_id").alias("author_count"),
            try_divide(F.sum("stars_sum"), F.sum("stars_count")).alias("average_stars"),
            try_divide(F.sum("useful_sum"), F.sum("useful_count")).alias(
                "average_useful"
            ),
        )
    )
