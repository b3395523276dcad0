"""Reports on how services, accessibility and opening days relate to ratings and review counts."""

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    when,
)

from starkiln.functions.cleaning import WIFI_TERMS
from starkiln.functions.means import mean_of_stored
from starkiln.operators.summaries import label_table, union_all
from starkiln.warehouse.layout import RESTAURANT_FLAGS, SERVICE_FLAGS
from starkiln.warehouse.star import Star

# The dashboard's labels for businesses open all weekend, closed all weekend and open on Saturday only.
OPEN_ALL_WEEKEND = "Ouvert"
CLOSED_ALL_WEEKEND = "Fermé"
OPEN_SATURDAY_ONLY = "Samedi Seulement"


def credit_cards(star: Star) -> DataFrame:
    """Count the businesses that do and don't accept credit cards by whole-star rating."""
    accepts_cards = col("accepts_credit_cards")
    return (
        star.businesses("accepts_credit_cards", "rating")
        .groupBy(F.round("rating").cast("int").alias("rounded_rating"))
        .agg(
            count_if(accepts_cards).alias("accepting"),
            count_if(~accepts_cards).alias("not_accepting"),
        )
        .orderBy(asc_nulls_last("rounded_rating"))
    )


def wheelchair(star: Star) -> DataFrame:
    """Return the mean declared stars by wheelchair accessibility, rounded to whole stars."""
    is_accessible = col("wheelchair_accessible")
    stars = col("stars")
    return star.businesses("wheelchair_accessible", "stars").agg(
        F.round(avg(when(is_accessible, stars))).alias("avg_rating_accessible"),
        F.round(avg(when(~is_accessible, stars))).alias("avg_rating_non_accessible"),
    )


def service_count(star: Star) -> DataFrame:
    """Return the mean rating by number of services offered (up to three), sorted by that number descending."""
    num_services = functools.reduce(
        operator.add, (col(name).cast("int") for name in SERVICE_FLAGS)
    )
    return (
        star.businesses(*SERVICE_FLAGS, "rating")
        .groupBy(num_services.alias("number_of_services"))
        .agg(mean_of_stored("rating").alias("average_rating"))
        .orderBy(desc("number_of_services"))
    )


def wifi_rating(star: Star) -> DataFrame:
    """Return the mean rating of businesses with free, paid and no wifi."""
    return _aggregate_by_wifi(
        star, "rating", mean_of_stored("rating").alias("average_rating")
    )


def wifi_reviews(star: Star) -> DataFrame:
    """Return the mean declared review count for free, paid and no wifi, rounded to a whole number."""
    return _aggregate_by_wifi(
        star, "review_count", F.round(avg("review_count")).alias("average_review_count")
    )


def restaurant_rating(star: Star) -> DataFrame:
    """Return the mean rating of restaurants and non-restaurants, rounded to one decimal place."""
    return _aggregate_by_business_type(
        star, "rating", F.round(mean_of_stored("rating"), 1).alias("average_rating")
    )


def restaurant_reviews(star: Star) -> DataFrame:
    """Return the mean declared review count of restaurants and non-restaurants."""
    return _aggregate_by_business_type(
        star, "review_count", avg("review_count").alias("average_review_count")
    )


def weekend_rating(star: Star) -> DataFrame:
    """Return the mean rating by weekend opening days, rounded to one decimal place.

    A day counts as open if its hours are not null. Businesses open on Sunday but not Saturday are excluded.
    """
    open_saturday = isnotnull("saturday")
    open_sunday = isnotnull("sunday")
    conditions = {
        OPEN_ALL_WEEKEND: open_saturday & open_sunday,
        CLOSED_ALL_WEEKEND: ~open_saturday & ~open_sunday,
        OPEN_SATURDAY_ONLY: open_saturday & ~open_sunday,
    }
    measure = F.round(mean_of_stored("rating"), 1).alias("average_rating")
    return _aggregate_by_label(
        star.businesses("saturday", "sunday", "rating"), "weekend", conditions, measure
    )


def _aggregate_by_wifi(star: Star, column: str, measure: Column) -> DataFrame:
    return (
        star.businesses("wifi", column)
        .filter(col("wifi").isin(*WIFI_TERMS))
        .groupBy("wifi")
        .agg(measure)
    )


def _aggregate_by_business_type(star: Star, column: str, measure: Column) -> DataFrame:
    """Aggregate restaurants (any restaurant flag true) and non-restaurants (all six false, none null)."""
    is_restaurant = functools.reduce(operator.or_, map(col, RESTAURANT_FLAGS))
    conditions = {"Restaurant": is_restaurant, "Non-Restaurant": ~is_restaurant}
    return _aggregate_by_label(
        star.businesses(*RESTAURANT_FLAGS, column), "business_type", conditions, measure
    )


def _aggregate_by_label(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column], measure: Column
) -> DataFrame:
    """Aggregate by mutually exclusive conditions in a single pass, returning a row even for empty groups."""
    label = coalesce(*(when(condition, name) for name, condition in conditions.items()))
    labelled_df = union_all(
        [
            df.withColumn(label_column, label),
            label_table(df.sparkSession, label_column, list(conditions)),
        ]
    )
    return (
        labelled_df.filter(isnotnull(label_column)).groupBy(label_column).agg(measure)
    )
