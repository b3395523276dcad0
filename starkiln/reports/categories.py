"""Reports on business ratings by category and state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_first,
    grouping_id,
    lit,
    when,
)

from starkiln.functions.means import mean_of_stored
from starkiln.warehouse.star import Star

# The dashboard's labels for the totals over all states and over all categories.
ALL_STATES = "Total"
ALL_CATEGORIES = "All Categories"


def category_rating(star: Star) -> DataFrame:
    """Return the mean business rating per category, rounded to whole stars, highest first."""
    return (
        star.categories("rating")
        .groupBy("category_name")
        .agg(F.round(mean_of_stored("rating")).alias("average_rating"))
        .orderBy(desc_nulls_first("average_rating"))
    )


def category_detail(star: Star, category: str) -> DataFrame:
    """Return the distinct pairs of whole-star rating and declared review count in the given category."""
    category_df = star.categories("review_count").filter(
        col("category_name") == lit(category)
    )
    return (
        star.with_measure(category_df, "rating")
        .select(F.round("rating").cast("int").alias("rounded_rating"), "review_count")
        .distinct()
        .orderBy(asc_nulls_last("rounded_rating"))
    )


def state_category_cube(star: Star) -> DataFrame:
    """Return the mean declared stars by state and category. Totals count a business once per category."""
    return cube_by_state_and_category(
        star.categories("state", "stars"), avg("stars").alias("average_stars")
    )


def cube_by_state_and_category(df: DataFrame, measure: Column) -> DataFrame:
    """Aggregate a measure at `grouping_level` 0 (state and category), 1 (state), 2 (category) and 3 (grand total).

    Totals are identified by grouping level rather than by null values, so a null state remains a separate group.
    """
    cube_df = df.cube("state", "category_name").agg(
        grouping_id().cast("int").alias("grouping_level"), measure
    )
    level = col("grouping_level")
    total_labels = {
        "state": when(level.isin(2, 3), ALL_STATES).otherwise(col("state")),
        "category_name": when(level.isin(1, 3), ALL_CATEGORIES).otherwise(
            col("category_name")
        ),
    }
    return cube_df.withColumns(total_labels).withColumnRenamed(
        "category_name", "category"
    )
