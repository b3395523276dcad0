"""Review trends over time. Reviews are pre-aggregated by business and period to avoid join skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, lit, month, year

from starkiln.reports.states import businesses_in_state
from starkiln.warehouse.star import Star


def monthly_rating(star: Star, business_name: str) -> DataFrame:
    """Return the monthly mean stars of each business with the given name, rounded to two decimal places."""
    businesses = star.businesses("name").filter(col("name") == lit(business_name))
    monthly_ratings_df = (
        star.reviews_around(businesses)
        .groupBy(
            "business_id", year("date").alias("year"), month("date").alias("month")
        )
        .agg(F.round(avg("stars"), 2).alias("average_rating"))
    )
    return (
        monthly_ratings_df.join(businesses, "business_id", "left_semi")
        .select(
            "business_id",
            lit(business_name).alias("business_name"),
            "year",
            "month",
            "average_rating",
        )
        .orderBy("business_id", asc_nulls_last("year"), asc_nulls_last("month"))
    )


def state_year_reviews(star: Star, state: str) -> DataFrame:
    """Count reviews per year in the given state."""
    businesses = businesses_in_state(star, state)
    yearly_counts_df = (
        star.reviews_around(businesses)
        .groupBy("business_id", year("date").alias("year"))
        .count()
    )
    return (
        yearly_counts_df.join(businesses, "business_id", "left_semi")
        .groupBy("year")
        .agg(F.sum("count").alias("number_of_reviews"))
        .select("number_of_reviews", "year", lit(state).alias("state"))
        .orderBy(asc_nulls_last("year"))
    )
