"""Rating and review volume trends. Windows run over monthly or yearly aggregates, never individual reviews."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    month,
    sequence,
    try_divide,
    when,
    year,
)

from starkiln.functions.times import month_start
from starkiln.warehouse.star import Star

TRAILING_MONTHS = 12


def business_rating_trend(star: Star) -> DataFrame:
    """Compute each business's mean star rating per month, over the trailing twelve calendar months, and to date."""
    monthly_df = (
        star.reviews()
        .dropna(subset=["date", "stars"])
        .groupBy("business_id", month_start("date").alias("month_start"))
        .agg(count("*").alias("number_of_reviews"), F.sum("stars").alias("stars"))
        .join(star.businesses(), "business_id")
    )
    month_window = Window.partitionBy("business_id").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def compute_mean_rating(frame: WindowSpec) -> Column:
        return F.sum("stars").over(frame) / F.sum("number_of_reviews").over(frame)

    return monthly_df.select(
        "business_id",
        "month_start",
        "number_of_reviews",
        (col("stars") / col("number_of_reviews")).alias("month_rating"),
        compute_mean_rating(month_window.rangeBetween(1 - TRAILING_MONTHS, 0)).alias(
            "trailing_rating"
        ),
        compute_mean_rating(
            month_window.rangeBetween(Window.unboundedPreceding, 0)
        ).alias("running_rating"),
    )


def state_year_growth(star: Star) -> DataFrame:
    """Count reviews per state and year, zero-filling gaps, with a year-over-year growth factor and running total."""
    yearly_df = (
        star.reviews()
        .filter(isnotnull("date"))
        .groupBy("business_id", year("date").alias("counted_year"))
        .count()
        .join(star.businesses("state"), "business_id")
        .groupBy("state", "counted_year")
        .agg(F.sum("count").alias("count"))
    )
    next_observed_year = lead("counted_year").over(
        Window.partitionBy("state").orderBy("counted_year")
    )
    review_count = when(col("year") == col("counted_year"), col("count")).otherwise(0)
    gap_filled_df = (
        yearly_df.withColumn(
            "last_year", coalesce(next_observed_year - 1, "counted_year")
        )
        .withColumn("year", explode(sequence("counted_year", "last_year")))
        .select("state", "year", review_count.alias("number_of_reviews"))
    )
    year_window = Window.partitionBy("state").orderBy("year")
    return gap_filled_df.withColumns(
        {
            "growth_factor": try_divide(
                "number_of_reviews", lag("number_of_reviews").over(year_window)
            ),
            "running_reviews": F.sum("number_of_reviews").over(year_window),
        }
    )
