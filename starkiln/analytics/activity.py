"""Check-in activity in relation to opening hours, categories and reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    hour,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    unix_date,
    weekday,
    zeroifnull,
)

from starkiln.functions.cleaning import clean_category_names
from starkiln.functions.times import is_open_at, month_start, opening_span
from starkiln.operators.joins import lookup_join
from starkiln.operators.summaries import union_all
from starkiln.warehouse.checkins import explode_visits, distinct_visits
from starkiln.warehouse.layout import DAYS
from starkiln.warehouse.star import Star

MONTH_ACTIVITY = "business_month_activity"


def checkins_by_opening_hours(star: Star, checkins_df: DataFrame) -> DataFrame:
    """Count total check-ins and check-ins during opening hours, per business and weekday (1 is Monday).

    Opening hours are joined before records are exploded into visits, which greatly increases the row count.
    """
    hours_df = star.businesses(*DAYS).select(
        "business_id", array(*map(opening_span, DAYS)).alias("week")
    )
    visits_df = explode_visits(lookup_join(checkins_df, hours_df, "business_id"))
    is_open = is_open_at(col("week"), col("visited_at"))
    return (
        visits_df.select("business_id", "visited_at", is_open.alias("is_open"))
        .distinct()
        .groupBy("business_id", (weekday("visited_at") + 1).alias("weekday"))
        .agg(count("*").alias("checkin_count"), count_if("is_open").alias("while_open"))
    )


def business_month_activity(star: Star, checkins_df: DataFrame) -> DataFrame:
    """Build a monthly fact table of check-ins and reviews per business, using a union to avoid join fan-out."""
    reviews_df = star.reviews().select(
        "business_id", "date", "stars", lit(True).alias("is_review")
    )
    visits_df = distinct_visits(checkins_df).select(
        "business_id", col("visited_at").alias("date"), lit(False).alias("is_review")
    )
    return (
        union_all([reviews_df.filter(isnotnull("date")), visits_df])
        .groupBy("business_id", month_start("date").alias("month_start"))
        .agg(
            count_if("is_review").alias("number_of_reviews"),
            count_if(~col("is_review")).alias("checkin_count"),
            avg("stars").alias("average_stars"),
        )
        .join(star.businesses(), "business_id")
    )


def category_peak_hours(star: Star, checkins_df: DataFrame) -> DataFrame:
    """Find the hour of the week with the most check-ins for each trimmed category. Ties go to the earliest hour.

    Visits are pre-aggregated by business and hour, so at most 168 rows per business are exploded by category.
    """
    hour_of_week_cols = ["weekday", "hour"]
    peak_sort_key = struct(-col("checkins"), *hour_of_week_cols)
    return (
        distinct_visits(checkins_df)
        .groupBy(
            "business_id",
            (weekday("visited_at") + 1).alias("weekday"),
            hour("visited_at").alias("hour"),
        )
        .count()
        .join(star.businesses("category_names"), "business_id")
        .withColumn("category_name", explode(clean_category_names("category_names")))
        .groupBy("category_name", *hour_of_week_cols)
        .agg(F.sum("count").alias("checkins"))
        .groupBy("category_name")
        .agg(
            F.sum("checkins").alias("checkin_count"),
            *(
                min_by(name, peak_sort_key).alias(f"peak_{name}")
                for name in hour_of_week_cols
            ),
            F.max("checkins").alias("peak_checkins"),
        )
    )


def checkins_around_reviews(
    star: Star, checkins_df: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the mean check-ins at known businesses in the `days` before and after a review, per star rating.

    Both windows exclude the day of the review. To avoid joining reviews to visits, both are aggregated into one
    daily time series per business and summed with a sliding window. Partition size is bounded by the date range.
    """
    reviews_df = (
        star.reviews()
        .dropna(subset=["date", "stars"])
        .select("business_id", "date", "stars")
    )
    visits_df = distinct_visits(checkins_df).withColumnRenamed("visited_at", "date")
    daily_df = (
        union_all([reviews_df, visits_df])
        .groupBy("business_id", unix_date(to_date("date")).alias("day"), "stars")
        .agg(
            count("stars").alias("reviews"), count_if(isnull("stars")).alias("checkins")
        )
        .join(star.businesses(), "business_id")
    )
    day_window = Window.partitionBy("business_id").orderBy("day")
    frames = {
        "checkins_before": day_window.rangeBetween(-days, -1),
        "checkins_after": day_window.rangeBetween(1, days),
    }
    weighted_means = [
        (F.sum(col(name) * col("reviews")) / F.sum("reviews")).alias(name)
        for name in frames
    ]
    return (
        daily_df.withColumns(
            {
                name: zeroifnull(F.sum("checkins").over(frame))
                for name, frame in frames.items()
            }
        )
        .filter(isnotnull("stars"))
        .groupBy("stars")
        .agg(F.sum("reviews").alias("number_of_reviews"), *weighted_means)
    )
