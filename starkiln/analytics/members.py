"""Cohort retention of elite members, by elite status and review activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    first,
    isnotnull,
    lit,
    when,
    year,
)

from starkiln.operators.summaries import union_all
from starkiln.warehouse.star import Star


def cohort_retention(star: Star) -> DataFrame:
    """Compute yearly retention per `cohort`, grouping members of the elite dimension by their first elite year.

    Returns one row for each year, from the cohort year on, in which any member was elite or wrote a review included
    in the warehouse. `retention` is the fraction of the cohort that is elite in that year.
    """
    elite_df = star.table("elite").select(
        "user_id", "year", lit(True).alias("is_elite")
    )
    reviews_df = star.reviews().select(
        "user_id", year("date").alias("year"), lit(False).alias("is_elite")
    )
    member_years_df = (
        union_all([elite_df, reviews_df])
        .filter(isnotnull("year"))
        .groupBy("user_id", "year")
        .agg(
            bool_or("is_elite").alias("is_elite"),
            count_if(~col("is_elite")).alias("reviews"),
        )
    )
    # In both windows, each partition has at most one row per calendar year.
    first_elite_year = F.min(when(col("is_elite"), col("year"))).over(
        Window.partitionBy("user_id")
    )
    cohort_size = first("elite_members").over(
        Window.partitionBy("cohort").orderBy("year")
    )
    return (
        member_years_df.withColumn("cohort", first_elite_year)
        .filter(col("year") >= col("cohort"))
        .groupBy("cohort", "year")
        .agg(
            count_if("is_elite").alias("elite_members"),
            count_if(col("reviews") > 0).alias("writing_members"),
            F.sum("reviews").alias("number_of_reviews"),
        )
        .withColumn("retention", col("elite_members") / cohort_size)
    )
