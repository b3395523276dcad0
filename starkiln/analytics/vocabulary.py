"""Associations between review words and star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    posexplode_outer,
    sort_array,
    when,
)

from starkiln.functions.cleaning import words
from starkiln.warehouse.star import Star


def word_ratings(star: Star) -> DataFrame:
    """Compute each word's total occurrences, the number of reviews containing it, and their mean star rating.

    Sorting a review's words makes duplicates adjacent, so first occurrences are detected locally and
    only per-word aggregates are shuffled.
    """
    sorted_words_df = star.reviews().select(
        "stars", sort_array(words("text")).alias("words")
    )
    # With a non-outer explode, Spark would infer an empty-array filter that splits every text a second time.
    occurrences_df = sorted_words_df.select(
        "*", posexplode_outer("words").alias("index", "word")
    )
    is_first_occurrence = ~get("words", col("index") - 1).eqNullSafe(col("word"))
    return (
        occurrences_df.filter(isnotnull("word"))
        .withColumn("first_use", is_first_occurrence)
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            count_if("first_use").alias("number_of_reviews"),
            avg(when(col("first_use"), col("stars"))).alias("average_stars"),
        )
    )
