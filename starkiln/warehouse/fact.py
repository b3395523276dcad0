"""The `tendency` fact table: one row per business with its dimension ids and measures.

The measures are equivalent to joining businesses, reviews, elite years and categories and grouping by
business. That join would fan out the largest table, so reviews are pre-aggregated instead, using
weights to account for elite years and a multiplier to account for categories.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    size,
    when,
)

from starkiln.functions.means import (
    round_to_stored_precision,
    weighted_mean,
    weighted_stars,
)
from starkiln.operators.joins import shuffle_join
from starkiln.operators.surrogate import with_surrogate_id
from starkiln.warehouse import listings
from starkiln.warehouse.layout import AMENITY_IDS, TABLES

# The two kinds of review compared on the dashboard, mapped to their exact "useful" vote count.
VOTE_KINDS = {"useful": 1, "not_useful": 0}


def average_stars() -> Column:
    """Aggregate weighted reviews into their weighted mean star rating."""
    return weighted_stars(col("stars"), col("weight"))


def rating() -> Column:
    """Aggregate weighted reviews into `average_stars`, rounded to the stored precision that reports use."""
    return round_to_stored_precision(average_stars())


def elite_count() -> Column:
    """Count the distinct authors of weighted reviews who still have an account."""
    return count_distinct(when(col("has_account"), col("user_id")))


def _declared_columns() -> list[Column | str]:
    return [
        "business_id",
        col("name").alias("business_name"),
        "review_count",
        col("stars").alias("business_stars"),
    ]


def fact_base_from_listings(raw_listings: DataFrame) -> DataFrame:
    """Build the fact columns that don't depend on reviews in a single pass over raw listings.

    All three amenity dimensions assign surrogate ids the same way, so the id is generated once and reused.
    """
    projected = listings.project_listings(
        raw_listings, "business_id", "name", "review_count", "stars", "category_names"
    )
    base_df = projected.select(
        *_declared_columns(),
        size("category_names").cast("long").alias("category_count"),
    )
    keyed_df = with_surrogate_id(base_df, ["business_id"], "number")
    return keyed_df.withColumns(
        dict.fromkeys(AMENITY_IDS.values(), col("number"))
    ).drop("number")


def fact_base_from_dimensions(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build the same columns as `fact_base_from_listings` from existing dimensions, reusing their ids."""
    id_lookups = [
        read_table(name).select("business_id", id_column)
        for name, id_column in AMENITY_IDS.items()
    ]
    category_counts = (
        read_table("business_category")
        .groupBy("business_id")
        .agg(count("*").alias("category_count"))
    )
    base_df = read_table("business").select(*_declared_columns())
    for lookup_df in (*id_lookups, category_counts):
        base_df = shuffle_join(base_df, lookup_df, "business_id", "left")
    return base_df.fillna({"category_count": 0})


def build_tendency_fact(base_df: DataFrame, weighted_reviews: DataFrame) -> DataFrame:
    """Build fact rows for the businesses in `base_df`, replacing any existing review measures."""
    measures = weighted_reviews.groupBy("business_id").agg(
        average_stars().alias("average_stars"),
        F.sum(col("useful") * col("weight")).alias("useful_reviews"),
        weighted_mean(col("author_stars"), col("weight")).alias("elite_average_stars"),
        elite_count().alias("elite_count"),
    )
    joined_df = shuffle_join(
        base_df.drop(*measures.columns[1:]), measures, "business_id", "left"
    )
    scaled_useful_reviews = col("useful_reviews") * greatest("category_count", lit(1))
    fact_df = joined_df.withColumn("useful_reviews", scaled_useful_reviews).fillna(
        {"elite_count": 0}
    )
    return fact_df.select(*TABLES["tendency"].names)


def vote_totals(weighted_reviews: DataFrame) -> DataFrame:
    """Compute each reviewed business's `rating`, total review weight (`reviews`) and three sums per vote kind.

    The sums are `<kind>_reviews` (total weight), `<kind>_rated` (weight of reviews with non-null stars) and
    `<kind>_stars` (weighted stars). All three include only authors who still have an account.
    """
    aggregates = [rating().alias("rating"), F.sum("weight").alias("reviews")]
    for kind, vote_count in VOTE_KINDS.items():
        weight = when(col("has_account") & (col("useful") == vote_count), col("weight"))
        aggregates += [
            F.sum(weight).alias(f"{kind}_reviews"),
            F.sum(when(isnotnull("stars"), weight)).alias(f"{kind}_rated"),
            F.sum(weight * col("stars")).alias(f"{kind}_stars"),
        ]
    return weighted_reviews.groupBy("business_id").agg(*aggregates)
