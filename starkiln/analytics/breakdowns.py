"""Ratings and reach broken down by price, services, category and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
)

from starkiln.functions.cleaning import clean_category_names
from starkiln.functions.means import round_to_stored_precision, mean_of_stored
from starkiln.operators.summaries import union_all
from starkiln.reports.categories import cube_by_state_and_category
from starkiln.warehouse import fact
from starkiln.warehouse.layout import SERVICE_FLAGS
from starkiln.warehouse.star import LiveStar, Star

# 2 ** 14 HyperLogLog registers: a standard error under 1%, and exact counts for small groups.
SKETCH_PRECISION = 14


def price_range_rating(star: LiveStar) -> DataFrame:
    """Aggregate ratings and source-reported review counts by price level (1 to 4).

    Requires the raw listings, because the restaurant dimension stores the price range as a flag.
    """
    return (
        star.businesses("price_level", "review_count", "rating")
        .groupBy("price_level")
        .agg(
            count("*").alias("business_count"),
            mean_of_stored("rating").alias("average_rating"),
            avg("review_count").alias("average_review_count"),
        )
    )


def top_categories_per_state(
    star: Star, top_n: int = 10, min_rated_businesses: int = 3
) -> DataFrame:
    """Return the top-rated categories per non-null state, trimming names to merge whitespace variants."""
    rated_df = star.businesses("state", "category_names", "rating").dropna(
        subset=["state", "rating"]
    )
    categories_df = (
        rated_df.withColumn(
            "category_name", explode(clean_category_names("category_names"))
        )
        .groupBy("state", "category_name")
        .agg(
            count("*").alias("rated_businesses"),
            round_to_stored_precision(mean_of_stored("rating")).alias("average_rating"),
        )
        .filter(col("rated_businesses") >= min_rated_businesses)
    )
    rank_window = Window.partitionBy("state").orderBy(
        desc("average_rating"), desc("rated_businesses"), "category_name"
    )
    # Spark pushes the rank limit into each task before the shuffle, so large states stay cheap to rank.
    top_df = categories_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_df.select(
        "state", "place", "category_name", "rated_businesses", "average_rating"
    )


def service_profile_cube(star: Star) -> DataFrame:
    """Compute the mean rating for every combination of services and wifi. A null dimension marks a subtotal."""
    dimension_cols = [*SERVICE_FLAGS, "wifi"]
    cube = star.businesses(*dimension_cols, "rating").cube(*dimension_cols)
    return cube.agg(
        count("*").alias("business_count"),
        mean_of_stored("rating").alias("average_rating"),
    )


def geography_rollup(star: Star) -> DataFrame:
    """Compute the map's drill-down metrics at `grain` 'city', 'state' and 'all'.

    A single rollup runs over a union of three row types: a business's listing, its rating, and its elite authors.
    The last two are computed in one pass over the reviews.
    """
    reviews_df = star.weighted_reviews().withColumn(
        "member", when(col("has_account"), col("user_id"))
    )
    grouped_reviews = reviews_df.groupingSets(
        [["business_id"], ["business_id", "member"]], "business_id", "member"
    )
    review_stats_df = grouped_reviews.agg(
        when(grouping("member") == 1, fact.rating()).alias("rating")
    )
    listings_df = star.businesses("state", "city", "review_count").withColumn(
        "listed", lit(True)
    )
    grain = (
        when(grouping_id() == 0, "city")
        .when(grouping_id() == 1, "state")
        .otherwise("all")
    )
    metrics_df = (
        union_all([listings_df, star.with_business(review_stats_df, "state", "city")])
        .rollup("state", "city")
        .agg(
            grain.alias("grain"),
            count("listed").alias("business_count"),
            mean_of_stored("rating").alias("average_rating"),
            avg("review_count").alias("average_review_count"),
            count_distinct("member").alias("elite_members"),
        )
    )
    return metrics_df.select("grain", *metrics_df.drop("grain").columns)


def elite_reach_cube(star: Star) -> DataFrame:
    """Estimate the number of distinct elite authors by state and category, with totals.

    Authors are pre-aggregated into a HyperLogLog sketch per business, so review rows never fan out across
    categories or cube levels.
    """
    business_sketches_df = (
        star.reviews()
        .groupBy("business_id")
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("authors"))
    )
    merged_sketches_df = (
        business_sketches_df.join(
            star.businesses("state", "category_names"), "business_id"
        )
        .select("state", explode("category_names").alias("category_name"), "authors")
        .groupBy("state", "category_name")
        .agg(hll_union_agg("authors").alias("authors"))
    )
    return cube_by_state_and_category(
        merged_sketches_df,
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_members"),
    )
