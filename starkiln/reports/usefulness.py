"""Reports comparing elite reviews with exactly one "useful" vote to those with none, by state.

These reports count a review once per elite year of its author, as the fact table does. For metrics that
count each review once, see `starkiln.analytics.unweighted`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from starkiln.functions.means import weighted_mean
from starkiln.operators.joins import shuffle_join
from starkiln.warehouse.fact import VOTE_KINDS
from starkiln.warehouse.star import Star
from starkiln.warehouse.views import SUMMARY_VIEW


def elite_useful_rating(star: Star) -> DataFrame:
    """Return the review-weighted mean business rating and the mean stars per vote group for each non-null state."""
    vote_ratings = [
        (F.sum(f"{kind}_stars") / F.sum(f"{kind}_rated")).alias(f"elite_{kind}_rating")
        for kind in VOTE_KINDS
    ]
    return (
        _business_totals(star)
        .filter(isnotnull("state"))
        .groupBy("state")
        .agg(
            weighted_mean(col("rating"), col("reviews")).alias(
                "average_business_rating"
            ),
            *vote_ratings,
        )
    )


def elite_useful_count(star: Star) -> DataFrame:
    """Return the `review_summary` counts for states with at least one review in either vote group."""
    has_matching_reviews = (col("elite_useful_reviews") > 0) | (
        col("elite_not_useful_reviews") > 0
    )
    return review_summary(star).filter(has_matching_reviews).drop("total_reviews")


def review_summary(star: Star) -> DataFrame:
    """Return each state's weighted review counts, per vote group and in total.

    `business_review_rows` is the review volume of businesses that declare a review count, where a
    business without reviews counts as one row.
    """
    review_volume = when(isnotnull("review_count"), coalesce("reviews", lit(1)))
    return (
        _business_totals(star)
        .groupBy("state")
        .agg(
            F.sum(review_volume).alias("business_review_rows"),
            *(
                F.sum(f"{kind}_reviews").alias(f"elite_{kind}_reviews")
                for kind in VOTE_KINDS
            ),
            F.sum("reviews").alias("total_reviews"),
        )
        .fillna(0)
    )


def review_summary_view(star: Star) -> DataFrame:
    """Return the `review_summary` rows through a warehouse view that is also available to later SQL queries."""
    return star.view(SUMMARY_VIEW)


def _business_totals(star: Star) -> DataFrame:
    return shuffle_join(
        star.businesses("state", "review_count"),
        star.vote_totals(),
        "business_id",
        "left",
    )
