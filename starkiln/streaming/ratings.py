"""Incrementally update rating aggregates from the review stream.

Each job stores the latest eligible version of every review, without its text. A micro-batch produces signed
deltas against that table, positive for a new version and negative for the one it replaces. Only the aggregated
deltas are added to the stored totals, so shuffle and write volume are proportional to the batch size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.means import (
    UNITS_PER_ONE,
    round_to_stored_precision,
    to_fixed_point,
)
from starkiln.functions.times import month_start
from starkiln.operators.merging import MergeRule
from starkiln.operators.narrowing import prefilter_by_keys
from starkiln.operators.summaries import union_all
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.versioned import VersionedStore
from starkiln.streaming.runner import start_job
from starkiln.warehouse.reviews import (
    elite_members,
    has_storable_text,
    get_latest_member_reviews,
    weighted_members,
)

LATEST_LOAD = MergeRule(key=["review_id"], newest_by=["loaded_at"])
MONTH_TOTALS = MergeRule(
    key=["business_id", "month_start"], summed=["reviews", "rated", "stars"]
)
BUSINESS_TOTALS = MergeRule(key=["business_id"], summed=["weight", "stars"])
STATE_TOTALS = MergeRule(key=["state"], summed=["rated_businesses", "rating_units"])


def maintain_monthly_ratings(
    reviews: DataFrame, sources: Sources, root: str, every: str | None = None
) -> StreamingQuery:
    """Update the totals read by `monthly_ratings`. A revised review also corrects its previous month and business."""
    store = VersionedStore(sources.spark, root)

    def process_batch(batch_df: DataFrame) -> None:
        members_df = elite_members(
            prefilter_by_keys(sources.elite_years, batch_df, "user_id")
        )
        latest_df = get_latest_member_reviews(
            batch_df, members_df.select("user_id")
        ).drop("user_id")
        upsert_result = store.upsert("monthly_reviews", latest_df, LATEST_LOAD)
        sign = col("sign")
        deltas_df = upsert_result.changes().select(
            *MONTH_TOTALS.key,
            sign.alias("reviews"),
            (sign * isnotnull("stars").cast("int")).alias("rated"),
            (sign * zeroifnull("stars")).alias("stars"),
        )
        monthly_deltas_df = stage(
            MONTH_TOTALS.apply(deltas_df.filter(isnotnull("month_start"))), "changes"
        )
        business_ids_df = prefilter_by_keys(
            sources.businesses.select("business_id"), monthly_deltas_df, "business_id"
        )
        store.upsert(
            "month_totals",
            monthly_deltas_df.join(business_ids_df, "business_id"),
            MONTH_TOTALS,
        )

    stream_df = _screen_and_drop_text(reviews, month_start("date").alias("month_start"))
    return start_job("monthly_ratings", stream_df, store, process_batch, every)


def monthly_ratings(store: VersionedStore) -> DataFrame:
    """Return the review count and average rating per known business and month."""
    return store.read("month_totals").select(
        *MONTH_TOTALS.key,
        col("reviews").alias("number_of_reviews"),
        try_divide("stars", "rated").alias("average_rating"),
    )


def maintain_state_ratings(
    reviews: DataFrame, sources: Sources, root: str, every: str | None = None
) -> StreamingQuery:
    """Update the totals read by `state_ratings`, propagating review changes to businesses and then to states."""
    store = VersionedStore(sources.spark, root)

    def process_batch(batch_df: DataFrame) -> None:
        members_df = weighted_members(
            prefilter_by_keys(sources.elite_years, batch_df, "user_id"),
            prefilter_by_keys(sources.reviewers, batch_df, "user_id"),
        )
        latest_df = get_latest_member_reviews(
            batch_df, members_df.select("user_id", "weight")
        ).drop("user_id")
        signed_weight = col("sign") * col("weight")
        deltas_df = (
            store.upsert("weighted_reviews", latest_df, LATEST_LOAD)
            .changes()
            .dropna(subset=["business_id", "stars"])
            .select(
                "business_id",
                signed_weight.alias("weight"),
                (signed_weight * col("stars")).alias("stars"),
            )
        )
        upsert_result = store.upsert(
            "business_totals", BUSINESS_TOTALS.apply(deltas_df), BUSINESS_TOTALS
        )
        states_df = prefilter_by_keys(
            sources.businesses.select("business_id", "state"),
            upsert_result.incoming(),
            "business_id",
        )
        rating_deltas_df = _compute_rating_deltas(
            upsert_result.previous(), upsert_result.incoming()
        ).join(states_df, "business_id")
        store.upsert(
            "state_totals",
            STATE_TOTALS.apply(rating_deltas_df.drop("business_id")),
            STATE_TOTALS,
        )

    return start_job(
        "state_ratings", _screen_and_drop_text(reviews), store, process_batch, every
    )


def state_ratings(store: VersionedStore) -> DataFrame:
    """Return the number of rated businesses and their average rating for each state that has any."""
    average_rating = col("rating_units") / (col("rated_businesses") * UNITS_PER_ONE)
    return store.read("state_totals").select(
        "state", "rated_businesses", average_rating.alias("average_rating")
    )


def _screen_and_drop_text(reviews: DataFrame, *extra_cols: Column) -> DataFrame:
    """Filter the stream to storable text and drop that column, as the scan can't be pruned inside a micro-batch."""
    return reviews.filter(has_storable_text()).select(
        "review_id", "loaded_at", "user_id", "business_id", "stars", *extra_cols
    )


def _compute_rating_deltas(previous_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Compute the change in each business's rated status and fixed-point rating when the deltas are applied."""

    def compute_rating(condition: Column) -> Column:
        stars, weight = (
            F.sum(when(condition, col(name))) for name in ("stars", "weight")
        )
        return to_fixed_point(
            round_to_stored_precision(try_divide(stars, weight))
        ).cast("long")

    ratings_df = (
        union_all([previous_df.withColumn("held", lit(True)), deltas_df])
        .groupBy("business_id")
        .agg(
            compute_rating(col("held")).alias("old"),
            compute_rating(lit(True)).alias("new"),
        )
    )
    return ratings_df.select(
        "business_id",
        (isnotnull("new").cast("int") - isnotnull("old").cast("int")).alias(
            "rated_businesses"
        ),
        (zeroifnull("new") - zeroifnull("old")).alias("rating_units"),
    )
