"""Build the elite and review dimensions, and compute review weights for the fact table.

The warehouse stores only reviews by members who have had elite status. Its measures are defined over
reviews joined to the elite dimension, so a review counts once for each elite year of its author. That
join is never materialized: instead, each review's `weight` is the number of rows it would fan out to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    translate,
    when,
    xxhash64,
)

from starkiln.functions.cleaning import letters_only, shorter_than
from starkiln.operators.joins import fits_broadcast, lookup_join
from starkiln.operators.merging import latest_per_key
from starkiln.warehouse.layout import MAX_TEXT_LENGTH, TABLES

# Source rows with the same values in these columns are duplicates.
VERSION_KEY = ["review_id", "loaded_at"]


def build_elite_dimension(elite_years: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Join each year of elite status to the member's profile statistics, excluding deleted accounts."""
    return lookup_join(elite_years, reviewers, "user_id").select(*TABLES["elite"].names)


def elite_members(elite_years: DataFrame) -> DataFrame:
    """Return one row per member with their latest elite `year` and their row count as `elite_rows`."""
    valid_df = elite_years.filter(isnotnull("user_id"))
    return valid_df.groupBy("user_id").agg(
        F.max("year").alias("year"), count("*").alias("elite_rows")
    )


def weighted_members(elite_years: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Return one row per member with the same columns that `with_weights` adds to their reviews."""
    accounts = reviewers.select(
        "user_id", "average_stars", lit(True).alias("has_account")
    )
    members = elite_members(elite_years).join(accounts, "user_id", "left")
    return members.select(
        "user_id", *_weight_columns(when(col("has_account"), col("elite_rows")))
    )


def with_weights(reviews: DataFrame, elite_dimension: DataFrame) -> DataFrame:
    """Add `weight`, `has_account` (whether the author is in the elite dimension) and `author_stars`."""
    authors = elite_dimension.groupBy("user_id").agg(
        count("*").alias("elite_rows"), F.max("average_stars").alias("average_stars")
    )
    joined_df = lookup_join(reviews, authors, "user_id", "left")
    return joined_df.select(*reviews.columns, *_weight_columns(col("elite_rows")))


def _weight_columns(elite_row_count: Column) -> list[Column]:
    return [
        coalesce(elite_row_count, lit(1)).alias("weight"),
        elite_row_count.isNotNull().alias("has_account"),
        col("average_stars").alias("author_stars"),
    ]


def has_storable_text() -> Column:
    """Check whether a review's text is under the warehouse length limit; null if the text is null."""
    return shorter_than("text", MAX_TEXT_LENGTH)


def loaded_before(time: str) -> Column:
    """Check whether a review row was extracted before `time`, e.g. '2024-01-01'."""
    return col("loaded_at") < lit(time).cast("timestamp_ntz")


def get_latest_member_reviews(
    reviews: DataFrame, members: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join reviews to `members` and return the most recently loaded matching version of each review."""
    return latest_per_key(
        lookup_join(reviews, members, "user_id", skewed_like=skewed_like),
        ["review_id"],
        ["loaded_at"],
    )


def select_review_versions(
    reviews: DataFrame, members: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid version of each member review, without its text.

    Rows are filtered before deduplication, so a review falls back to its last valid version when a
    later one is too long or has an author outside `members`.
    """
    valid_df = reviews.filter(has_storable_text()).drop("text")
    return get_latest_member_reviews(
        valid_df, members, reviews if skewed_like is None else skewed_like
    )


def select_reviews_with_text(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows of `select_review_versions` with letter-only text, shuffling the text only once.

    If `members` is too large to broadcast, versions are selected on narrow columns. The text is joined back
    afterwards, deduplicated map-side before the shuffle; Spark eliminates that join if the text is unused.
    """
    valid_df = reviews.filter(has_storable_text())
    if fits_broadcast(members):
        latest_df = get_latest_member_reviews(valid_df, members)
    else:
        text_df = valid_df.groupBy(*VERSION_KEY).agg(any_value("text").alias("text"))
        latest_df = select_review_versions(reviews, members).join(
            text_df, VERSION_KEY, "left"
        )
    return latest_df.withColumn("text", letters_only("text"))


def with_text_digests(reviews: DataFrame) -> DataFrame:
    """Replace each text with a short letter-only hash, so loads can be compared without shuffling full texts.

    Equal cleaned texts have equal digests. The digest is null if the load would reject the text.
    """
    digest = translate(
        F.hex(xxhash64(letters_only("text"))), "0123456789", "ghijklmnop"
    )
    return reviews.withColumn("text", when(has_storable_text(), digest))


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each review, regardless of author or text."""
    return latest_per_key(reviews, ["review_id"], ["loaded_at"])
