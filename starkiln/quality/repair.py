"""Quarantine source rows that would violate the warehouse's key constraints or column widths.

Deleting invalid rows from built tables would orphan their child rows and leave their contribution in
the fact table's measures. Filtering the sources instead keeps the star schema consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starkiln.functions import cleaning
from starkiln.functions.json_text import row_as_json
from starkiln.operators.joins import lookup_join
from starkiln.operators.summaries import union_all
from starkiln.sources.raw import Sources
from starkiln.sources.schemas import SOURCE_SCHEMAS, WEEKDAYS
from starkiln.sources.scratch import stage
from starkiln.warehouse.reviews import elite_members, select_review_versions
from starkiln.warehouse.storage import any_of, is_too_long, overflow_conditions


def repair_sources(sources: Sources) -> tuple[Sources, DataFrame]:
    """Return sources that load without constraint violations, along with the rejected rows.

    Each rejected row has a `source_table`, a JSON `record`, a `row_count` and a `reason`: 'too_wide',
    'no_year', 'no_account', 'repeated' (duplicates after the first occurrence), 'no_business' or
    'no_member'. Rejecting a parent row cascades to its child rows.
    """
    businesses = stage(_validate_listings(sources.businesses), "businesses")
    has_overflow = any_of(overflow_conditions(sources.reviewers).values())
    reviewers = stage(
        sources.reviewers.withColumn("reason", when(has_overflow, "too_wide")),
        "reviewers",
    )
    elite_years = stage(
        _validate_elite_years(sources.elite_years, reviewers), "elite_years"
    )
    validated_tables = {
        "businesses": businesses,
        "reviewers": reviewers,
        "elite_years": elite_years,
        "reviews": stage(
            _validate_reviews(sources, businesses, elite_years), "reviews"
        ),
    }
    clean_tables = {
        name: _kept(df).select(*SOURCE_SCHEMAS[name].names)
        for name, df in validated_tables.items()
    }
    return sources.replacing(**clean_tables), union_all(
        _get_rejected_rows(name, df) for name, df in validated_tables.items()
    )


def _validate_listings(listings: DataFrame) -> DataFrame:
    """Flag listings that exceed a column width. Categories are stored individually, so each name is checked."""
    has_overflow = any_of(
        [
            *overflow_conditions(listings.drop("categories")).values(),
            *(is_too_long(f"hours.{day}") for day in WEEKDAYS),
            is_too_long(cleaning.wifi_term("attributes.WiFi")),
            exists(cleaning.category_names("categories"), is_too_long),
        ]
    )
    return listings.withColumn("reason", when(has_overflow, "too_wide"))


def _validate_elite_years(elite_years: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Validate each user-year pair, returning one row for its first occurrence and one for any duplicates."""
    counts_df = elite_years.groupBy("user_id", "year").count()
    accounts = _kept(reviewers).select("user_id", lit(True).alias("has_account"))
    joined_df = lookup_join(
        counts_df, accounts, "user_id", "left", skewed_like=elite_years
    )
    reason = when(isnull("year"), "no_year").when(isnull("has_account"), "no_account")

    def make_outcome(rejection_reason: Column, row_count: Column) -> Column:
        return struct(
            rejection_reason.alias("reason"), row_count.cast("long").alias("row_count")
        )

    outcomes = array(
        make_outcome(reason, lit(1)),
        make_outcome(coalesce(reason, lit("repeated")), col("count") - 1),
    )
    return joined_df.select("user_id", "year", inline(outcomes)).filter(
        col("row_count") > 0
    )


def _validate_reviews(
    sources: Sources, businesses: DataFrame, elite_years: DataFrame
) -> DataFrame:
    """Flag all versions of a review if the version selected for loading is invalid.

    Only that version can violate a constraint, but rejecting it alone would let an earlier one replace it.
    Invalid reviews are identified from narrow columns and are usually few enough to avoid shuffling the text.
    """
    selected_df = select_review_versions(
        sources.reviews, elite_members(sources.elite_years)
    )
    for join_key, parent_df in (("business_id", businesses), ("user_id", elite_years)):
        parent_keys_df = (
            _kept(parent_df)
            .select(join_key, lit(True).alias(f"known_{join_key}"))
            .distinct()
        )
        selected_df = lookup_join(
            selected_df, parent_keys_df, join_key, "left", skewed_like=sources.reviews
        )
    reason = (
        when(is_too_long("review_id"), "too_wide")
        .when(isnotnull("business_id") & isnull("known_business_id"), "no_business")
        .when(isnull("known_user_id"), "no_member")
    )
    invalid_df = stage(
        selected_df.select("review_id", reason.alias("reason")).filter(
            isnotnull("reason")
        ),
        "broken",
    )
    return lookup_join(sources.reviews, invalid_df, "review_id", "left")


def _kept(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull("reason"))


def _get_rejected_rows(table: str, validated_df: DataFrame) -> DataFrame:
    row_count = (
        col("row_count") if "row_count" in validated_df.columns else lit(1).cast("long")
    )
    return validated_df.filter(isnotnull("reason")).select(
        lit(table).alias("source_table"),
        "reason",
        row_as_json(SOURCE_SCHEMAS[table].names).alias("record"),
        row_count.alias("row_count"),
    )
