"""Audits and profiles of the raw review table and its keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    year,
)

from starkiln.operators.copies import repeat_rows
from starkiln.operators.frequent import find_heavy_hitters
from starkiln.operators.joins import lookup_join
from starkiln.operators.summaries import union_all
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.stores import TableStore
from starkiln.warehouse.reviews import (
    VERSION_KEY,
    get_latest_reviews,
    elite_members,
    has_storable_text,
)

REVIEW_QUARANTINE = "review_quarantine"

# Inclusive upper bound of each delay band, in calendar days from the review date to extraction.
DELAY_BANDS = {
    "before_date": -1,
    "next_day": 1,
    "within_week": 7,
    "within_month": 31,
    "within_year": 366,
}

LENGTH_PER_MILLES = (500, 900, 990, 999)


def reconcile_review_load(sources: Sources, target: TableStore) -> DataFrame:
    """Count source review rows by load year and outcome, and quarantine the dropped rows.

    The outcome is the first match among 'not_elite', 'no_text', 'too_long', 'superseded' (by a later
    valid version), 'copy' (a duplicate of the loaded row) and 'kept'. Dropped rows are written to
    `REVIEW_QUARANTINE` with all their columns and without deduplication.
    """
    outcomes_df = stage(_count_version_outcomes(sources), "outcomes")
    version_key = struct(*VERSION_KEY).alias("version")
    reasons_df = outcomes_df.filter(col("outcome") != "kept").select(
        version_key, "outcome", "rows"
    )
    flagged_df = stage(
        lookup_join(
            sources.reviews.select("*", version_key), reasons_df, "version"
        ).drop("version"),
        "dropped",
    )
    # Quarantine all rows of a dropped version. Only loaded versions are deduplicated and re-expanded to exclude one row.
    is_duplicate = col("outcome") == "copy"
    duplicates_df = repeat_rows(
        flagged_df.filter(is_duplicate).dropDuplicates(VERSION_KEY), "rows"
    )
    dropped_df = union_all([flagged_df.filter(~is_duplicate), duplicates_df])
    target.write(
        REVIEW_QUARANTINE, dropped_df.select(*sources.reviews.columns, "outcome")
    )
    by_year = outcomes_df.groupBy(year("loaded_at").alias("load_year"), "outcome")
    return by_year.agg(F.sum("rows").alias("row_count"))


def _count_version_outcomes(sources: Sources) -> DataFrame:
    """Count `rows` per review version and `outcome` without shuffling the review text."""
    counts_df = sources.reviews.groupBy(
        *VERSION_KEY, "user_id", has_storable_text().alias("storable")
    ).count()
    members = elite_members(sources.elite_years)
    rejection_reason = (
        when(isnull("elite_rows"), "not_elite")
        .when(isnull("storable"), "no_text")
        .when(~col("storable"), "too_long")
    )
    joined_df = lookup_join(
        counts_df, members, "user_id", "left", skewed_like=sources.reviews
    )
    versions_df = stage(
        joined_df.select(*VERSION_KEY, "count", rejection_reason.alias("rejection")),
        "versions",
    )

    revised_df = (
        versions_df.filter(isnull("rejection"))
        .groupBy("review_id")
        .agg(F.max("loaded_at").alias("last_loaded_at"), count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
    drop_reason = coalesce(
        "rejection", when(col("loaded_at") < col("last_loaded_at"), "superseded")
    )
    kept_count = drop_reason.isNull().cast("long")
    outcomes = array(
        struct(lit("kept").alias("outcome"), kept_count.alias("rows")),
        struct(
            coalesce(drop_reason, lit("copy")).alias("outcome"),
            (col("count") - kept_count).alias("rows"),
        ),
    )
    return (
        lookup_join(versions_df, revised_df, "review_id", "left")
        .select(*VERSION_KEY, inline(outcomes))
        .filter(col("rows") > 0)
    )


def find_source_key_violations(sources: Sources) -> DataFrame:
    """Return the duplicate keys and orphaned foreign keys in the raw sources, with their row counts."""

    def count_by_key(df: DataFrame, key: str) -> DataFrame:
        return df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("row_count"))

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return count_by_key(df, key).filter(col("row_count") > 1)

    def find_orphaned_keys(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
        return count_by_key(df, key).join(parent_df, key, "left_anti")

    violations = {
        "review_repeated": find_duplicate_keys(sources.reviews, "review_id"),
        "checkin_repeated": find_duplicate_keys(sources.checkins, "business_id"),
        "review_business_missing": find_orphaned_keys(
            sources.reviews, "business_id", sources.businesses
        ),
        "review_author_missing": find_orphaned_keys(
            sources.reviews, "user_id", sources.reviewers
        ),
        "elite_user_missing": find_orphaned_keys(
            sources.elite_years, "user_id", sources.reviewers
        ),
        "checkin_business_missing": find_orphaned_keys(
            sources.checkins, "business_id", sources.businesses
        ),
    }
    return union_all(
        keys_df.toDF("key_value", "row_count").select(
            lit(violation).alias("problem"), "*"
        )
        for violation, keys_df in violations.items()
    )


def reconcile_declared_totals(sources: Sources) -> DataFrame:
    """Compare each listing's declared review count and stars with its source reviews from all authors."""
    rounded_avg_stars = F.round(avg("stars") * 2) / 2
    actual_df = (
        get_latest_reviews(sources.reviews)
        .groupBy("business_id")
        .agg(count("*").alias("found_reviews"), rounded_avg_stars.alias("found_stars"))
    )
    joined_df = sources.businesses.join(actual_df, "business_id", "left").fillna(
        {"found_reviews": 0}
    )
    return joined_df.select(
        "business_id",
        col("review_count").alias("declared_reviews"),
        "found_reviews",
        (col("review_count") - col("found_reviews")).alias("review_gap"),
        col("stars").alias("declared_stars"),
        "found_stars",
        (col("stars") == col("found_stars")).alias("stars_agree"),
    )


def count_revisions_by_column(sources: Sources) -> DataFrame:
    """Count reviews with multiple versions and, per column, those whose first and latest values differ.

    Columns are compared by fixed-width hashes, which avoids shuffling text and sorting rows.
    """
    columns = [name for name in sources.reviews.columns if name not in VERSION_KEY]
    hashes_df = sources.reviews.select(
        *VERSION_KEY, *(xxhash64(name).alias(name) for name in columns)
    )
    change_flags_df = hashes_df.groupBy("review_id").agg(
        (F.min("loaded_at") < F.max("loaded_at")).alias("is_revised"),
        *(
            (min_by(name, "loaded_at") != max_by(name, "loaded_at")).alias(name)
            for name in columns
        ),
    )
    change_counts = [count_if(name).alias(name) for name in columns]
    totals_df = change_flags_df.agg(
        count_if("is_revised").alias("revised_reviews"), *change_counts
    )
    unpivoted_df = totals_df.unpivot(
        "revised_reviews", columns, "column_name", "changed_reviews"
    )
    return unpivoted_df.select("column_name", "revised_reviews", "changed_reviews")


def summarize_load_delay(sources: Sources) -> DataFrame:
    """Summarize raw review rows by review year and extraction `delay`.

    The delay is one of `DELAY_BANDS`, 'later' if it exceeds all bands, or 'undated' for rows without a date.
    """
    delay_days = datediff("loaded_at", "date")
    bands = [
        when(delay_days <= max_days, band) for band, max_days in DELAY_BANDS.items()
    ]
    delay_band = coalesce(
        *bands, when(delay_days.isNull(), "undated").otherwise("later")
    )
    by_delay = sources.reviews.groupBy(
        year("date").alias("year"), delay_band.alias("delay")
    )
    return by_delay.agg(
        count("*").alias("row_count"), F.max(delay_days).alias("longest_days")
    )


def find_hot_review_keys(sources: Sources, one_in: int = 500) -> DataFrame:
    """Find the businesses and authors that account for at least `1 / one_in` of the raw review rows."""
    return union_all(
        find_heavy_hitters(sources.reviews, column, one_in).select(
            lit(column).alias("column_name"),
            col(column).alias("key_value"),
            col("row_count").alias("approx_rows"),
        )
        for column in ("business_id", "user_id")
    )


def text_length_quantiles(sources: Sources) -> DataFrame:
    """Compute review length percentiles per star rating to assess the impact of the length limit.

    Uses the nearest-rank method. There are few distinct lengths, so a histogram is both exact and
    smaller than per-partition quantile sketches would be.
    """
    lengths_df = sources.reviews.select(
        *VERSION_KEY, "stars", length("text").alias("length")
    )
    histogram_df = (
        get_latest_reviews(lengths_df)
        .filter(isnotnull("length"))
        .groupBy("stars", "length")
        .count()
    )
    rating_window = Window.partitionBy("stars")
    return (
        histogram_df.withColumn("text_count", F.sum("count").over(rating_window))
        .withColumn("no_longer", F.sum("count").over(rating_window.orderBy("length")))
        .withColumn("per_mille", explode(lit(list(LENGTH_PER_MILLES))))
        .filter(col("no_longer") * 1000 >= col("text_count") * col("per_mille"))
        .groupBy("stars", "per_mille", "text_count")
        .agg(F.min("length").alias("approx_length"))
    )
