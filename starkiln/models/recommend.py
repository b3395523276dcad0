"""Recommend open businesses to elite members.

A business's score for a member is the rating predicted by the offset model, plus a bonus for matching the
member's location and category preferences. The bonus grows with the share of the member's stars given to
the business's state, and to its primary category within that state.

The exact top k is found without scoring every pair. Each business belongs to three *candidate pools* (the
`shelf` column): global, state, and category within state. Pools are sorted by quality and paginated. The
bonus never decreases from a pool to a narrower one, so a member's top businesses are among the highest-ranked
unreviewed ones in the global pool and in the pools where they have reviews.

Pruning keeps the shuffle small. A first page with enough unreviewed businesses gives a lower bound on the
member's k-th best score. The highest bound is their *score threshold* (the `bar` column), and pools and
businesses below it are pruned.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from starkiln.functions.cleaning import clean_category_names
from starkiln.functions.means import to_fixed_point
from starkiln.models.offsets import OffsetModel, fit_offsets
from starkiln.models.scale import clip_stars
from starkiln.operators.joins import lookup_join
from starkiln.operators.narrowing import filter_by_keys
from starkiln.operators.ordered import with_position
from starkiln.operators.summaries import union_all
from starkiln.sources.scratch import stage
from starkiln.warehouse.reviews import elite_members
from starkiln.warehouse.star import LiveStar, Star

# The bonus, in stars, for a state and for a category within it that received all of a member's stars.
STATE_BONUS = 1.0
CATEGORY_BONUS = 0.5

# Smoothing term added to each member's star total, so a single review doesn't imply a strong preference.
PRIOR_STARS = 3.0

SCORE_DECIMALS = 6

EVERYTHING, STATE, KIND = range(3)
GLOBAL_POOL_KEY = "{}"


def recommend(star: LiveStar, top_k: int = 10) -> DataFrame:
    """Return each elite member's `top_k` open businesses that they haven't reviewed, ranked by `place`.

    Any source review excludes a business, even one that the warehouse dropped. Members without
    reviews get the top businesses overall.
    """
    model = fit_offsets(star)
    members = elite_members(star.sources.elite_years).select("user_id")
    pools = stage(_build_candidate_pools(star, model, page_size=2 * top_k), "shelves")
    history = stage(_review_history(star.sources.reviews, members, model), "history")
    preferences = stage(_member_preferences(history, pools, members), "tastes")
    selected_pools = stage(
        _select_candidate_pools(preferences, pools, top_k), "promising"
    )
    pages = stage(
        _select_candidate_pages(selected_pools, history, pools, top_k), "pages"
    )

    open_businesses = pools.filter("is_open").select(
        _composite_key("shelf", "page").alias("page_key"), "business_id", "quality"
    )
    candidates = (
        lookup_join(pages, open_businesses, "page_key")
        .filter(col("quality") + col("bonus") >= col("bar"))
        .groupBy("user_id", "business_id")
        .agg(F.max("quality").alias("quality"), F.max("bonus").alias("bonus"))
        .join(history, ["user_id", "business_id"], "left_anti")
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        desc(col("quality") + col("bonus")), "business_id"
    )
    top_candidates = candidates.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_k)

    predicted_stars = model.mean + col("quality") + coalesce("author_offset", lit(0.0))
    return top_candidates.join(model.authors(), "user_id", "left").select(
        "user_id",
        "place",
        "business_id",
        F.round(clip_stars(predicted_stars), SCORE_DECIMALS).alias("predicted_stars"),
        F.round(predicted_stars + col("bonus"), SCORE_DECIMALS).alias("score"),
    )


def primary_categories(star: Star) -> DataFrame:
    """Return each categorized business's primary category (`kind`): the one shared by the most businesses."""
    category = explode(clean_category_names("category_names")).alias("kind")
    business_categories = star.businesses("category_names").select(
        "business_id", category
    )
    with_counts = lookup_join(
        business_categories, business_categories.groupBy("kind").count(), "kind"
    )
    return with_counts.groupBy("business_id").agg(
        max_by("kind", struct("count", "kind")).alias("kind")
    )


def _composite_key(*columns: str) -> Column:
    """Encode the columns as a non-null string key that matches if and only if all the columns match."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _build_candidate_pools(star: Star, model: OffsetModel, page_size: int) -> DataFrame:
    """Assign every business a `page` in each of its candidate pools. Closed businesses sort last."""
    businesses = (
        star.businesses("state", "is_open")
        .join(primary_categories(star), "business_id", "left")
        .join(model.businesses.select("business_id", "offset"), "business_id", "left")
    )
    pool_keys = array(
        lit(GLOBAL_POOL_KEY), _composite_key("state"), _composite_key("state", "kind")
    )
    pool_entries = businesses.select(
        "business_id",
        "state",
        col("is_open").eqNullSafe(1).alias("is_open"),
        F.round(coalesce("offset", lit(0.0)), SCORE_DECIMALS).alias("quality"),
        posexplode(pool_keys).alias("level", "shelf"),
    )
    ranked = with_position(
        pool_entries, "shelf", [desc("is_open"), desc("quality"), "business_id"]
    )
    pool_state = when(col("level") != EVERYTHING, col("state"))
    return ranked.withColumns(
        {"state": pool_state, "page": floor(col("position") / page_size)}
    )


def _review_history(
    source_reviews: DataFrame, members: DataFrame, model: OffsetModel
) -> DataFrame:
    """Return the businesses each member has reviewed, with their fixed-point mean rating as `liking`."""
    member_reviews = lookup_join(
        source_reviews.select("user_id", "business_id"), members, "user_id", "left_semi"
    )
    mean_ratings = model.pairs.select(
        "user_id",
        "business_id",
        to_fixed_point(col("stars") / col("reviews")).alias("liking"),
    )
    history = (
        union_all([member_reviews, mean_ratings])
        .groupBy("user_id", "business_id")
        .agg(F.max("liking").alias("liking"))
    )
    return history.fillna({"liking": 0.0})


def _member_preferences(
    history: DataFrame, pools: DataFrame, members: DataFrame
) -> DataFrame:
    """Sum ratings (`liking`) and count reviewed first-page businesses (`known`) per member and pool."""
    global_defaults = members.select(
        "user_id",
        lit(EVERYTHING).alias("level"),
        lit(GLOBAL_POOL_KEY).alias("shelf"),
        lit(0.0).alias("liking"),
    )
    return (
        union_all([lookup_join(history, pools, "business_id"), global_defaults])
        .groupBy("user_id", "level", "state", "shelf")
        .agg(
            F.sum("liking").alias("liking"),
            count_if(col("page") == 0).cast("int").alias("known"),
        )
    )


def _summarise_pools(pools: DataFrame) -> DataFrame:
    """Return each pool's first-page `qualities` (descending) and `last_page`, over open businesses only."""
    first_page = collect_set(when(col("page") == 0, struct("quality", "business_id")))
    qualities = sort_array(first_page, asc=False)["quality"].alias("qualities")
    return (
        pools.filter("is_open")
        .groupBy("shelf")
        .agg(qualities, F.max("page").alias("last_page"))
    )


def _select_candidate_pools(
    preferences: DataFrame, pools: DataFrame, top_k: int
) -> DataFrame:
    """Select the pools whose top business meets the member's score threshold (`bar`), with their `bonus`.

    `reads_on` is true if the first page may have too few unreviewed businesses and more pages follow.
    """

    def rating_sum_at_level(level: int, *partition_cols: str) -> Column:
        level_sum = when(col("level") == level, col("liking")).otherwise(0.0)
        return F.max(level_sum).over(Window.partitionBy("user_id", *partition_cols))

    with_bounds = lookup_join(
        preferences, stage(_summarise_pools(pools), "fronts"), "shelf", "left"
    ).withColumns(
        {
            "best": get("qualities", 0),
            "assured": get("qualities", col("known") + top_k - 1),
        }
    )

    # These windows hold one row per pool, not per review.
    smoothed_total = rating_sum_at_level(EVERYTHING) + to_fixed_point(lit(PRIOR_STARS))
    state_bonus = STATE_BONUS * rating_sum_at_level(STATE, "state") / smoothed_total
    category_bonus = CATEGORY_BONUS * col("liking") / smoothed_total
    bonus = array(lit(0.0), state_bonus, state_bonus + category_bonus)[col("level")]
    score_threshold = F.max(col("assured") + col("bonus")).over(
        Window.partitionBy("user_id")
    )
    return (
        with_bounds.withColumn("bonus", bonus)
        .withColumn("bar", coalesce(score_threshold, lit(-math.inf)))
        .filter(col("best") + col("bonus") >= col("bar"))
        .select(
            "user_id",
            "shelf",
            "bonus",
            "bar",
            (isnull("assured") & (col("last_page") > 0)).alias("reads_on"),
        )
    )


def _select_candidate_pages(
    selected_pools: DataFrame, history: DataFrame, pools: DataFrame, top_k: int
) -> DataFrame:
    """Select each `page_key` that may hold one of a member's top businesses, with the `bonus` and `bar`.

    This is the first page of each selected pool and, where `reads_on` is set, the page after any page that is
    more than half reviewed. Every other page follows one that already has enough unreviewed businesses.
    """
    member_pool_key = _composite_key("user_id", "shelf").alias("taste_key")
    pools_to_expand = selected_pools.filter("reads_on").select("*", member_pool_key)
    filtered_history = stage(
        filter_by_keys(history, pools_to_expand, "user_id", skewed=True), "history"
    )
    reviewed_entries = lookup_join(filtered_history, pools, "business_id")
    mostly_reviewed_pages = (
        reviewed_entries.groupBy("user_id", "shelf", "page")
        .count()
        .filter(col("count") > top_k)
    )
    next_pages = stage(
        mostly_reviewed_pages.select(member_pool_key, (col("page") + 1).alias("page")),
        "following",
    )
    pages = union_all(
        [
            selected_pools.withColumn("page", lit(0)),
            lookup_join(next_pages, pools_to_expand, "taste_key"),
        ]
    )
    return pages.select(
        "user_id", _composite_key("shelf", "page").alias("page_key"), "bonus", "bar"
    )
