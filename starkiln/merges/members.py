"""Apply newly awarded elite years and profile updates or deletions to a stored star schema.

These changes are retroactive. A new member's earlier reviews are backfilled into the warehouse, and an
additional elite year or a profile change affects the weights of all that member's reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starkiln.merges.reviews import merge_reviews, refresh_facts
from starkiln.operators.joins import lookup_join
from starkiln.operators.narrowing import prefilter_by_keys
from starkiln.operators.summaries import union_all
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.stores import write_all
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.reviews import (
    build_elite_dimension,
    elite_members,
    weighted_members,
)

# The member attributes last applied to the star schema. The elite dimension omits members without an account.
MEMBERS = "members"


class EliteStatusWithdrawnError(ValueError):
    """Raised when a member's latest elite year has been withdrawn, which requires a full load."""


def record_members(store: VersionedStore, sources: Sources) -> None:
    """Write the initial member snapshot that `merge_members` uses to detect changes. The caller must commit."""
    store.write(MEMBERS, _build_members(sources))


def merge_members(store: VersionedStore, sources: Sources) -> None:
    """Apply member changes to the elite and review dimensions and the fact table in a single commit.

    `sources` must contain all elite years, all profiles and all reviews loaded so far. Only reviews by members
    with a new latest elite year are merged.
    """
    existing = store.read(MEMBERS)
    current = stage(_build_members(sources), "members")
    _require_no_withdrawal(existing, current)
    write_all(
        store,
        {
            MEMBERS: current,
            "elite": build_elite_dimension(sources.elite_years, sources.reviewers),
        },
    )

    new_awards = stage(
        current.select("user_id", "year").subtract(existing.select("user_id", "year")),
        "awarded",
    )
    backfill_reviews = stage(
        prefilter_by_keys(sources.reviews, new_awards, "user_id"), "reviews"
    )
    review_changes = merge_reviews(store, backfill_reviews, new_awards).changes()
    changed = stage(current.subtract(existing), "changed")
    candidates = prefilter_by_keys(
        store.read_unmerged("review").select("user_id", "business_id"),
        changed,
        "user_id",
    )
    reweighted = lookup_join(
        stage(candidates.distinct(), "reviewed"), changed, "user_id", "left_semi"
    )

    affected_ids = stage(
        union_all(
            df.select("business_id") for df in (review_changes, reweighted)
        ).distinct(),
        "touched",
    )
    refresh_facts(
        store,
        sources,
        affected_ids,
        store.read_matching("tendency", affected_ids, "business_id"),
    )
    store.commit()


def _build_members(sources: Sources) -> DataFrame:
    """Return each member's latest elite `year` and review weights."""
    latest_years = elite_members(sources.elite_years).select("user_id", "year")
    return latest_years.join(
        weighted_members(sources.elite_years, sources.reviewers), "user_id"
    )


def _require_no_withdrawal(existing: DataFrame, current: DataFrame) -> None:
    # Wrap the years in structs so that a null year compares as the earliest.
    is_retained = (col("held.user_id") == col("now.user_id")) & (
        struct("held.year") <= struct("now.year")
    )
    if (
        withdrawn := existing.alias("held")
        .join(current.alias("now"), is_retained, "left_anti")
        .first()
    ):
        raise EliteStatusWithdrawnError(
            f"{withdrawn.user_id} is no longer elite in {withdrawn.year}; this needs a full load"
        )
