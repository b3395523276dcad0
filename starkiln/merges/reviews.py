"""Merge newly extracted reviews into the review dimension and refresh the affected fact rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from starkiln.operators.joins import lookup_join
from starkiln.operators.merging import MergeRule
from starkiln.operators.narrowing import prefilter_by_keys
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.versioned import UpsertResult, VersionedStore
from starkiln.warehouse import fact
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.reviews import (
    elite_members,
    select_reviews_with_text,
    loaded_before,
    weighted_members,
)

# `year` breaks ties: the same review version is merged again when its author is awarded another elite year.
REVIEW_MERGE_RULE = MergeRule(
    key=["review_id"],
    newest_by=["loaded_at", "year"],
    lowest=["first_batch"],
    highest=["last_batch"],
)

# `refreshed_in` is the store version in which a fact row was last recomputed, or null for the initial load.
FACT_MERGE_RULE = MergeRule(key=["business_id"], newest_by=["refreshed_in"])

LAST_BATCH = "review/last_batch"


def build_review_rows(extract: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Build review dimension rows from an extract, keeping `loaded_at` so later merges can compare versions."""
    return select_reviews_with_text(extract, elite_members(elite_years)).select(
        *TABLES["review"].names, "loaded_at"
    )


def merge_reviews(
    store: VersionedStore, extract: DataFrame, elite_years: DataFrame
) -> UpsertResult:
    """Upsert the extract's reviews into the review dimension. The caller must commit."""
    return store.upsert(
        "review", build_review_rows(extract, elite_years), REVIEW_MERGE_RULE
    )


def batches_by_load_time(
    reviews: DataFrame, cutoffs: Sequence[str]
) -> dict[int, DataFrame]:
    """Split reviews at ascending load time cutoffs into batches numbered from 1; the first and last are open-ended."""
    is_before = [lit(False), *map(loaded_before, cutoffs), lit(True)]
    return {
        i: reviews.filter(~is_before[i - 1] & is_before[i])
        for i in range(1, len(is_before))
    }


def merge_review_batch(
    store: VersionedStore, batch_id: int, extract: DataFrame, elite_years: DataFrame
) -> None:
    """Merge one batch and commit it atomically with its progress checkpoint."""
    updates = build_review_rows(extract, elite_years).withColumns(
        dict.fromkeys(("first_batch", "last_batch"), lit(batch_id))
    )
    store.upsert("review", updates, REVIEW_MERGE_RULE)
    store.commit({LAST_BATCH: max(batch_id, store.progress.get(LAST_BATCH, batch_id))})


def load_review_batches(
    store: VersionedStore, batches: Mapping[int, DataFrame], elite_years: DataFrame
) -> None:
    """Merge batches in order, resuming after the last checkpointed batch.

    The final batch is open-ended and may have gained rows, so it is always merged. Replaying its rows is idempotent.
    """
    for batch_id in sorted(batches):
        if batch_id > store.progress.get(LAST_BATCH, 0) or batch_id == max(batches):
            merge_review_batch(store, batch_id, batches[batch_id], elite_years)


def initialise_facts(store: VersionedStore, sources: Sources) -> None:
    """Write the initial review and fact tables in the format that `merge_into_facts` maintains."""
    reviews = store.write(
        "review", build_review_rows(sources.reviews, sources.elite_years), "review_id"
    )
    facts = fact.build_tendency_fact(
        fact.fact_base_from_listings(sources.businesses), _weighted(reviews, sources)
    )
    store.write("tendency", facts, "business_id")
    store.commit()


def merge_into_facts(store: VersionedStore, sources: Sources) -> None:
    """Merge `sources.reviews` and recompute the fact rows of businesses whose reviews changed.

    An update can change a review's business or author. Both the old and the new business are recomputed.
    """
    changes = merge_reviews(store, sources.reviews, sources.elite_years).changes()
    affected_ids = stage(changes.select("business_id").distinct(), "touched")
    refresh_facts(
        store,
        sources,
        affected_ids,
        store.read_matching("tendency", affected_ids, "business_id"),
    )
    store.commit()


def refresh_facts(
    store: VersionedStore,
    sources: Sources,
    affected_ids: DataFrame,
    fact_base: DataFrame,
) -> None:
    """Recompute and upsert the fact rows of the affected businesses. `fact_base` supplies the non-review columns."""
    updates = fact.build_tendency_fact(
        fact_base, _weighted(_read_candidate_reviews(store, affected_ids), sources)
    )
    store.upsert(
        "tendency",
        updates.withColumn("refreshed_in", lit(store.version + 1)),
        FACT_MERGE_RULE,
    )


def _read_candidate_reviews(store: VersionedStore, businesses: DataFrame) -> DataFrame:
    """Read a small superset of these businesses' reviews, without text, scanning the table's base part only once.

    An update in a delta part can move a review to or from one of these businesses. The base scan therefore
    matches on both `business_id` and the review ids that the delta parts assign to these businesses.
    """
    base, deltas = (
        store.read_unmerged("review", parts).drop("text", "date")
        for parts in (slice(1), slice(1, None))
    )
    delta_review_ids = prefilter_by_keys(deltas, businesses, "business_id").select(
        "review_id"
    )
    lookup_keys = (
        businesses.select("business_id").union(delta_review_ids).toDF("wanted")
    )
    keyed_base = base.withColumn("wanted", explode(array("business_id", "review_id")))
    base_matches = stage(
        prefilter_by_keys(keyed_base, lookup_keys, "wanted").drop("wanted"), "reviews"
    )
    delta_matches = prefilter_by_keys(
        deltas, delta_review_ids.union(base_matches.select("review_id")), "review_id"
    )
    return stage(
        REVIEW_MERGE_RULE.apply(base_matches.unionByName(delta_matches)), "reviews"
    )


def _weighted(reviews: DataFrame, sources: Sources) -> DataFrame:
    return lookup_join(
        reviews, weighted_members(sources.elite_years, sources.reviewers), "user_id"
    )
