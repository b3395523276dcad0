"""Incremental updates from the business feed to the tables derived from listings.

A business's latest valid feed record replaces its entire listing. Stored rows track their source record, so the
feed can be applied in batches and in any order. These functions don't commit; the caller commits once all its
tables are merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from starkiln.operators.joins import lookup_join
from starkiln.operators.merging import MergeRule, latest_per_key
from starkiln.operators.summaries import union_all
from starkiln.operators.surrogate import with_stable_surrogate_id
from starkiln.sources.feed import FEED_QUARANTINE, LINE_ORDER, split_feed
from starkiln.sources.scratch import stage
from starkiln.sources.versioned import UpsertResult, VersionedStore
from starkiln.warehouse.layout import AMENITY_IDS, TABLES
from starkiln.warehouse.listings import amenity_columns, project_listings

LISTING_MERGE_RULE = MergeRule(key=["business_id"], newest_by=LINE_ORDER)
LINE_DEDUP_RULE = MergeRule(key=["line_id"], newest_by=["exported_at"])
CATEGORY_MERGE_RULE = MergeRule(key=["category_name"], lowest=["category_id"])
LINK_MERGE_RULE = MergeRule(
    key=["business_id", "category_id"], newest_by=LINE_ORDER, deleted="removed"
)

# Tracks the source record of each business's category links. The bridge table loses this when no links remain.
CATEGORY_LINES = "category_lines"


def validate_and_quarantine_feed(store: VersionedStore, feed: DataFrame) -> DataFrame:
    """Quarantine invalid feed records, deduplicated by `line_id`, and return the valid listings."""
    listings, invalid_records = split_feed(feed)
    store.upsert(FEED_QUARANTINE, invalid_records, LINE_DEDUP_RULE)
    return listings


def _latest(listings: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(
        project_listings(listings, *columns, *LINE_ORDER), ["business_id"], LINE_ORDER
    )


def merge_businesses(store: VersionedStore, listings: DataFrame) -> UpsertResult:
    """Upsert listings into the business dimension."""
    return store.upsert(
        "business", _latest(listings, *TABLES["business"].names), LISTING_MERGE_RULE
    )


def merge_amenities(store: VersionedStore, listings: DataFrame, table: str) -> None:
    """Upsert listings into the service, accessibility or restaurant dimension, preserving surrogate keys."""
    latest = _latest(listings, *amenity_columns(table))
    updates = with_stable_surrogate_id(
        latest, "business_id", AMENITY_IDS[table], issued=store.read_unmerged(table)
    )
    store.upsert(table, updates, LISTING_MERGE_RULE)


def merge_category_links(store: VersionedStore, listings: DataFrame) -> None:
    """Sync each business's category links with its latest feed record.

    New categories get unused surrogate keys, and existing categories are never deleted.
    """
    result = store.upsert(
        CATEGORY_LINES,
        _latest(listings, "business_id", "category_names"),
        LISTING_MERGE_RULE,
    )
    updates = stage(result.changes().filter(col("sign") == 1), "lines")
    links = updates.select(
        "business_id", explode("category_names").alias("category_name")
    )

    names = links.select("category_name").distinct()
    with_ids = with_stable_surrogate_id(
        names, "category_name", "category_id", issued=store.read_unmerged("category")
    )
    categories = store.upsert("category", with_ids, CATEGORY_MERGE_RULE).incoming()

    desired = lookup_join(links, categories, "category_name").select(
        *LINK_MERGE_RULE.key, lit(True).alias("wanted")
    )
    existing = store.read_matching("business_category", updates, "business_id").select(
        *LINK_MERGE_RULE.key
    )
    link_changes = (
        union_all([desired, existing])
        .groupBy(*LINK_MERGE_RULE.key)
        .agg(count("*").alias("sides"), (count("wanted") == 0).alias("removed"))
        .filter(col("sides") == 1)
        .drop("sides")
        .join(updates.select("business_id", *LINE_ORDER), "business_id")
    )
    store.upsert("business_category", link_changes, LINK_MERGE_RULE)


def diff_category_links(
    before: DataFrame, after: DataFrame, categories: DataFrame
) -> DataFrame:
    """Label each link in two bridge table snapshots as 'added', 'removed' or 'kept', and add its category name."""
    combined = union_all(
        [before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1))]
    )
    outcome = (
        when(F.sum("sign") > 0, "added")
        .when(F.sum("sign") < 0, "removed")
        .otherwise("kept")
    )
    links = combined.groupBy(*LINK_MERGE_RULE.key).agg(outcome.alias("outcome"))
    with_names = lookup_join(links, categories, "category_id", skewed_like=before)
    return with_names.select("business_id", "category_name", "category_id", "outcome")
