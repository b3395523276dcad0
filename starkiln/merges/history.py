"""SCD Type 2 history of each listing's name, state, stars and open status.

The store retains all source records behind the history: each business's snapshot row and one feed record per
export timestamp. This lets late-arriving records be inserted in order, which may split, merge and renumber
later versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starkiln.operators.merging import MergeRule
from starkiln.operators.ordered import build_scd2_history
from starkiln.operators.summaries import union_all
from starkiln.sources.feed import LINE_ORDER
from starkiln.sources.scratch import stage
from starkiln.sources.versioned import VersionedStore

HISTORY = "business_history"
RECORDS = "business_history_records"

TRACKED_COLUMNS = ("name", "state", "stars", "is_open")
HISTORY_COLUMNS = ("business_id", "version", *TRACKED_COLUMNS, "valid_from", "valid_to")

EXPORT_DEDUP_RULE = MergeRule(
    key=["business_id", "source_exported_at"], newest_by=["source_line_id"]
)
HISTORY_MERGE_RULE = MergeRule(
    key=["business_id", "version"], newest_by=["rewritten_in"], deleted="removed"
)


def merge_history(
    store: VersionedStore, snapshot: DataFrame, listings: DataFrame
) -> DataFrame:
    """Merge feed listings into the history table, commit, and return the updated history.

    The table is initialised from the snapshot if it doesn't exist. `valid_from` is null for the snapshot version,
    and `valid_to` is null for each business's current version.
    """
    updates = EXPORT_DEDUP_RULE.apply(
        listings.select("business_id", *TRACKED_COLUMNS, *LINE_ORDER)
    )
    if HISTORY in store:
        incoming = store.upsert(RECORDS, updates, EXPORT_DEDUP_RULE).incoming()
        _replace_versions(
            store, stage(incoming.select("business_id").distinct(), "touched")
        )
    else:
        records = store.write(
            RECORDS,
            union_all([snapshot.select("business_id", *TRACKED_COLUMNS), updates]),
        )
        store.write(HISTORY, _build_versions(records))
    store.commit()
    return store.read(HISTORY).select(*HISTORY_COLUMNS)


def _build_versions(records: DataFrame) -> DataFrame:
    return build_scd2_history(
        records, "business_id", "source_exported_at", TRACKED_COLUMNS
    )


def _replace_versions(store: VersionedStore, affected_ids: DataFrame) -> None:
    """Rebuild the history of the affected businesses and delete versions whose numbers are no longer in use."""
    rebuilt = _build_versions(
        store.read_matching(RECORDS, affected_ids, "business_id", skewed=True)
    )
    existing = store.read_matching(
        HISTORY, affected_ids, "business_id", skewed=True
    ).select(*HISTORY_MERGE_RULE.key)
    tombstones = existing.join(rebuilt, HISTORY_MERGE_RULE.key, "left_anti").withColumn(
        "removed", lit(True)
    )
    updates = union_all([rebuilt, tombstones]).withColumn(
        "rewritten_in", lit(store.version + 1)
    )
    store.upsert(HISTORY, updates, HISTORY_MERGE_RULE)
