"""Warehouse views. They are not materialized and reference only warehouse tables, so they reflect every reload."""

import re

from starkiln.sources import files
from starkiln.sources.stores import CatalogStore, FolderStore, TableStore
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.layout import TABLES

SUMMARY_VIEW = "business_review_summary"

# A review counts once per elite row of its author, or once if there is none. Reviews are pre-aggregated by business
# and author before the join. The REBALANCE hint gives `authors` its own shuffle so Spark can split a skewed join key.
# The MERGE hint prevents broadcasting `totals`, which grows with the number of businesses.
REVIEW_SUMMARY_SQL = """
WITH authors AS (
    SELECT /*+ REBALANCE */ user_id, count(*) AS elite_rows FROM {elite} GROUP BY user_id
), pairs AS (
    SELECT business_id, user_id, count(*) AS reviews, count_if(useful = 1) AS useful, count_if(useful = 0) AS not_useful
    FROM {review}
    GROUP BY business_id, user_id
), totals AS (
    SELECT
        business_id,
        sum(reviews * coalesce(elite_rows, 1)) AS reviews,
        sum(useful * elite_rows) AS useful,
        sum(not_useful * elite_rows) AS not_useful
    FROM pairs LEFT JOIN authors USING (user_id)
    GROUP BY business_id
)
SELECT /*+ MERGE(totals) */
    state,
    coalesce(sum(coalesce(reviews, 1)) FILTER (WHERE review_count IS NOT NULL), 0) AS business_review_rows,
    coalesce(sum(useful), 0) AS elite_useful_reviews,
    coalesce(sum(not_useful), 0) AS elite_not_useful_reviews,
    coalesce(sum(reviews), 0) AS total_reviews
FROM {business} LEFT JOIN totals USING (business_id)
GROUP BY state
"""

# Spark SQL definition of each view, with warehouse table names as placeholders in braces.
VIEWS = {SUMMARY_VIEW: REVIEW_SUMMARY_SQL}
TABLE_PLACEHOLDER = re.compile(rf"\{{({'|'.join(TABLES)})\}}")


def define_views(store: TableStore) -> None:
    """Create any `VIEWS` missing from a store, as permanent views in a catalog or as `_views/<name>.sql` files in a
    folder. Existing views are left unchanged. Relational databases are skipped because they don't support Spark SQL.
    """
    for name, definition in VIEWS.items():
        if isinstance(store, CatalogStore):
            query = qualify_table_names(definition, f"{store.database}.")
            store.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {store.database}.{name} AS {query}"
            )
        elif isinstance(
            store, (FolderStore, VersionedStore)
        ) and name not in read_view_definitions(store):
            files.create_text_file(
                store.spark, f"{store.root}/_views/{name}.sql", definition
            )


def read_view_definitions(store: TableStore) -> dict[str, str]:
    """Read the SQL definitions in a store's `_views` folder, keyed by view name."""
    if not isinstance(store, (FolderStore, VersionedStore)):
        return {}
    folder = f"{store.root}/_views"
    filenames = sorted(
        name for name in files.list_names(store.spark, folder) if name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): files.read_text(store.spark, f"{folder}/{name}")
        for name in filenames
    }


def referenced_tables(definition: str) -> list[str]:
    return TABLE_PLACEHOLDER.findall(definition)


def qualify_table_names(definition: str, prefix: str = "") -> str:
    return TABLE_PLACEHOLDER.sub(lambda match: prefix + match[1], definition)
