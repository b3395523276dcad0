"""Loads that validate data before publishing and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starkiln.operators.summaries import row_counts
from starkiln.plans.load import write_tables
from starkiln.quality.checks import bad_rows
from starkiln.quality.repair import repair_sources
from starkiln.sources.raw import Sources
from starkiln.sources.stores import FolderStore, TableStore, write_all
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse.star import StoredStar
from starkiln.warehouse.storage import to_storage_types

log = logging.getLogger(__name__)

BAD_ROWS_TABLE = "bad_rows"
REJECTED_ROWS_TABLE = "set_aside"


def get_quarantine_store(spark: SparkSession, root: str) -> FolderStore:
    """Return the store holding the rows rejected by the latest publish attempt under `root`."""
    return FolderStore(spark, f"{root}/quarantine")


def validated_publish(sources: Sources, root: str) -> DataFrame:
    """Build the warehouse and publish it under `root` only if all rows pass the key and column width checks.

    Follows write-audit-publish: the nine tables are written to the versioned store as uncommitted parts and
    published in one commit, and readers see the previous release until then. Failed validation does not raise.
    Returns each table's `row_count`, its `bad_rows` count and whether the release was `published`.
    """
    release_store = VersionedStore(sources.spark, root)
    staged_tables = write_tables(sources, release_store)
    quarantine = get_quarantine_store(sources.spark, root)
    bad_rows_df = quarantine.write(BAD_ROWS_TABLE, bad_rows(StoredStar(release_store)))
    is_valid = bad_rows_df.isEmpty()
    if is_valid:
        release_store.commit()
    else:
        log.warning(
            "the release is blocked by the rows in %s", quarantine.path(BAD_ROWS_TABLE)
        )
    bad_counts_df = bad_rows_df.groupBy("table_name").agg(count("*").alias("bad_rows"))
    summary_df = (
        row_counts(staged_tables, "table_name")
        .join(bad_counts_df, "table_name", "left")
        .fillna({"bad_rows": 0})
    )
    return summary_df.withColumn("published", lit(is_valid))


def repaired_publish(sources: Sources, root: str) -> DataFrame:
    """Quarantine invalid source rows in `REJECTED_ROWS_TABLE`, then run `validated_publish` on the rest."""
    repaired_sources, rejected_df = repair_sources(sources)
    get_quarantine_store(sources.spark, root).write(REJECTED_ROWS_TABLE, rejected_df)
    return validated_publish(repaired_sources, root)


def publish_in_storage_types(df: DataFrame, target: TableStore, name: str) -> DataFrame:
    """Cast `df` to storage types, overwrite the target table and read it back.

    Rows that overflow their types are never truncated; they are written intact to `<name>_quarantine`.
    """
    valid_df, overflow_df = to_storage_types(df)
    return write_all(target, {name: valid_df, f"{name}_quarantine": overflow_df})[name]
