"""Ingest raw data from the JSON listings feed and the source database tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from starkiln.operators.summaries import union_all
from starkiln.session import run_concurrently
from starkiln.sources.feed import FEED_QUARANTINE, split_feed
from starkiln.sources.schemas import SOURCE_SCHEMAS, require_schema
from starkiln.sources.stores import TableStore, is_same_location, write_all

FEED_LISTINGS = "feed_listings"
RELATIONAL_TABLES = ("reviewers", "elite_years", "reviews")


class RowCountMismatchError(RuntimeError):
    """Raised when a staged table's row count differs from its source's."""


def ingest_feed(feed_df: DataFrame, target: TableStore) -> DataFrame:
    """Write valid listings to `FEED_LISTINGS` and invalid lines to `FEED_QUARANTINE`.

    Returns each line's `status`, read back from the target, plus the main listing fields for 'ok' lines.
    """
    listings_df, invalid_df = split_feed(feed_df)
    landed_tables = write_all(
        target, {FEED_LISTINGS: listings_df, FEED_QUARANTINE: invalid_df}
    )
    valid_df = landed_tables[FEED_LISTINGS].select(
        col("source_line_id").alias("line_id"),
        lit("ok").alias("status"),
        *("business_id", "name", "state", "stars", "review_count", "categories"),
        col("attributes.WiFi").alias("wifi"),
        col("hours.Saturday").alias("saturday"),
    )
    return union_all(
        [valid_df, landed_tables[FEED_QUARANTINE].select("line_id", "status")]
    )


def extract_tables(source: TableStore, staging: TableStore) -> DataFrame:
    """Copy the user, elite and review tables unchanged into staging, and profile every staged column.

    Raises `SchemaMismatchError` before any write if a source schema is invalid, and `RowCountMismatchError`
    if source and staged row counts differ, for example when the source changes during the copy.
    """
    if is_same_location(source, staging):
        raise ValueError(
            "staging must not be the source itself, whose tables it would replace"
        )

    def read_and_validate(name: str) -> DataFrame:
        df = source.read(name)
        require_schema(name, df.schema)
        return df.select(*SOURCE_SCHEMAS[name].names)

    def copy_and_profile(name: str) -> DataFrame:
        staged_df = staging.write(name, tables[name])
        if (staged_count := staged_df.count()) != (
            source_count := source.read(name, SOURCE_SCHEMAS[name]).count()
        ):
            raise RowCountMismatchError(
                f"{name}: the source has {source_count} rows but the copy has {staged_count}"
            )
        return _profile_columns(name, staged_df)

    tables = run_concurrently(source.spark, read_and_validate, RELATIONAL_TABLES)
    return union_all(
        run_concurrently(source.spark, copy_and_profile, RELATIONAL_TABLES).values()
    )


def _profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(table).alias("table_name"), inline("columns")
    )
