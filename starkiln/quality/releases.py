"""Compare two warehouse releases to preview the changes that publishing the newer one would make."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from starkiln.functions.json_text import row_as_json
from starkiln.operators.summaries import label_table, union_all
from starkiln.quality.constraints import PRIMARY_KEYS
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.star import Star
from starkiln.warehouse.storage import to_stored_values

CHANGE_TYPES = ("inserted", "deleted", "changed", "unchanged")


def diff_releases(before: Star, after: Star) -> DataFrame:
    """Count the `inserted`, `deleted`, `changed` and `unchanged` primary key values in each table.

    Fractional values are compared at storage precision, so unrounded values alone do not count as changes.
    """
    table_diffs = [
        _diff_by_key(
            before.table(table), after.table(table), PRIMARY_KEYS[table]
        ).select(lit(table).alias("table_name"), "change")
        for table in TABLES
    ]
    counts = [
        count_if(col("change") == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    ]
    return (
        union_all([*table_diffs, label_table(after.spark, "table_name", list(TABLES))])
        .groupBy("table_name")
        .agg(*counts)
    )


def _diff_by_key(
    before_df: DataFrame, after_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Classify the change for each key, comparing 64-bit row hashes to avoid shuffling text.

    Each key's hashes are added for one side and subtracted for the other. This avoids a join and also
    handles duplicate keys that violate the primary key constraint.
    """
    combined_df = to_stored_values(
        union_all(
            [before_df.withColumn("sign", lit(-1)), after_df.withColumn("sign", lit(1))]
        )
    )
    row_hash = xxhash64(row_as_json(before_df.columns)).cast("decimal(20, 0)")
    change_type = (
        when(F.min("sign") == 1, "inserted")
        .when(F.max("sign") == -1, "deleted")
        .when(F.sum(col("sign") * row_hash) != 0, "changed")
        .otherwise("unchanged")
    )
    return combined_df.groupBy(*key_columns).agg(change_type.alias("change"))
