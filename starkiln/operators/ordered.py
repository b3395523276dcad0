"""Order-dependent operations on groups that are too large for one task.

A window sends a whole group to one task. These operators range-partition the rows into slices instead,
process each slice independently, and then reconcile the slices using one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starkiln.sources.scratch import stage


def _assign_range_slices(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a `_slice` id that is non-decreasing in sort order. Staged because range bounds are nondeterministic."""
    return stage(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )


def with_position(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, a 0-based row number within each non-null group. The ordering must have no ties."""
    sliced_df = _assign_range_slices(df, group_col, order_by)
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_slice"))
    slice_offsets = (
        sliced_df.groupBy(group_col, "_slice")
        .count()
        .select(group_col, "_slice", (running_count - col("count")).alias("_start"))
    )
    position_in_slice = (
        row_number().over(Window.partitionBy(group_col, "_slice").orderBy(*order_by))
        - 1
    )
    position = col("_start") + position_in_slice
    return sliced_df.join(slice_offsets, [group_col, "_slice"]).select(
        *df.columns, position.alias("position")
    )


def build_scd2_history(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of a key's consecutive records with equal tracked values.

    Timestamps must be unique per key; a null timestamp sorts first. Returns the key, `version`
    (1-based), the tracked columns, `valid_from` and `valid_to` (null for the current version).
    """
    sliced_df = _assign_range_slices(
        df.select(key, time_col, struct(*tracked_cols).alias("_values")),
        key,
        [time_col],
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    runs = (
        sliced_df.withColumn(
            "_unchanged", col("_values").eqNullSafe(lag("_values").over(slice_window))
        )
        .filter(~col("_unchanged"))
        .withColumns(
            {
                "_run": row_number().over(slice_window),
                "_until": lead(time_col).over(slice_window),
            }
        )
    )
    versions = runs.join(
        _compute_slice_boundaries(runs, key, time_col), [key, "_slice"]
    )
    return versions.filter(col("_run") > col("_carried")).select(
        key,
        (col("_earlier_versions") + col("_run") - col("_carried"))
        .cast("int")
        .alias("version"),
        "_values.*",
        col(time_col).alias("valid_from"),
        coalesce("_until", "_next_start").alias("valid_to"),
    )


def _compute_slice_boundaries(runs: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the metadata needed to merge runs across slice boundaries, per key and slice.

    `_carried` is 1 if the slice's first run continues the previous slice's last, `_earlier_versions` counts
    the versions that start before the slice, and `_next_start` is the start time of the first version after it.
    """
    slice_summaries = runs.groupBy(key, "_slice").agg(
        count("*").alias("runs"),
        min_by("_values", "_run").alias("first_values"),
        max_by("_values", "_run").alias("last_values"),
        F.min(time_col).alias("first_run_start"),
        F.min("_until").alias("second_run_start"),
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_previous = col("first_values").eqNullSafe(
        lag("last_values").over(key_window)
    )
    num_new_versions = col("runs") - col("_carried")
    first_version_start = when(col("_carried") == 1, col("second_run_start")).otherwise(
        col("first_run_start")
    )
    return slice_summaries.withColumn(
        "_carried", continues_previous.cast("int")
    ).select(
        key,
        "_slice",
        "_carried",
        (F.sum(num_new_versions).over(key_window) - num_new_versions).alias(
            "_earlier_versions"
        ),
        F.min(first_version_start).over(later_slices_window).alias("_next_start"),
    )
