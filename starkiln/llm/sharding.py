"""Sharding by best-fit-decreasing bin packing, which fits whole groups of rows into few fixed-capacity shards.

Spark computes a histogram of group sizes. Only that histogram is packed on the driver, producing runs such as "groups
0 to 411 of this size go into shard 7". Spark then indexes the groups of each size and joins them to their runs.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from starkiln.llm.documents import unpack_rows
from starkiln.llm.packing import Run, best_fit_decreasing, find_bin_capacity
from starkiln.operators.joins import lookup_join
from starkiln.operators.ordered import with_position
from starkiln.sources.scratch import stage

# Group sizes are rounded up to this many significant bits, adding at most 0.013%. This bounds the histogram at
# 8192 rows per doubling of the largest group size, regardless of the number of groups.
SIZE_BITS = 14


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace `shard` and `slot` (the position within the shard), both numbered consecutively from 0.

    Pass `capacity` to pack into few shards of at most that size, or `shards` to get at most that many size-balanced
    shards. Rows with the same `group_key`, including null keys and duplicate rows, get adjacent slots in one shard.
    A group that exceeds the capacity gets its own shard. A null or negative `size` counts as zero. Ties are broken by
    group and row hashes, independent of input partitioning. Empty input gives an empty result.

    All columns are shuffled, so select only the columns you need unless the result will be written out as is.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    sized_df = df.select(
        struct("*").alias("row"),
        xxhash64(group_key).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    sized_df = stage(sized_df, "sized")
    groups_df = stage(
        sized_df.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size")),
        "groups",
    )
    size_histogram = dict(groups_df.groupBy("size").count().collect())
    runs = best_fit_decreasing(
        size_histogram, capacity or find_bin_capacity(size_histogram, shards)
    )
    assigned_df = stage(
        lookup_join(
            sized_df.drop("size"), _map_groups_to_shards(groups_df, runs), "group"
        ),
        "placed",
    )
    indexed_df = with_position(
        assigned_df, "shard", ["group", xxhash64(to_json("row"))]
    )
    return unpack_rows(indexed_df, shard=col("shard"), slot=col("position"))


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by several tasks. Reading its files in filename order yields the rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(
        -size, call_function("shiftleft", lit(1).cast("long"), dropped_bits)
    )


def _map_groups_to_shards(groups_df: DataFrame, runs: list[Run]) -> DataFrame:
    """Map each `group` to its `shard`. Joining on blocks of the mean run length keeps the range join linear."""
    width = max(1, sum(run.stop - run.first for run in runs) // max(1, len(runs)))
    columns = {
        name: pa.array([run[idx] for run in runs], pa.int64())
        for idx, name in enumerate(Run._fields)
    }
    runs_df = groups_df.sparkSession.createDataFrame(pa.table(columns))
    runs_df = runs_df.withColumn(
        "block", explode(expr(f"sequence(first div {width}, (stop - 1) div {width})"))
    )
    indexed_df = with_position(groups_df, "size", ["group"]).withColumn(
        "block", expr(f"position div {width}")
    )
    in_run = (col("position") >= col("first")) & (col("position") < col("stop"))
    matched_df = indexed_df.join(runs_df, ["size", "block"]).filter(in_run)
    return stage(
        matched_df.select("group", col("bin").cast("int").alias("shard")), "shards"
    )
