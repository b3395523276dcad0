"""Unique, deterministic surrogate ids that depend only on the natural keys, not on row order or partitioning.

A plain 64-bit hash would collide across billions of keys, while sequential ids need a global sort and
shift when a key is added. Instead, the upper bits of an id hold a hash of the key, which selects a block
of ids, and the lower bits hold a slot number that resolves the rare collisions within a block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_entries,
    raise_error,
    row_number,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starkiln.operators.narrowing import filter_by_keys

SLOT_BITS = 12


def _block_of_id(surrogate_id: Column, slot_bits: int) -> Column:
    return surrogate_id.bitwiseAND(-(1 << slot_bits))


def _block_of_key(key_columns: Sequence[str], slot_bits: int) -> Column:
    return _block_of_id(shiftrightunsigned(xxhash64(*key_columns), 1), slot_bits)


def _id_in_block(slot_bits: int) -> Column:
    overflow = raise_error("too many keys share one block of surrogate ids")
    return when(
        col("_slot") < (1 << slot_bits), col("_block") + col("_slot")
    ).otherwise(overflow)


def with_surrogate_id(
    df: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    *,
    slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Add a non-negative 64-bit surrogate id. Rows must be unique on `key_columns`."""
    slot = row_number().over(Window.partitionBy("_block").orderBy(*key_columns)) - 1
    slotted_df = df.withColumn(
        "_block", _block_of_key(key_columns, slot_bits)
    ).withColumn("_slot", slot)
    return slotted_df.select(*df.columns, _id_in_block(slot_bits).alias(id_column))


def with_stable_surrogate_id(
    df: DataFrame,
    key_column: str,
    id_column: str,
    issued: DataFrame,
    *,
    slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Add surrogate ids like `with_surrogate_id`, preserving those in `issued` and giving new keys unused ids.

    `issued` may contain duplicate (key, id) pairs and externally generated ids. It is scanned, not shuffled.
    """
    key_block = _block_of_key([key_column], slot_bits)
    id_block = _block_of_id(col(id_column), slot_bits)
    incoming_df = df.withColumn("_block", key_block)
    issued_by_block_df = issued.select(
        key_column,
        id_column,
        explode(array_distinct(array(key_block, id_block))).alias("_block"),
    )
    block_usage_df = (
        filter_by_keys(issued_by_block_df, incoming_df, "_block")
        .groupBy("_block")
        .agg(
            map_from_entries(collect_set(struct(key_column, id_column))).alias(
                "_issued"
            ),
            F.max(when(id_block == col("_block"), col(id_column) - id_block + 1)).alias(
                "_first_free"
            ),
        )
    )
    existing_id = try_element_at("_issued", col(key_column))
    new_keys_first_window = Window.partitionBy("_block").orderBy(
        existing_id.asc_nulls_first(), key_column
    )
    slot = (
        coalesce("_first_free", lit(0)) + row_number().over(new_keys_first_window) - 1
    )
    slotted_df = incoming_df.join(block_usage_df, "_block", "left").withColumn(
        "_slot", slot
    )
    return slotted_df.select(
        *df.columns, coalesce(existing_id, _id_in_block(slot_bits)).alias(id_column)
    )
