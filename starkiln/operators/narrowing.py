"""Filter a large table by the keys of a much smaller batch, without shuffling the whole table.

A batch that fits the broadcast threshold is broadcast. Otherwise its keys are added to a fixed-size Bloom
filter (stored as a table of 64-bit words), which is applied during the scan. The filter has a few false
positives but no false negatives, so it affects performance only, never the result.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from starkiln.operators.joins import (
    fits_broadcast,
    lookup_join,
    with_reliable_size_estimate,
)

# At most this many rows are broadcast, giving a 1% false positive rate at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21
BLOOM_FILTER_NUM_HASHES = 5


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, *, skewed: bool = False
) -> DataFrame:
    """Return exactly the rows whose `key` occurs in `keys_df`. Set `skewed` if a key can have many rows."""
    keys_df = with_reliable_size_estimate(keys_df.select(key))
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), key, "left_semi")
    candidates = prefilter_by_keys(df, keys_df, key)
    return (
        lookup_join(candidates, keys_df, key, "left_semi")
        if skewed
        else candidates.join(keys_df, key, "left_semi")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `keys_df`, plus a few false positives. Small tables aren't filtered."""
    return df if fits_broadcast(df) else split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may occur in `keys_df` and rows whose `key` definitely doesn't.

    Rows with the same key stay together, and null is treated as a regular key. Both key columns must have
    the same type.
    """
    word_index, mask = _bloom_word_and_mask(xxhash64(key))
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hash. Each bit position uses six bits of the hash."""
    positions = [
        shiftright(key_hash, 6 * index).bitwiseAND(63)
        for index in range(BLOOM_FILTER_NUM_HASHES)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
    word_index = (
        shiftrightunsigned(key_hash, 6 * BLOOM_FILTER_NUM_HASHES) % BLOOM_FILTER_WORDS
    )
    return word_index, functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
