"""Tests that every join strategy matches a plain join and that hot keys are split across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from starkiln.operators.frequent import find_heavy_hitters
from starkiln.operators.joins import (
    LOOKUP_JOIN_TYPES,
    RepeatedLookup,
    fits_broadcast,
    lookup_join,
)
from starkiln.operators.narrowing import filter_by_keys, split_by_bloom_filter
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.sessions import lose_shuffle_output, without_coalescing
from tests.support.tables import make_dataframe

NUM_ROWS = 6000


def skewed_rows(spark):
    """Build a skewed DataFrame where keys 0 and null each cover a third of the rows and the other keys are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(key.alias("key"))


def names(spark):
    return make_dataframe(
        spark,
        "key long, name string",
        [(0, "hot"), (1, "one"), (1, "uno"), (2, "unused"), (None, "null")],
    )


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_lookup_join_matches_plain_join(any_spark, how):
    df = skewed_rows(any_spark)
    lookup_df = names(any_spark)
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(skewed_rows(spark), names(spark), "key", "full")


def test_hot_and_null_keys_are_split_across_partitions_even_for_identical_rows(spark):
    session = without_coalescing(spark)
    joined_df = lookup_join(skewed_rows(session), names(session), "key", "left")
    max_key_rows_per_partition = (
        joined_df.groupBy("key", spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_key_rows_per_partition <= NUM_ROWS / 6


def test_partially_recomputed_salted_join_does_not_drop_or_duplicate_rows(spark):
    session = without_coalescing(spark)
    df = skewed_rows(session)
    lookup_df = names(session)
    joined_rdd = lookup_join(df, lookup_df, "key", "left").rdd
    actual = []
    for start in range(2):
        actual += spark.sparkContext.runJob(
            joined_rdd, list, list(range(start, joined_rdd.getNumPartitions(), 2))
        )
        lose_shuffle_output(spark)
    assert_same_rows(actual, df.join(lookup_df, "key", "left"))


def test_only_tables_within_the_threshold_are_broadcast(spark, shuffling_spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(shuffling_spark.range(1))


def test_repeated_lookup_joins_multiple_tables(any_spark):
    df = skewed_rows(any_spark)
    with RepeatedLookup(df, "key") as repeated_lookup:
        for lookup_df in (names(any_spark), df.groupBy("key").count()):
            assert_same_rows(repeated_lookup.join(lookup_df), df.join(lookup_df, "key"))


@pytest.mark.parametrize("skewed", [False, True])
def test_filter_by_keys_matches_semi_join(any_spark, skewed):
    df = skewed_rows(any_spark)
    keys_df = names(any_spark)
    assert_same_rows(
        filter_by_keys(df, keys_df, "key", skewed=skewed),
        df.join(keys_df, "key", "left_semi"),
    )


def test_bloom_filter_split_preserves_all_rows_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 5)
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_bloom_filter(df, keys_df, "id")
    )

    assert candidate_ids >= set(range(0, 100_000, 5))
    assert len(candidate_ids) < 20_100
    assert unmatched_ids == set(range(100_000)) - candidate_ids


def test_heavy_hitters_have_exact_counts_and_inclusive_threshold(spark):
    key = (
        when(col("id") % 10 == 0, -1)
        .when(col("id") % 100 == 1, -2)
        .when(col("id") % 2 == 0, col("id"))
    )
    df = spark.range(10_000, numPartitions=8).select(key.alias("key"))

    assert to_sorted_tuples(find_heavy_hitters(df, "key", 100)) == [
        (-1, 1000, 10_000),
        (-2, 100, 10_000),
    ]
    assert to_sorted_tuples(find_heavy_hitters(df, "key", 99)) == [(-1, 1000, 10_000)]
