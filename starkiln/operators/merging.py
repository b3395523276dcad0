"""Deduplicate and merge rows into one row per key.

These operators use aggregates rather than ranking windows, so each task partially aggregates its rows
before the shuffle and a key with millions of duplicates costs no more than any other.
"""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from starkiln.operators.joins import fits_broadcast
from starkiln.operators.narrowing import split_by_bloom_filter


@dataclass(frozen=True)
class MergeRule:
    """A commutative and associative rule for merging rows that share a key.

    Columns in `summed` are summed, and a key is dropped once all its sums are zero. Columns in `lowest` and
    `highest` keep their minimum and maximum. All others come from the latest row by `newest_by`, where
    nulls sort first; tied rows must be exact duplicates. A row whose `deleted` column is true is a
    tombstone for its key.
    """

    key: Sequence[str]
    newest_by: Sequence[str] = ()
    summed: Sequence[str] = ()
    lowest: Sequence[str] = ()
    highest: Sequence[str] = ()
    deleted: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge `df` into one row per key."""
        recency = struct(*self.newest_by)

        def aggregate_column(name: str) -> Column:
            if name in self.summed:
                return F.sum(name)
            if name in self.lowest:
                return F.min(name)
            if name in self.highest:
                return F.max(name)
            return max_by(name, recency)

        agg_exprs = [
            aggregate_column(name).alias(name)
            for name in df.columns
            if name not in self.key
        ]
        merged_df = (
            df.groupBy(*self.key).agg(*agg_exprs) if agg_exprs else df.distinct()
        )
        if self.summed:
            merged_df = merged_df.filter(
                functools.reduce(operator.or_, (col(name) != 0 for name in self.summed))
            )
        return merged_df.select(*df.columns)

    def apply_changes(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert changes into a table with one row per key. Most unaffected rows of a large table aren't shuffled."""
        if fits_broadcast(target_df):
            return self.apply(target_df.unionByName(changes_df))
        affected_df, unaffected_df = split_by_bloom_filter(
            target_df, changes_df, self.key[0]
        )
        return unaffected_df.unionByName(
            self.apply(affected_df.unionByName(changes_df))
        )

    def apply_to_repeats(self, df: DataFrame) -> DataFrame:
        """Merge a union of `apply` results, counting keys first so only duplicate keys have full rows shuffled."""
        if fits_broadcast(df):
            return self.apply(df)
        duplicate_keys = (
            df.groupBy(*self.key)
            .agg(count("*").alias("_rows"))
            .filter(col("_rows") > 1)
        )
        affected_df, unaffected_df = split_by_bloom_filter(
            df, duplicate_keys, self.key[0]
        )
        return unaffected_df.unionByName(self.apply(affected_df))

    def without_deleted(self, merged_df: DataFrame) -> DataFrame:
        """Filter out tombstones and drop the `deleted` column, if the rule has one."""
        return (
            merged_df.filter(~col(self.deleted).eqNullSafe(True)).drop(self.deleted)
            if self.deleted
            else merged_df
        )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`: one non-null column, or several with nulls sorting first.

    Each column is aggregated separately, so Spark can prune unused columns from the scan and the shuffle.
    """
    recency = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        max_by(name, recency).alias(name) for name in df.columns if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)
