"""Joins of a large table to a smaller one, where the smaller one also grows with the data.

The smaller side is broadcast only if it fits the broadcast threshold. Otherwise the join is shuffled, and
hot keys are salted explicitly: adaptive query execution splits a skewed join only if both sides come
directly from a shuffle, which is not the case when one of them is an aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from starkiln.operators.frequent import find_heavy_hitters
from starkiln.session import shuffle_partitions
from starkiln.sources.scratch import stage

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Target bytes of a stored table per `RepeatedLookup` task, once every core has a task.
STORED_BYTES_PER_TASK = 16 << 20


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and _estimated_bytes(df) <= threshold


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Stage `df` if its plan contains an `explode`, since Spark's size estimates ignore the added rows."""
    has_explode = "Generate " in df._jdf.queryExecution().analyzed().toString()
    return stage(df, "sized") if has_explode else df


def shuffle_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that grow at a similar rate and have only a few rows per key.

    Neither side is broadcast, which would collect it to the driver each time. Tables that are bucketed
    by the join key are still joined without a shuffle.
    """
    return left.join(right.hint("merge"), key, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to `lookup_df`, which must have only a few rows per key.

    Detecting hot keys scans the key column twice. If `df` is expensive to compute, pass a stored table with
    the same `key` distribution as `skewed_like`; this affects performance only, never the result.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    lookup_df = with_reliable_size_estimate(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    salting = SaltingPlan(df if skewed_like is None else skewed_like, key)
    return salting.join(salting.spread(df), lookup_df, how)


class SaltingPlan:
    """A plan to split each hot key of a table into salt buckets no larger than half an average partition.

    Only hot keys are replicated on the other side of a join, for a total of a few rows per partition.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.columns = [key, "_salt"]
        self._pieces_of_all = 2 * shuffle_partitions(df.sparkSession)
        num_salts = ceil(col("row_count") * self._pieces_of_all / col("total"))
        hot_keys = find_heavy_hitters(df, key, self._pieces_of_all).select(
            key, num_salts.alias("_pieces")
        )
        # At most two rows per shuffle partition. Staged so that both sides of a join use the same hot keys.
        self._hot = broadcast(stage(hot_keys, "hot-keys"))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column that assigns each row to one of its key's salt buckets.

        The salt is derived from the input partition id. This also splits up duplicate rows, and a task that
        is retried after executor loss assigns the same salts as before.
        """
        num_salts = when(isnull(self.key), self._pieces_of_all).otherwise(
            coalesce("_pieces", lit(1))
        )
        with_salt_counts = df.join(self._hot, self.key, "left")
        return with_salt_counts.withColumn(
            "_salt", spark_partition_id() % num_salts
        ).drop("_pieces")

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows salted by `spread` to a lookup table that has only a few rows per key."""
        salts = sequence(lit(0), coalesce("_pieces", lit(1)) - 1)
        replicated_df = lookup_df.join(self._hot, self.key, "left").withColumn(
            "_salt", explode(salts)
        )
        return salted_df.join(replicated_df.drop("_pieces"), self.columns, how).drop(
            "_salt"
        )


class RepeatedLookup:
    """A reusable `lookup_join` of one stored table, shuffled and sorted once, to many lookup tables.

    Intended for iterative algorithms, so lookup tables are never broadcast. It uses the fewest partitions
    that keep the cluster busy, since larger ones allow more partial aggregation before the next shuffle.
    """

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            _estimated_bytes(df) // STORED_BYTES_PER_TASK,
        )
        self._salting = SaltingPlan(df, key)
        join_cols = self._salting.columns
        partitioned_df = self._salting.spread(df).repartition(
            min(num_partitions, shuffle_partitions(spark)), *join_cols
        )
        self._rows = partitioned_df.sortWithinPartitions(*join_cols).persist()

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        return self._salting.join(self._rows.hint("merge"), lookup_df)
