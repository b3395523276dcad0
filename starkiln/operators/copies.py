"""Expand duplicate counts back into rows, even when the counts are heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from starkiln.operators.narrowing import split_by_bloom_filter
from starkiln.sources.scratch import stage_and_measure

COPIES_PER_CHUNK = 1 << 14


def repeat_rows(
    df: DataFrame, count_col: str, *, copies_per_run: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 1-based `copy` number.

    Large counts are first split into chunks, which are repartitioned across the cluster.
    """
    columns = [name for name in df.columns if name != count_col]
    chunk_starts = sequence(lit(1), col(count_col), lit(copies_per_run))
    chunks = df.filter(col(count_col) > 0).withColumn("_first", explode(chunk_starts))
    copy_numbers = sequence(
        "_first", least(col(count_col), col("_first") + copies_per_run - 1)
    )
    return chunks.repartition(*columns, "_first").select(
        *columns, explode(copy_numbers).alias("copy")
    )


def add_copy_number(df: DataFrame) -> DataFrame:
    """Add a `copy` column that numbers duplicate rows from 1, making every row distinct."""
    return repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), "_copies"
    )


def add_copy_number_to_frequent_rows(df: DataFrame, threshold: int) -> DataFrame:
    """Number the copies of rows occurring over `threshold` times. Nearly all others get 0 and aren't shuffled."""
    hashed_df = df.withColumn("_digest", xxhash64(*df.columns))
    frequent_counts = (
        hashed_df.groupBy("_digest").count().filter(col("count") > threshold)
    )
    frequent_hashes, metrics = stage_and_measure(
        frequent_counts, "frequent", digests=count("*")
    )
    if not metrics["digests"]:
        return df.withColumn("copy", lit(0).cast("long"))
    frequent_df, infrequent_df = (
        part.drop("_digest")
        for part in split_by_bloom_filter(hashed_df, frequent_hashes, "_digest")
    )
    return infrequent_df.withColumn("copy", lit(0)).unionByName(
        add_copy_number(frequent_df)
    )
