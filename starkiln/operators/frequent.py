"""Find a column's heavy hitters without shuffling all of its values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, pmod, xxhash64

from starkiln.session import shuffle_partitions

# With this many buckets per possible heavy hitter, a typical bucket stays far below the threshold.
BUCKETS_PER_HEAVY_HITTER = 8


def find_heavy_hitters(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the non-null values that occur in at least 1/`k` of all rows, with `row_count` and `total`.

    The first pass counts rows in a fixed number of hash buckets, like one row of a count-min sketch. A heavy
    hitter makes its bucket heavy, so the second pass computes exact counts only for values in those buckets.
    There are at most `k` heavy buckets, and at most `k` rows in the result.
    """
    spark = df.sparkSession
    total_rows = df.select(count("*")).scalar()

    def find_frequent_keys(input_df: DataFrame, key: str) -> DataFrame:
        counts = input_df.groupBy(key).agg(count("*").alias("row_count"))
        return counts.withColumn("total", total_rows).filter(
            col("row_count") * k >= col("total")
        )

    bucket = pmod(xxhash64(column), lit(BUCKETS_PER_HEAVY_HITTER * k))
    values = df.filter(isnotnull(column)).select(column, bucket.alias("_bucket"))
    # Each task emits a partial count per bucket, so a few large tasks shuffle less than one task per file.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    heavy_buckets = find_frequent_keys(values.coalesce(num_partitions), "_bucket")
    return find_frequent_keys(
        values.join(broadcast(heavy_buckets), "_bucket", "left_semi"), column
    )
