"""Check-in transformations. Each source record holds one business's visit times as a comma-separated string."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, split

from starkiln.functions.times import checkin_time
from starkiln.operators.copies import add_copy_number_to_frequent_rows
from starkiln.operators.surrogate import with_surrogate_id

# Up to this many duplicate records share one block of surrogate ids, within which each gets a unique id.
COPIES_PER_BLOCK = 256


def build_checkin_table(checkins: DataFrame) -> DataFrame:
    """Add a unique `checkin_id` to every record, including exact duplicates.

    Each record is shuffled once, unless it has so many duplicates that they must be spread across partitions.
    """
    numbered_df = add_copy_number_to_frequent_rows(checkins, COPIES_PER_BLOCK)
    return with_surrogate_id(numbered_df, numbered_df.columns, "checkin_id").drop(
        "copy"
    )


def explode_visits(checkins: DataFrame) -> DataFrame:
    """Explode `date` into one row per valid `visited_at` timestamp. Also supports streaming DataFrames."""
    other_cols = [name for name in checkins.columns if name != "date"]
    exploded = checkins.filter(isnotnull("business_id")).select(
        *other_cols, explode(split("date", ",")).alias("piece")
    )
    # Wrapping the timestamp in a generator stops Spark from parsing it a second time for the filter.
    visited_at = explode(array(checkin_time(col("piece"))))
    return exploded.select(*other_cols, visited_at.alias("visited_at")).filter(
        isnotnull("visited_at")
    )


def distinct_visits(checkins: DataFrame) -> DataFrame:
    """Return visits deduplicated by business and timestamp."""
    return explode_visits(checkins).distinct()
