"""Count check-ins per state and day from a stream of check-in records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, to_date
from pyspark.sql.streaming import StreamingQuery

from starkiln.operators.merging import MergeRule
from starkiln.operators.narrowing import prefilter_by_keys
from starkiln.session import shuffle_partitions
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.versioned import VersionedStore
from starkiln.streaming.runner import start_job
from starkiln.warehouse.checkins import explode_visits

DAILY_CHECKINS = MergeRule(key=["state", "checkin_day"], summed=["checkin_count"])


def deduplicate_visits(records: DataFrame) -> DataFrame:
    """Deduplicate visits across micro-batches using Spark's state store.

    A visit can have any number of duplicates, so a first pass deduplicates on a salted key to avoid skew.
    """
    salt = spark_partition_id() % shuffle_partitions(records.sparkSession)
    salted_df = explode_visits(records).select(
        "business_id", "visited_at", salt.alias("lane")
    )
    return salted_df.dropDuplicates().drop("lane").dropDuplicates()


def maintain_daily_checkins(
    records: DataFrame, sources: Sources, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the counts read by `daily_checkins`."""
    store = VersionedStore(sources.spark, root)

    def process_batch(visits_df: DataFrame) -> None:
        # Stage first: the state store must process the full batch exactly once, regardless of the join plan.
        daily_df = stage(
            visits_df.groupBy(
                "business_id", to_date("visited_at").alias("checkin_day")
            ).count(),
            "days",
        )
        states_df = prefilter_by_keys(
            sources.businesses.select("business_id", "state"), daily_df, "business_id"
        )
        counts_df = daily_df.join(states_df, "business_id").select(
            *DAILY_CHECKINS.key, col("count").alias("checkin_count")
        )
        store.upsert("daily_checkins", DAILY_CHECKINS.apply(counts_df), DAILY_CHECKINS)

    return start_job(
        "daily_checkins", deduplicate_visits(records), store, process_batch, every
    )


def daily_checkins(store: VersionedStore) -> DataFrame:
    """Return the number of check-ins at known businesses per state and calendar day."""
    return store.read("daily_checkins")
