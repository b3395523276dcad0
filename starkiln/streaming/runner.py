"""Stream source folders and apply each micro-batch to a versioned store exactly once."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starkiln.sources.schemas import SOURCE_SCHEMAS
from starkiln.sources.scratch import short_lived_tables
from starkiln.sources.versioned import VersionedStore

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, table: str, folder: str, **options: str | int
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the source table's declared schema.

    `options` are passed to Spark's file source, e.g. `maxFilesPerTrigger` or `maxBytesPerTrigger`.
    """
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[table])
        .options(**options)
        .parquet(folder)
    )


def start_job(
    name: str,
    stream_df: DataFrame,
    store: VersionedStore,
    apply_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Run `apply_batch` on each micro-batch and commit its changes together with the batch id.

    `interval` is the trigger interval, e.g. '1 minute'. Without one, the job processes all available data
    and stops. When restarted on the same store, it resumes from its checkpoint.
    """
    progress_key = f"streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_id = store.progress.get(progress_key, -1)
        if batch_id == committed_id + 1:
            with short_lived_tables(store.spark):
                apply_batch(batch_df)
            store.commit({progress_key: batch_id})
        elif batch_id == committed_id:
            # The job stopped after our commit but before Spark's. Consume the batch to update Spark's state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"the checkpoint of {name} is at batch {batch_id}, but its tables are at {committed_id}"
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.foreachBatch(process_batch).start()


@contextlib.contextmanager
def _use_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream retains the configs it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
