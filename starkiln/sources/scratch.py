"""Stage intermediate tables in the cluster's shared checkpoint folder, so that they survive executor loss."""

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starkiln.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_staging_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_folder = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, checkpoint_folder)
    return _application_folders[cache_key]


@contextlib.contextmanager
def _use_staging_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _scoped_staging_folder.set(folder)
    try:
        yield
    finally:
        _scoped_staging_folder.reset(token)


@contextlib.contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit, so that a long-running job doesn't fill the disk."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    try:
        with _use_staging_folder(folder):
            yield
    finally:
        folder.remove()


def scratch_path(spark: SparkSession, path_prefix: str) -> str:
    """Return a unique temporary path, valid until the application or the enclosing `short_lived_tables` exits."""
    folder = _scoped_staging_folder.get() or _application_folder(spark)
    return f"{folder.path}/{path_prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path_prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    This truncates the lineage like a checkpoint, but also enables downstream column pruning and gives
    Spark accurate size statistics for choosing join strategies.
    """
    path = scratch_path(df.sparkSession, path_prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_measure(
    df: DataFrame, path_prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return stage(observed_df, path_prefix), observation.get


class IterationCheckpointer:
    """Stages the state of each iteration, deleting the previous checkpoint once the next one is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark, "iteration")
        self._latest: TemporaryFolder | None = None

    def stage_and_measure(
        self, df: DataFrame, path_prefix: str, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        with self._next_state():
            return stage_and_measure(df, path_prefix, **metrics)

    def stage(self, df: DataFrame, path_prefix: str) -> DataFrame:
        with self._next_state():
            return stage(df, path_prefix)

    @contextlib.contextmanager
    def _next_state(self) -> Iterator[None]:
        folder = TemporaryFolder(self._spark, self._parent)
        with _use_staging_folder(folder):
            yield
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder
