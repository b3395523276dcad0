"""Helpers for simulating cluster conditions in a local Spark session and inspecting query plans."""

import contextlib
import io

from pyspark.sql import DataFrame, SparkSession


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, to simulate tables too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def without_coalescing(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def lose_shuffle_output(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
