"""Read listing and check-in snapshots delivered as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.sources.schemas import SOURCE_SCHEMAS


def read_json_lines(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read JSON Lines files with the source table's declared schema, ignoring undeclared fields.

    Snapshots must be complete, so a malformed record fails the job instead of producing a row of nulls.
    Use `starkiln.sources.feed` for exports that are known to contain malformed records.
    """
    return spark.read.json(path, schema=SOURCE_SCHEMAS[table], mode="FAILFAST")
