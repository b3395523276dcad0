"""Storage backends for named tables. Jobs take a store, so the same job runs against files or databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starkiln.session import run_concurrently, shuffle_partitions
from starkiln.sources import files
from starkiln.sources.scratch import scratch_path


class TableStore(Protocol):
    """The interface that jobs use to read and write tables."""

    spark: SparkSession

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or with its stored schema if none is given."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from the store."""


def write_all(
    store: TableStore, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write tables concurrently and read them back from the store."""
    return run_concurrently(
        store.spark, lambda name: store.write(name, tables[name]), tables
    )


def conform_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Select and cast columns to match `schema`, or return `df` unchanged if `schema` is None."""
    if schema is None:
        return df
    actual_types = dict(df.dtypes)
    return df.select(
        [
            (
                column.name
                if actual_types.get(column.name) == column.dataType.simpleString()
                else col(column.name).cast(column.dataType).alias(column.name)
            )
            for column in schema
        ]
    )


@dataclass(frozen=True)
class FolderStore:
    """A table store backed by Parquet files at `<root>/<name>.parquet`."""

    spark: SparkSession
    root: str

    @classmethod
    def or_scratch(cls, spark: SparkSession, root: str | None) -> "FolderStore":
        """Return the store at `root`, or a temporary store if no root is given."""
        return cls(spark, root or scratch_path(spark, "tables"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name, df.schema)


@dataclass(frozen=True)
class CatalogStore:
    """A table store backed by a database in the Spark catalog.

    Tables listed in `bucket_by` are bucketed and sorted by the given column. This is Spark's equivalent
    of an index on a join key: identically bucketed tables are joined without a shuffle. The number of
    buckets equals the session's number of shuffle partitions.
    """

    spark: SparkSession
    database: str
    bucket_by: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return conform_to_schema(self.spark.table(f"{self.database}.{name}"), schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        writer = df.write
        if column := self.bucket_by.get(name):
            num_buckets = shuffle_partitions(self.spark)
            writer = (
                df.repartition(num_buckets, column)
                .write.bucketBy(num_buckets, column)
                .sortBy(column)
            )
        writer.saveAsTable(
            f"{self.database}.{name}", format="parquet", mode="overwrite"
        )
        return self.read(name)


def is_same_location(first: TableStore, second: TableStore) -> bool:
    """Return whether writing a table to one store would overwrite it in the other."""
    if isinstance(first, FolderStore) and isinstance(second, FolderStore):
        return files.qualify_path(first.spark, first.root) == files.qualify_path(
            second.spark, second.root
        )
    return first == second
