"""A single access point for the warehouse's raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.session import run_concurrently
from starkiln.sources.json_lines import read_json_lines
from starkiln.sources.schemas import SOURCE_SCHEMAS
from starkiln.sources.scratch import stage
from starkiln.sources.stores import FolderStore, TableStore


class Sources:
    """The six raw source tables, read with their declared schemas.

    Tables are read from `store` unless overridden by keyword arguments. They are loaded lazily, so only
    the tables that a job reads need to exist.
    """

    def __init__(self, store: TableStore, **tables: DataFrame):
        if unknown_tables := tables.keys() - SOURCE_SCHEMAS.keys():
            raise ValueError(f"not source tables: {sorted(unknown_tables)}")
        self.spark = store.spark
        self._store = store
        self._tables = tables

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(FolderStore(spark, source_dir))

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._store.read(name, SOURCE_SCHEMAS[name])
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        return Sources(self._store, **{**self._tables, **tables})

    def with_json_lines(self, **paths: str) -> "Sources":
        """Return a copy with the given tables read from JSON Lines files, e.g. `businesses=path`."""
        return self.replacing(
            **{
                name: read_json_lines(self.spark, name, path)
                for name, path in paths.items()
            }
        )

    def read_once(self, *names: str) -> "Sources":
        """Return a copy with the named tables staged, so that all downstream steps read the same snapshot."""
        return self.replacing(
            **run_concurrently(
                self.spark, lambda name: stage(self.table(name), name), names
            )
        )

    @property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @property
    def business_feed(self) -> DataFrame:
        return self.table("business_feed")

    @property
    def checkins(self) -> DataFrame:
        return self.table("checkins")

    @property
    def reviewers(self) -> DataFrame:
        return self.table("reviewers")

    @property
    def elite_years(self) -> DataFrame:
        return self.table("elite_years")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")
