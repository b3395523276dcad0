"""Read and write tables over JDBC. The URL and credentials are always supplied by the caller."""

import contextlib
import datetime
import itertools
import os
import tomllib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import bool_or, octet_length
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starkiln.sources.ddl import Dialect, get_dialect
from starkiln.sources.scratch import stage_and_measure
from starkiln.sources.stores import conform_to_schema
from starkiln.warehouse.layout import MAX_TEXT_LENGTH

DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Column types that can partition a read, ordered from least to most prone to skew.
SPLITTABLE_TYPES = (
    (TimestampNTZType, TimestampType, DateType),
    FractionalType,
    IntegralType,
)


@dataclass(frozen=True)
class JdbcTable:
    """A database table name and its partitioning settings for parallel reads.

    Set `split_by` to a numeric, date or timestamp column, quoted as the database requires, to read
    `partitions` equal-width ranges. For string keys or skewed columns, set `predicates` instead; every row
    must match exactly one predicate. If neither is set, a partition column is chosen from the table's
    schema. Set `partitions=1` to read over a single connection.
    """

    name: str
    split_by: str | None = None
    partitions: int = 16
    predicates: Sequence[str] = ()


@dataclass(frozen=True)
class JdbcStore:
    """A table store backed by a JDBC database.

    `options` are Spark JDBC options, such as `user`, `password` and `truncate`. `tables` holds overrides,
    keyed by logical name, for tables that are named differently in the database or need custom partitioning.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, JdbcTable] = field(default_factory=dict)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "JdbcStore":
        """Create a store from a TOML config file whose keys match this class's fields.

        To keep secrets out of the file, `options_from_environment` maps JDBC options to environment variables.
        """
        with open(path, "rb") as file:
            config = tomllib.load(file)
        secrets = {
            option: os.environ[name]
            for option, name in config.get("options_from_environment", {}).items()
        }
        tables = {
            name: JdbcTable(**{"name": name, **table})
            for name, table in config.get("tables", {}).items()
        }
        return cls(spark, config["url"], config.get("options", {}) | secrets, tables)

    @property
    def dialect(self) -> Dialect:
        return get_dialect(self.url)

    def table(self, name: str) -> JdbcTable:
        return self.tables.get(name, JdbcTable(name))

    def name_of(self, table: str) -> str:
        return self.table(table).name

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        table = self.table(name)
        predicates = list(table.predicates or self._ranges(table))
        return conform_to_schema(
            self._reader().jdbc(self.url, table.name, predicates=predicates or None),
            schema,
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, using string columns wide enough for every value.

        If Spark's default string type for the dialect is too narrow, columns use `MAX_TEXT_LENGTH`, or a LOB type
        if any value exceeds it. Column lengths are in bytes unless the database is configured otherwise.
        """
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        if self.dialect.narrow_strings and string_cols:
            length_checks = {
                column: bool_or(octet_length(column) > MAX_TEXT_LENGTH)
                for column in string_cols
            }
            staged_df, exceeds_limit = stage_and_measure(df, name, **length_checks)
            self.drop([name])
            lob_cols = [column for column in string_cols if exceeds_limit[column]]
            self.execute(
                [
                    self.dialect.create_table(
                        self.name_of(name), df.schema, long_texts=lob_cols
                    )
                ]
            )
            self.fill(name, staged_df)
        else:
            df.write.jdbc(
                self.url,
                self.name_of(name),
                "overwrite",
                {**DEFAULT_OPTIONS, **self.options},
            )
        return self.read(name, df.schema)

    def fill(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table."""
        df.write.jdbc(
            self.url, self.name_of(name), "append", {**DEFAULT_OPTIONS, **self.options}
        )

    def drop(self, tables: Iterable[str]) -> None:
        """Drop the tables sequentially in the given order, skipping any that don't exist."""
        self.execute(
            [
                f"DROP TABLE {name}"
                for name in map(self.name_of, tables)
                if self._exists(name)
            ]
        )

    def execute(self, statements: Iterable[str]) -> None:
        """Run statements that return no rows, such as DDL, over one connection."""
        with self._connected() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextlib.contextmanager
    def _connected(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        with contextlib.closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def _exists(self, name: str) -> bool:
        """Check whether a table exists by querying it, since there is no other portable way."""
        with self._connected() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {name} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{**DEFAULT_OPTIONS, **self.options, "url": self.url}
        )

    def _ranges(self, table: JdbcTable) -> list[str]:
        if table.partitions < 2:
            return []
        column = table.split_by or self.dialect.quoted(
            choose_split_column(self._reader().jdbc(self.url, table.name).schema)
        )
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table.name}"
        )
        return build_range_predicates(
            column,
            *self._reader().option("query", bounds_query).load().first(),
            table.partitions,
        )


def choose_split_column(schema: StructType) -> str:
    """Choose the partition column least likely to be skewed, preferring a numeric ID, then a date or timestamp."""
    candidates = [
        column
        for types in SPLITTABLE_TYPES
        for column in schema
        if isinstance(column.dataType, types)
    ]
    if not candidates:
        raise ValueError(
            f"no column of {schema.names} can split a read; give `predicates`, or `partitions = 1`"
        )
    return min(
        candidates, key=lambda column: not column.name.lower().endswith("_id")
    ).name


def build_range_predicates(
    column: str, low: object, high: object, num_partitions: int
) -> list[str]:
    """Build predicates for equal-width ranges. The outer ranges are unbounded, and the first includes nulls.

    Equivalent to Spark's `partitionColumn` option, which doesn't support timestamps without a time zone.
    """
    if low is None:
        return []
    stride = (high - low) / num_partitions
    splits = {low + stride * i for i in range(1, num_partitions)}
    bounds = [
        _to_jdbc_literal(bound)
        for bound in sorted(
            {round(split) for split in splits} if type(low) is int else splits
        )
    ]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in itertools.pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def _to_jdbc_literal(value: object) -> str:
    """Format a value as a SQL literal, using portable JDBC escape syntax for dates and timestamps."""
    if isinstance(value, datetime.datetime):
        return f"{{ts '{value}'}}"
    if isinstance(value, datetime.date):
        return f"{{d '{value}'}}"
    return format(value, "f") if isinstance(value, Decimal) else str(value)
