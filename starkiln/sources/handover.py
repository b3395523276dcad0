"""Export tables to a folder for separate loading when the cluster can't reach the target database."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starkiln.sources import files
from starkiln.sources.ddl import ORACLE, Dialect
from starkiln.sources.stores import FolderStore

SCRIPT_FILENAME = "delivery.sql"


class ExportFolder:
    """An export target that writes tables as Parquet and records SQL statements, in order, in `SCRIPT_FILENAME`."""

    def __init__(self, spark: SparkSession, root: str, dialect: Dialect = ORACLE):
        self.spark, self.dialect = spark, dialect
        self._tables = FolderStore(spark, root)
        self._lines: list[str] = []

    def name_of(self, table: str) -> str:
        return table

    def drop(self, tables: Iterable[str]) -> None:
        """Reset the script and start it with DROP TABLE statements for the given tables."""
        self._lines = []
        self.execute(f"DROP TABLE IF EXISTS {table}" for table in tables)

    def execute(self, statements: Iterable[str]) -> None:
        self._lines += [f"{statement};" for statement in statements]
        files.write_text(
            self.spark,
            f"{self._tables.root}/{SCRIPT_FILENAME}",
            "".join(f"{line}\n" for line in self._lines),
        )

    def fill(self, name: str, df: DataFrame) -> None:
        self._tables.write(name, df)
        self._lines.append(f"-- Load {name} from {name}.parquet")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self._tables.read(name, schema)
