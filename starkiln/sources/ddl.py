"""SQL dialects that map warehouse storage types to database types and generate CREATE TABLE statements."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

from starkiln.warehouse.layout import MAX_TEXT_LENGTH
from starkiln.warehouse.storage import storage_type


@dataclass(frozen=True)
class Dialect:
    """A database's SQL type names. `narrow_strings` means Spark's default string type for it is too short."""

    text: str = f"VARCHAR({MAX_TEXT_LENGTH})"
    long_text: str = "CLOB"
    number: str = "DECIMAL"
    quote: str = '"'
    narrow_strings: bool = False

    def quoted(self, *columns: str) -> str:
        return ", ".join(f"{self.quote}{column}{self.quote}" for column in columns)

    def type_name(self, data_type: DataType) -> str:
        """Return the SQL type that fits all values of a Spark type, with strings capped at the warehouse limit."""
        if isinstance(data_type, (FloatType, DoubleType)):
            return "DOUBLE PRECISION"
        match storage_type(data_type):
            case StringType():
                return self.text
            case DecimalType(precision=precision, scale=scale):
                return (
                    f"{self.number}({precision},{scale})"
                    if scale
                    else f"{self.number}({precision})"
                )
            case DateType():
                return "DATE"
            case _:
                return "TIMESTAMP"

    def create_table(
        self,
        name: str,
        schema: StructType,
        not_null: Collection[str] = (),
        long_texts: Collection[str] = (),
    ) -> str:
        column_definitions = [
            f"{self.quoted(field.name)} "
            + (
                self.long_text
                if field.name in long_texts
                else self.type_name(field.dataType)
            )
            + (" NOT NULL" if field.name in not_null else "")
            for field in schema
        ]
        return f"CREATE TABLE {name} ({', '.join(column_definitions)})"


ORACLE = Dialect(
    text=f"VARCHAR2({MAX_TEXT_LENGTH})", number="NUMBER", narrow_strings=True
)
DIALECTS = {
    "oracle": ORACLE,
    "mysql": Dialect(quote="`"),
    "mariadb": Dialect(quote="`"),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL."""
    return DIALECTS.get(url.split(":")[1], Dialect())
