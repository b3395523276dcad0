"""Warehouse storage types: booleans as 1 or 0, fixed-precision numbers and length-limited strings."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from starkiln.functions.cleaning import shorter_than
from starkiln.functions.means import STORED_DECIMALS, round_to_stored_precision
from starkiln.warehouse.layout import MAX_TEXT_LENGTH

FRACTIONAL_STORAGE_TYPE = DecimalType(19, STORED_DECIMALS)

# The decimal type used to store each of Spark's boolean and numeric types.
NUMERIC_STORAGE_TYPES = {
    BooleanType(): DecimalType(1, 0),
    ByteType(): DecimalType(3, 0),
    ShortType(): DecimalType(5, 0),
    IntegerType(): DecimalType(10, 0),
    LongType(): DecimalType(19, 0),
    FloatType(): FRACTIONAL_STORAGE_TYPE,
    DoubleType(): FRACTIONAL_STORAGE_TYPE,
}
PASSTHROUGH_TYPES = (StringType, DecimalType, DateType, TimestampType, TimestampNTZType)


def storage_type(data_type: DataType) -> DataType:
    """Return the storage type for a Spark type. Raise TypeError for unsupported types, e.g. nested or binary."""
    if isinstance(data_type, PASSTHROUGH_TYPES):
        return data_type
    if data_type in NUMERIC_STORAGE_TYPES:
        return NUMERIC_STORAGE_TYPES[data_type]
    raise TypeError(f"the warehouse has no storage type for {data_type.simpleString()}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false. The result is false if there are no conditions."""
    return functools.reduce(operator.or_, conditions, lit(False)).eqNullSafe(True)


def is_too_long(text: Column | str) -> Column:
    """Check whether a string exceeds the storage length limit; false for null."""
    return shorter_than(text, MAX_TEXT_LENGTH + 1).eqNullSafe(False)


def overflow_conditions(df: DataFrame) -> dict[str, Column]:
    """Return a null-safe overflow condition for each column that can exceed its storage type."""
    overflow_threshold = 10.0 ** (
        FRACTIONAL_STORAGE_TYPE.precision - FRACTIONAL_STORAGE_TYPE.scale
    )
    conditions = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            conditions[field.name] = is_too_long(field.name)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            conditions[field.name] = (
                F.abs(field.name) < overflow_threshold
            ).eqNullSafe(False)
    return conditions


def too_wide_columns(df: DataFrame) -> Column:
    """Return an array expression listing the columns that overflow their storage type in each row."""
    names = [
        when(overflows, name) for name, overflows in overflow_conditions(df).items()
    ]
    return array_compact(array(*names).cast("array<string>"))


def to_storage_types(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows cast to storage types, and untruncated rejects with overflowing columns in `too_wide`."""

    def convert_field(field: StructField) -> Column:
        value = col(field.name)
        # Cast floats via string; a direct cast widens them to double first and introduces spurious digits.
        cast_input = (
            value.cast("string") if isinstance(field.dataType, FloatType) else value
        )
        return cast_input.cast(storage_type(field.dataType)).alias(field.name)

    has_overflow = any_of(overflow_conditions(df).values())
    valid_df = df.filter(~has_overflow).select(
        [convert_field(field) for field in df.schema]
    )
    return valid_df, df.filter(has_overflow).withColumn(
        "too_wide", too_wide_columns(df)
    )


def to_stored_values(df: DataFrame) -> DataFrame:
    """Cast booleans to 1 or 0 and round floats to stored precision, using types wide enough to reject no rows."""

    def convert_field(field: StructField) -> Column | str:
        if isinstance(field.dataType, BooleanType):
            return col(field.name).cast("smallint").alias(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return round_to_stored_precision(field.name).alias(field.name)
        return field.name

    return df.select([convert_field(field) for field in df.schema])
