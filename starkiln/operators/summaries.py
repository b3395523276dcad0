"""Helpers for summarizing multiple tables in a single Spark query."""

import functools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, inline, lit, map_from_arrays
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame as a query plan literal. Unlike `createDataFrame`, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune any join or union with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(lit(False))


def label_table(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Return one row per value. Union it with an aggregation's input to keep empty groups in the result."""
    return literal_table(spark, f"{column} string", ([value] for value in values))


def map_column_values(column: str, mapping: Mapping) -> Column:
    """Look up `column` in a small Python mapping, returning null for missing keys."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[col(column)]


def row_counts(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return the `row_count` of each table, including empty ones, with the table name in `label_column`."""
    spark = next(iter(tables.values())).sparkSession
    labeled_dfs = [
        df.select(lit(name).alias(label_column), lit(1).alias("row"))
        for name, df in tables.items()
    ]
    combined_df = union_all(
        [*labeled_dfs, label_table(spark, label_column, list(tables))]
    )
    return combined_df.groupBy(label_column).agg(count("row").alias("row_count"))
