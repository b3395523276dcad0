"""Export the warehouse to a relational database with storage types and key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from starkiln.operators.summaries import row_counts, literal_table, union_all
from starkiln.quality.checks import bad_rows
from starkiln.quality.constraints import (
    FOREIGN_KEYS,
    TABLES_IN_DEPENDENCY_ORDER,
    PRIMARY_KEYS,
    constraint_ddl,
)
from starkiln.sources.handover import ExportFolder
from starkiln.sources.jdbc import JdbcStore
from starkiln.warehouse.star import Star
from starkiln.warehouse.storage import to_storage_types

Target = JdbcStore | ExportFolder

COLUMN_METADATA_SCHEMA = (
    "table_name string, column_name string, sql_type string, key_position int, indexed boolean, "
    "parent_table string, load_order int"
)


class ConstraintViolationError(RuntimeError):
    """Raised when warehouse rows would violate a database constraint."""


def export_to_database(star: Star, target: Target) -> DataFrame:
    """Run `export_tables` and return each table's `row_count`, read back from the target."""
    return row_counts(export_tables(star, target), "table_name")


def export_tables(star: Star, target: Target) -> dict[str, DataFrame]:
    """Replace the target's nine tables, create keys and indexes, and return the tables read back from it.

    Existing tables are dropped children first, and new ones are loaded parents first. Raises
    `ConstraintViolationError` before dropping anything if a row violates a key or column width constraint.
    JDBC transactions cannot span Spark tasks, so an export that fails midway must be rerun.
    """
    if violation := bad_rows(star).select("table_name", "broken_rules").first():
        raise ConstraintViolationError(
            f"a row of {violation.table_name} breaks {', '.join(violation.broken_rules)}"
        )

    tables = {
        name: to_storage_types(star.table(name))[0]
        for name in TABLES_IN_DEPENDENCY_ORDER
    }
    target.drop(reversed(TABLES_IN_DEPENDENCY_ORDER))
    target.execute(
        target.dialect.create_table(
            target.name_of(name), df.schema, not_null=PRIMARY_KEYS[name]
        )
        for name, df in tables.items()
    )
    for name, df in tables.items():
        target.fill(name, df)
    target.execute(constraint_ddl(target.name_of, target.dialect))
    return {name: target.read(name, df.schema) for name, df in tables.items()}


def profile_exported_columns(tables: dict[str, DataFrame], target: Target) -> DataFrame:
    """Return each exported column's DDL metadata and its count of non-null, non-empty values (`filled`)."""
    fks_by_column = {(fk.child, fk.column): fk for fk in FOREIGN_KEYS}
    metadata_rows, count_dfs = [], []
    for load_order, (name, df) in enumerate(tables.items(), 1):
        pk_positions = {
            column: position for position, column in enumerate(PRIMARY_KEYS[name], 1)
        }
        for field in df.schema:
            fk, sql_type = fks_by_column.get(
                (name, field.name)
            ), target.dialect.type_name(field.dataType)
            parent = fk.parent if fk and fk.declarable else None
            metadata_rows.append(
                (
                    name,
                    field.name,
                    sql_type,
                    pk_positions.get(field.name),
                    bool(fk),
                    parent,
                    load_order,
                )
            )
        counts_df = df.agg(
            *(
                count_if(col(column).cast("string") != "").alias(column)
                for column in df.columns
            )
        )
        count_dfs.append(
            counts_df.unpivot([], df.columns, "column_name", "filled").withColumn(
                "table_name", lit(name)
            )
        )
    metadata_df = literal_table(target.spark, COLUMN_METADATA_SCHEMA, metadata_rows)
    columns = [*metadata_df.columns[:-1], "filled", "load_order"]
    return metadata_df.join(union_all(count_dfs), ["table_name", "column_name"]).select(
        columns
    )
