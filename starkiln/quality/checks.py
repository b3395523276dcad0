"""Validate the nine warehouse tables against their key and column width constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from starkiln.functions.json_text import row_as_json
from starkiln.operators.joins import lookup_join
from starkiln.operators.summaries import label_table, union_all, map_column_values
from starkiln.quality.constraints import FOREIGN_KEYS, PRIMARY_KEYS, primary_key_name
from starkiln.sources.scratch import stage_and_measure
from starkiln.warehouse.layout import MAX_TEXT_LENGTH, TABLES
from starkiln.warehouse.star import Star
from starkiln.warehouse.storage import any_of, overflow_conditions


def validate_primary_keys(star: Star) -> DataFrame:
    """Count total rows, rows with null primary keys, and duplicate keys and their rows for each table."""
    key_counts_df = union_all(
        _key_counts(star, table).withColumn("table_name", lit(table))
        for table in TABLES
    )
    row_count = col("rows")
    has_null = col("has_null")
    is_duplicate = ~has_null & (row_count > 1)
    return (
        union_all([key_counts_df, label_table(star.spark, "table_name", list(TABLES))])
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(has_null, row_count)).alias("null_key_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            F.sum(when(is_duplicate, row_count)).alias("repeated_rows"),
        )
        .fillna(0)
    )


def validate_foreign_keys(star: Star) -> DataFrame:
    """Count checked and orphaned child rows for each foreign key. Counts are null for inapplicable keys."""
    is_applicable = map_column_values(
        "constraint_name", {fk.name: fk.applicable for fk in FOREIGN_KEYS}
    )
    is_orphan = ~col("has_parent")
    count_exprs = {
        "checked_rows": F.sum("child_rows"),
        "orphan_rows": F.sum(when(is_orphan, col("child_rows"))),
        "orphan_keys": count_if(is_orphan),
    }
    constraint_names_df = label_table(
        star.spark, "constraint_name", [fk.name for fk in FOREIGN_KEYS]
    )
    totals_df = (
        union_all([_count_foreign_key_values(star), constraint_names_df])
        .groupBy("constraint_name")
        .agg(
            *(coalesce(expr, lit(0)).alias(name) for name, expr in count_exprs.items())
        )
    )
    applicable_counts = [
        when(is_applicable, col(name)).alias(name) for name in count_exprs
    ]
    return totals_df.select(
        "constraint_name", is_applicable.alias("applicable"), *applicable_counts
    )


def validate_column_widths(star: Star) -> DataFrame:
    """Return the non-null count, maximum string length and overflow count for each string or fractional column."""

    def profile_widths(table: str) -> DataFrame:
        df = star.review_lengths() if table == "review" else star.table(table)
        lengths = {name: length(name) for name, dtype in df.dtypes if dtype == "string"}
        overflow_checks = overflow_conditions(df)
        if table == "review":
            lengths["text"], overflow_checks["text"] = (
                col("text_length"),
                col("text_length") > MAX_TEXT_LENGTH,
            )
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                count(lengths.get(name, name)).alias("filled"),
                F.max(lengths.get(name, lit(None).cast("int"))).alias("max_length"),
                count_if(is_too_wide).alias("too_wide"),
            )
            for name, is_too_wide in overflow_checks.items()
        ]
        stats_df = df.agg(array(*column_stats).alias("columns"))
        return stats_df.select(lit(table).alias("table_name"), inline("columns"))

    return union_all(map(profile_widths, TABLES))


def bad_rows(star: Star) -> DataFrame:
    """Return each row with a key or width violation once, as `table_name`, `broken_rules` and a JSON `record`.

    Violating key values are identified first using only the key columns. Full rows are then joined only
    for constraints with violations, so a valid table's full rows are scanned but never shuffled.
    """
    duplicate_key_dfs = [
        _key_counts(star, table)
        .filter(~col("has_null") & (col("rows") > 1))
        .select(lit(primary_key_name(table)).alias("constraint_name"), "value")
        for table in TABLES
    ]
    orphan_keys_df = (
        _count_foreign_key_values(star)
        .filter(~col("has_parent"))
        .select("constraint_name", "value")
    )
    violations_df, metrics = stage_and_measure(
        union_all([*duplicate_key_dfs, orphan_keys_df]),
        "offenders",
        constraints=collect_set("constraint_name"),
    )
    violations = {
        name: violations_df.filter(col("constraint_name") == name)
        for name in metrics["constraints"]
    }
    return union_all(
        _find_bad_rows_in_table(table, df, violations)
        for table, df in star.tables().items()
    )


def _find_bad_rows_in_table(
    table: str, df: DataFrame, violations: dict[str, DataFrame]
) -> DataFrame:
    rule_exprs = [when(_has_null_key(table), primary_key_name(table))]
    rule_exprs += [
        when(check, f"WIDTH_{column.upper()}")
        for column, check in overflow_conditions(df).items()
    ]

    key_exprs = {primary_key_name(table): _primary_key_json(table)}
    key_exprs |= {
        fk.name: col(fk.column).cast("string")
        for fk in FOREIGN_KEYS
        if fk.child == table
    }
    flagged_df = df
    for name, key_expr in key_exprs.items():
        if name in violations:
            bad_keys_df = violations[name].withColumnRenamed("constraint_name", name)
            keys_df = df.select(key_expr.alias("value"))
            flagged_df = lookup_join(
                flagged_df.withColumn("value", key_expr),
                bad_keys_df,
                "value",
                "left",
                skewed_like=keys_df,
            )
            rule_exprs.append(col(name))

    violated_rules = sort_array(array_compact(array(*rule_exprs)))
    return flagged_df.filter(coalesce(*rule_exprs).isNotNull()).select(
        lit(table).alias("table_name"),
        violated_rules.alias("broken_rules"),
        row_as_json(df.columns).alias("record"),
    )


def _has_null_key(table: str) -> Column:
    return any_of(map(isnull, PRIMARY_KEYS[table]))


def _primary_key_json(table: str) -> Column:
    return to_json(struct(*PRIMARY_KEYS[table]))


def _key_counts(star: Star, table: str) -> DataFrame:
    """Return each distinct primary key `value` with its `has_null` flag and row count (`rows`)."""
    counts_df = (
        star.table(table).groupBy(*PRIMARY_KEYS[table]).agg(count("*").alias("rows"))
    )
    return counts_df.select(
        _primary_key_json(table).alias("value"),
        _has_null_key(table).alias("has_null"),
        "rows",
    )


def _count_foreign_key_values(star: Star) -> DataFrame:
    """Return each non-null `value` of each foreign key with its `child_rows` count and `has_parent` flag.

    Child and parent values for all keys are combined in a single aggregation. Each table is therefore read
    once, however many keys involve it, and hot keys are partially aggregated before the shuffle.
    """

    def extract_key_values(table: str, df: DataFrame) -> DataFrame:
        key_structs = [
            struct(
                lit(fk.name).alias("constraint_name"),
                col(fk.column).cast("string").alias("value"),
                lit(table == fk.parent).alias("is_parent"),
            )
            for fk in FOREIGN_KEYS
            if fk.applicable and table in (fk.child, fk.parent)
        ]
        return df.select(inline(array(*key_structs))).filter(isnotnull("value"))

    return (
        union_all(extract_key_values(table, df) for table, df in star.tables().items())
        .groupBy("constraint_name", "value")
        .agg(
            count_if(~col("is_parent")).alias("child_rows"),
            bool_or("is_parent").alias("has_parent"),
        )
    )
