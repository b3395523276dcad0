"""Test JDBC reads and writes against an in-memory instance of the Derby database bundled with Spark."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from starkiln.plans.database import ConstraintViolationError, export_to_database
from starkiln.plans.landing import RELATIONAL_TABLES, extract_tables
from starkiln.plans.load import full_refresh
from starkiln.plans.queries import warehouse_database_delivery
from starkiln.quality.constraints import FOREIGN_KEYS
from starkiln.sources.handover import SCRIPT_FILENAME
from starkiln.sources.jdbc import (
    JdbcStore,
    JdbcTable,
    build_range_predicates,
    choose_split_column,
)
from starkiln.sources.raw import Sources
from starkiln.sources.schemas import SOURCE_SCHEMAS
from starkiln.sources.stores import FolderStore, write_all
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.star import LiveStar, StoredStar
from tests.support.compare import assert_same_rows
from tests.support.stars import assert_star_matches
from tests.support.tables import make_valid_tables, make_listing, write_sources


@pytest.fixture
def database(spark):
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_partitioned_extract_reads_every_row_exactly_once(
    spark, database, awkward, tmp_path
):
    for name in RELATIONAL_TABLES:
        database.write(name, awkward.table(name))
    table_configs = {
        "reviews": JdbcTable("reviews", split_by='"date"', partitions=3),
        "elite_years": JdbcTable("elite_years", split_by='"year"', partitions=2),
        "reviewers": JdbcTable(
            "reviewers",
            predicates=['"average_stars" IS NULL', '"average_stars" IS NOT NULL'],
        ),
    }
    source = replace(database, tables=table_configs)
    staging = FolderStore(spark, str(tmp_path))
    extract_tables(source, staging)

    for name in RELATIONAL_TABLES:
        assert source.read(name).rdd.getNumPartitions() > 1
        assert_same_rows(staging.read(name), awkward.table(name))


def test_full_refresh_supports_jdbc_source_and_target(database, clean, clean_contents):
    for name in RELATIONAL_TABLES:
        database.write(name, clean.table(name))
    full_refresh(Sources(database, businesses=clean.businesses), database)
    assert_star_matches(StoredStar(database), clean_contents)


def test_export_enforces_key_constraints_and_is_idempotent(
    spark, database, clean, clean_contents, tmp_path
):
    folder_store = FolderStore(spark, str(tmp_path))
    write_all(folder_store, LiveStar(clean).tables())
    for _ in range(2):
        assert_same_rows(
            export_to_database(StoredStar(folder_store), database),
            [(name, 3) for name in TABLES],
        )

    with pytest.raises(Py4JJavaError, match="violation of foreign key constraint"):
        database.execute(["DELETE FROM business"])

    folder_store.write(
        "business", LiveStar(clean).table("business").filter("business_id != 'shop'")
    )
    with pytest.raises(
        ConstraintViolationError, match="a row of tendency breaks FK1_TENDENCY"
    ):
        export_to_database(StoredStar(folder_store), database)
    assert_star_matches(StoredStar(database), clean_contents)


def test_connection_config_reads_secrets_from_environment(spark, tmp_path, monkeypatch):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("SOURCE_PASSWORD", "not-a-real-password")
    config_path = tmp_path / "source.toml"
    config_path.write_text("""
        url = "jdbc:postgresql://db.example.com/source"
        options = { user = "loader" }
        options_from_environment = { password = "SOURCE_PASSWORD" }
        tables.reviews = { name = "app.review", split_by = "loaded_at" }
        """)
    store = JdbcStore.from_file(spark, str(config_path))

    assert store.options == {"user": "loader", "password": "not-a-real-password"}
    assert store.table("reviews") == JdbcTable("app.review", split_by="loaded_at")
    assert "not-a-real-password" not in repr(store)


def test_partition_column_is_inferred_for_every_relational_source():
    partition_columns = [
        choose_split_column(SOURCE_SCHEMAS[name])
        for name in ("reviews", "reviewers", "elite_years")
    ]
    assert partition_columns == ["date", "average_stars", "year"]
    assert choose_split_column(TABLES["tendency"]) == "service_id"
    with pytest.raises(ValueError, match="partitions = 1"):
        choose_split_column(StructType().add("name", "string"))


def test_range_predicates_have_equal_stride_and_cover_all_rows():
    assert build_range_predicates("n", 0, 9, 3) == [
        "n < 3 OR n IS NULL",
        "n >= 3 AND n < 6",
        "n >= 6",
    ]
    assert build_range_predicates("x", 1.0, 2.0, 2) == [
        "x < 1.5 OR x IS NULL",
        "x >= 1.5",
    ]
    assert build_range_predicates("n", 5, 5, 4) == ["n < 5 OR n IS NULL", "n >= 5"]
    assert build_range_predicates("n", None, None, 4) == []


def test_full_refresh_drops_child_tables_first_and_sizes_text_columns_to_fit(
    spark, sources_of, tmp_path
):
    folder_store = FolderStore(spark, str(tmp_path))
    statements = []

    class FakeJdbcStore(JdbcStore):
        execute, fill, read = statements.extend, folder_store.write, folder_store.read

        def _exists(self, name):
            return f"DROP TABLE {name}" not in statements

    # The URL is a dummy test value.
    target = FakeJdbcStore(spark, "jdbc:oracle:thin:@db.example.com/warehouse")
    full_refresh(
        sources_of(
            **make_valid_tables()
            | {"businesses": [make_listing("wide", address="x" * 4001)]}
        ),
        target,
    )

    dropped_tables = [
        statement.removeprefix("DROP TABLE ") for statement in statements[:9]
    ]
    assert all(
        dropped_tables.index(key.child) < dropped_tables.index(key.parent)
        for key in FOREIGN_KEYS
    )
    ddl_by_table = {statement.split()[2]: statement for statement in statements[9:]}
    assert '"name" VARCHAR2(4000), "address" CLOB' in ddl_by_table["business"]
    assert (
        '"useful" NUMBER(19), "text" VARCHAR2(4000), "date" TIMESTAMP'
        in ddl_by_table["review"]
    )


def test_folder_delivery_writes_rows_and_script_in_dependency_order(spark, tmp_path):
    tables = make_valid_tables()
    tables["businesses"] += [
        make_listing("wide", address="x" * 4001),
        make_listing("vague", address="", stars=None),
    ]
    source_dir = write_sources(tmp_path / "sources", **tables)
    target_dir = tmp_path / "delivery"
    first_run, second_run = (
        sorted(
            warehouse_database_delivery(spark, source_dir, str(target_dir)).collect()
        )
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 65

    columns = {row[:2]: row[2:7] for row in first_run}
    load_order = {row.table_name: row.load_order for row in first_run}
    assert columns["business", "address"] == ("VARCHAR2(4000)", None, False, None, 3)
    assert columns["business", "stars"] == ("NUMBER(19,4)", None, False, None, 3)
    assert columns["service", "outdoor_seating"] == ("NUMBER(1)", None, False, None, 4)
    assert columns["elite", "year"] == ("NUMBER(10)", 2, False, None, 3)
    assert columns["review", "user_id"] == ("VARCHAR2(4000)", None, True, None, 3)
    assert columns["tendency", "service_id"] == ("NUMBER(19)", 3, True, "service", 4)
    assert all(load_order[key.parent] < load_order[key.child] for key in FOREIGN_KEYS)

    script = (target_dir / SCRIPT_FILENAME).read_text().splitlines()
    ordered_tables = sorted(load_order, key=load_order.get)
    assert script[:9] == [
        f"DROP TABLE IF EXISTS {name};" for name in reversed(ordered_tables)
    ]
    assert [line.split()[2] for line in script[9:27]] == ordered_tables * 2
    assert [
        sum(keyword in line for line in script[27:])
        for keyword in ("PRIMARY KEY", "FOREIGN KEY", "INDEX")
    ] == [9, 7, 8]
