"""Command-line interface: `starkiln COMMAND ...`, or `spark-submit starkiln/__main__.py COMMAND ...` on a cluster.

A STORE argument takes one of these forms:

    PATH              Parquet tables at PATH/<table>.parquet
    versioned:PATH    the latest version of the tables written to PATH by publish, merge or stream
    catalog:DATABASE  tables in the Spark catalog, bucketed by business where that avoids shuffles
    database:FILE     tables in a relational database configured by a TOML file
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from starkiln.catalogue import STREAMS, folder_queries
from starkiln.merges.members import merge_members
from starkiln.merges.warehouse import merge_increment, initialise_warehouse
from starkiln.plans.database import export_to_database
from starkiln.plans.erasure import erase_accounts
from starkiln.plans.landing import extract_tables
from starkiln.plans.load import full_refresh, resumable_load
from starkiln.plans.publish import repaired_publish, validated_publish
from starkiln.plans.serving import refresh_dashboard
from starkiln.quality.checks import bad_rows
from starkiln.quality.releases import diff_releases
from starkiln.reports.catalogue import REPORTS, ReportRequestError, run_report
from starkiln.session import session_builder
from starkiln.sources.jdbc import JdbcStore
from starkiln.sources.json_lines import read_json_lines
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.stores import CatalogStore, FolderStore, TableStore
from starkiln.sources.versioned import VersionedStore
from starkiln.streaming.runner import read_stream
from starkiln.warehouse.checkins import build_checkin_table
from starkiln.warehouse.layout import BUCKET_COLUMNS
from starkiln.warehouse.star import StoredStar

# Exit codes. Invalid arguments exit with 2, the argparse default.
SUCCESS, BAD_ROWS_FOUND = 0, 3

# Options for all commands. Each command accepts the options that match its function's parameter names.
OPTIONS = {
    "query": {"help": "one of the names that the command `queries` lists"},
    "question": {
        "help": "Spark SQL over the nine tables and their views, with markers such as :state"
    },
    "name": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAMS), "help": "the streaming job"},
    "--source": {"required": True, "metavar": "STORE", "help": "the raw tables"},
    "--warehouse": {"required": True, "metavar": "STORE", "help": "a loaded warehouse"},
    "--earlier": {
        "required": True,
        "metavar": "STORE",
        "help": "the warehouse to compare with",
    },
    "--target": {"required": True, "metavar": "STORE", "help": "where to write"},
    "--folder": {
        "required": True,
        "metavar": "PATH",
        "help": "the raw tables as Parquet",
    },
    "--root": {
        "required": True,
        "metavar": "PATH",
        "help": "the folder of a versioned store",
    },
    "--inbox": {
        "required": True,
        "metavar": "PATH",
        "help": "the folder in which Parquet files arrive",
    },
    "--database": {
        "required": True,
        "metavar": "FILE",
        "help": "the TOML file that describes the database",
    },
    "--businesses-json": {
        "metavar": "PATH",
        "help": "read the listings from these JSON lines",
    },
    "--checkins-json": {
        "required": True,
        "metavar": "PATH",
        "help": "the check-ins as JSON lines",
    },
    "--load-id": {"help": "make the load resumable under this name"},
    "--journal": {
        "metavar": "PATH",
        "help": "where a resumable load records progress, unless in its target",
    },
    "--repair": {
        "action": "store_true",
        "help": "first set aside the source rows that break a rule",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '1 minute'; by default stop when caught up",
    },
    "--output": {
        "metavar": "PATH",
        "help": "write the whole result to this new folder instead of showing its start",
    },
    "--parameter": {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "repeatable",
    },
}

Parameters = Sequence[Sequence[str]]


class UsageError(ValueError):
    """Raised when the arguments parse correctly but request an invalid operation."""


def open_store(spark: SparkSession, store_uri: str) -> TableStore:
    """Open a store from a URI in one of the four forms listed in the module docstring."""
    scheme, _, location = store_uri.partition(":")
    match scheme:
        case "versioned":
            return VersionedStore(spark, location)
        case "catalog":
            return CatalogStore(spark, location, BUCKET_COLUMNS)
        case "database":
            return JdbcStore.from_file(spark, location)
        case _:
            return FolderStore(spark, store_uri)


def extract(spark: SparkSession, source: str, target: str) -> None:
    """Copy the user, elite and review tables into staging."""
    staging_store = open_store(spark, target)
    profile_df = extract_tables(open_store(spark, source), staging_store)
    _commit_if_versioned(staging_store)
    _write_or_show(profile_df)


def load(
    spark: SparkSession,
    source: str,
    target: str,
    businesses_json: str | None,
    load_id: str | None,
    journal: str | None,
) -> None:
    """Rebuild all nine warehouse tables."""
    sources = _open_sources(spark, source, businesses_json)
    warehouse = open_store(spark, target)
    if load_id and not (journal or isinstance(warehouse, VersionedStore)):
        raise UsageError("--load-id needs a --journal, unless the target is versioned")
    if load_id:
        summary_df = resumable_load(
            sources,
            warehouse,
            load_id,
            VersionedStore(spark, journal) if journal else None,
        )
    else:
        summary_df = full_refresh(sources, warehouse)
        _commit_if_versioned(warehouse)
    _write_or_show(summary_df)


def publish(
    spark: SparkSession,
    source: str,
    root: str,
    businesses_json: str | None,
    repair: bool,
) -> int:
    """Rebuild the warehouse, and publish it only if no row violates a key or column width constraint."""
    publish_fn = repaired_publish if repair else validated_publish
    summary_df = stage(
        publish_fn(_open_sources(spark, source, businesses_json), root), "summary"
    )
    _write_or_show(summary_df)
    return SUCCESS if summary_df.first().published else BAD_ROWS_FOUND


def export(spark: SparkSession, warehouse: str, database: str) -> None:
    """Export a valid warehouse to a database, and create its keys and indexes there."""
    _write_or_show(
        export_to_database(
            _open_star(spark, warehouse), JdbcStore.from_file(spark, database)
        )
    )


def merge(spark: SparkSession, source: str, root: str) -> None:
    """Merge new feed records and reviews into a warehouse, initialising it from the sources if it doesn't exist."""
    sources = _open_sources(spark, source)
    store = VersionedStore(spark, root)
    if "tendency" not in store:
        initialise_warehouse(store, sources)
        sources = sources.replacing(reviews=sources.reviews.filter(lit(False)))
    merge_increment(store, sources)


def members(spark: SparkSession, source: str, root: str) -> None:
    """Merge new elite years and updated profiles into a warehouse maintained by `merge`."""
    merge_members(VersionedStore(spark, root), _open_sources(spark, source))


def erase(spark: SparkSession, source: str, root: str) -> None:
    """Erase users who no longer have a source account, and list the directories that still contain their rows."""
    store = VersionedStore(spark, root)
    erase_accounts(store, _open_sources(spark, source).reviewers)
    print(*store.unused_parts(), sep="\n")


def stream(
    spark: SparkSession, job: str, source: str, inbox: str, root: str, every: str | None
) -> None:
    """Run a streaming job that updates a table from files arriving in a directory."""
    table, start_stream, _ = STREAMS[job]
    start_stream(
        read_stream(spark, table, inbox), _open_sources(spark, source), root, every
    ).awaitTermination()


def streamed(spark: SparkSession, job: str, root: str, output: str | None) -> None:
    """Read the current output of a running or stopped streaming job."""
    _write_or_show(STREAMS[job].result(VersionedStore(spark, root)), output)


def compact(spark: SparkSession, root: str) -> None:
    """Compact all upserts into their tables, and list the directories referenced only by older versions."""
    store = VersionedStore(spark, root)
    for table in store:
        store.compact(table)
    store.commit()
    print(*store.unused_parts(), sep="\n")


def checkins(spark: SparkSession, checkins_json: str, output: str | None) -> None:
    """Read check-ins from JSON Lines and assign each record a surrogate key."""
    _write_or_show(
        build_checkin_table(read_json_lines(spark, "checkins", checkins_json)), output
    )


def check(spark: SparkSession, warehouse: str) -> int:
    """Count the warehouse rows that violate a key or column width constraint, by rule."""
    violations_df = bad_rows(_open_star(spark, warehouse)).select(
        "table_name", explode("broken_rules").alias("rule")
    )
    summary_df = stage(
        violations_df.groupBy("table_name", "rule").agg(count("*").alias("bad_rows")),
        "summary",
    )
    _write_or_show(summary_df)
    return SUCCESS if summary_df.isEmpty() else BAD_ROWS_FOUND


def compare(spark: SparkSession, earlier: str, warehouse: str) -> None:
    """Count the keys that were inserted, deleted or changed between two warehouses."""
    _write_or_show(
        diff_releases(_open_star(spark, earlier), _open_star(spark, warehouse))
    )


def report(
    spark: SparkSession,
    name: str,
    warehouse: str,
    parameter: Parameters,
    output: str | None,
) -> None:
    """Run one dashboard report against a warehouse."""
    _write_or_show(
        run_report(_open_star(spark, warehouse), name, dict(parameter)), output
    )


def dashboard(
    spark: SparkSession, warehouse: str, target: str, parameter: Parameters
) -> None:
    """Run all twenty reports against a warehouse and save the results."""
    target_store = open_store(spark, target)
    summary_df = refresh_dashboard(
        _open_star(spark, warehouse), target_store, dict(parameter)
    )
    _commit_if_versioned(target_store)
    _write_or_show(summary_df)


def sql(
    spark: SparkSession,
    question: str,
    warehouse: str,
    parameter: Parameters,
    output: str | None,
) -> None:
    """Run an ad hoc SQL query against a warehouse."""
    _write_or_show(
        _open_star(spark, warehouse).sql(question, **dict(parameter)), output
    )


def run(
    spark: SparkSession,
    query: str,
    folder: str,
    parameter: Parameters,
    output: str | None,
) -> None:
    """Run a query, audit, analysis or model directly on a directory of raw tables."""
    if (query_fn := folder_queries().get(query)) is None:
        raise UsageError(f"unknown query {query!r}")
    query_params = inspect.signature(query_fn).parameters.values()
    string_params = {
        param.name for param in query_params if isinstance(param.default, str | None)
    }
    if unknown_params := dict(parameter).keys() - string_params:
        raise UsageError(
            f"{query} has no parameter {', '.join(sorted(unknown_params))}"
        )
    _write_or_show(query_fn(spark, folder, **dict(parameter)), output)


def queries() -> None:
    """List the queries available to the `run` command."""
    for name, query_fn in folder_queries().items():
        print(f"{name:30} {inspect.getdoc(query_fn)}")


COMMANDS = (
    *(extract, load, publish, export, merge, members, erase, stream, compact, checkins),
    *(check, compare, report, dashboard, sql, streamed, run, queries),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        "starkiln", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_options(
            subparsers.add_parser(command.__name__, help=command.__doc__), command
        )
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starkiln").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = (
            SparkSession.getActiveSession() or session_builder().getOrCreate()
        )
    try:
        return command(**args) or SUCCESS
    except (UsageError, ReportRequestError) as error:
        parser.error(str(error))


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.description = command.__doc__
    parser.set_defaults(command=command)
    for option, settings in OPTIONS.items():
        if (
            option.removeprefix("--").replace("-", "_")
            in inspect.signature(command).parameters
        ):
            parser.add_argument(option, **settings)


def _open_sources(
    spark: SparkSession, store_uri: str, businesses_json: str | None = None
) -> Sources:
    sources = Sources(open_store(spark, store_uri))
    return (
        sources.with_json_lines(businesses=businesses_json)
        if businesses_json
        else sources
    )


def _open_star(spark: SparkSession, store_uri: str) -> StoredStar:
    return StoredStar(open_store(spark, store_uri))


def _commit_if_versioned(store: TableStore) -> None:
    if isinstance(store, VersionedStore):
        store.commit()


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=60)
