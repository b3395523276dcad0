"""Load all nine warehouse tables, either as a full refresh or as a resumable load."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from starkiln.operators.joins import lookup_join
from starkiln.operators.summaries import row_counts, map_column_values
from starkiln.quality.constraints import TABLES_IN_DEPENDENCY_ORDER
from starkiln.session import run_concurrently
from starkiln.sources.jdbc import JdbcStore
from starkiln.sources.raw import Sources
from starkiln.sources.stores import TableStore, conform_to_schema
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse import fact
from starkiln.warehouse.layout import LISTING_TABLES, TABLES
from starkiln.warehouse.reviews import weighted_members
from starkiln.warehouse.star import LiveStar
from starkiln.warehouse.storage import to_stored_values
from starkiln.warehouse.views import define_views

log = logging.getLogger(__name__)

# Phases run sequentially; the tables within a phase are written concurrently.
LOAD_PHASES = (LISTING_TABLES, ("review",), ("elite", "tendency"))


def write_tables(
    sources: Sources,
    target: TableStore,
    completed_tables: Collection[str] = (),
    on_written: Callable[[str], None] = lambda table: None,
) -> dict[str, DataFrame]:
    """Write each table not in `completed_tables` using `to_stored_values`, and read back all nine.

    Sources shared by multiple tables are staged first, so JSON is parsed once and the tables stay consistent
    even if a source changes during the load. The fact table is built from the stored dimensions, so its
    ids match theirs exactly and the review text, which dominates the data volume, is read only once.
    """
    stored_tables = {name: target.read(name) for name in completed_tables}
    pending = [name for name in TABLES if name not in completed_tables]
    if not pending:
        return stored_tables
    listing_sources = ["businesses"] if set(pending) & set(LISTING_TABLES) else []
    sources = sources.read_once(*listing_sources, "elite_years", "reviewers")
    star = LiveStar(sources)

    def read_dimension(name: str) -> DataFrame:
        return conform_to_schema(stored_tables[name], TABLES[name])

    def build_table(name: str) -> DataFrame:
        if name != "tendency":
            return star.table(name)
        members_df = weighted_members(sources.elite_years, sources.reviewers)
        return fact.build_tendency_fact(
            fact.fact_base_from_dimensions(read_dimension),
            lookup_join(read_dimension("review"), members_df, "user_id"),
        )

    def write_table(name: str) -> DataFrame:
        df = target.write(name, to_stored_values(build_table(name)))
        on_written(name)
        log.info("wrote the table %s", name)
        return df

    if isinstance(target, JdbcStore):
        # A database table cannot be replaced while foreign key constraints reference it.
        target.drop(
            name for name in reversed(TABLES_IN_DEPENDENCY_ORDER) if name in pending
        )
    for phase in LOAD_PHASES:
        stored_tables |= run_concurrently(
            sources.spark, write_table, [name for name in phase if name in pending]
        )
    define_views(target)
    return stored_tables


def full_refresh(sources: Sources, target: TableStore) -> DataFrame:
    """Overwrite all nine tables and return each one's `row_count` and `column_count`, read back from the target.

    Key and column width constraints are not enforced; use `publish.validated_publish` to enforce them.
    """
    stored_tables = write_tables(sources, target)
    column_counts = map_column_values(
        "table_name", {name: len(df.columns) for name, df in stored_tables.items()}
    )
    return row_counts(stored_tables, "table_name").withColumn(
        "column_count", column_counts
    )


def resumable_load(
    sources: Sources,
    target: TableStore,
    load_id: str,
    journal: VersionedStore | None = None,
) -> DataFrame:
    """Start or resume the load identified by `load_id`, skipping tables that are already complete.

    Progress is checkpointed to `journal` after each table. A versioned target acts as its own journal, so
    each table is committed atomically with its checkpoint. Returns each table's `row_count` and the
    `attempt` that completed it. Rerunning a completed load writes nothing.
    """
    if isinstance(target, VersionedStore):
        journal = target
    if journal is None:
        raise ValueError(
            "a resumable load needs a journal, unless its target is a versioned store"
        )

    def get_completed_tables() -> dict[str, int]:
        attempt_by_table = {
            name: journal.progress.get(f"{load_id}/{name}") for name in TABLES
        }
        return {name: attempt for name, attempt in attempt_by_table.items() if attempt}

    attempt = journal.progress.get(f"{load_id}/attempts", 0) + 1
    if len(get_completed_tables()) < len(TABLES):
        journal.commit({f"{load_id}/attempts": attempt})
    stored_tables = write_tables(
        sources,
        target,
        get_completed_tables(),
        lambda name: journal.commit({f"{load_id}/{name}": attempt}),
    )
    return row_counts(stored_tables, "table_name").withColumn(
        "attempt", map_column_values("table_name", get_completed_tables())
    )
