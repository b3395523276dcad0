"""Reference SQL that defines each query's expected result, so that DuckDB can cross-check the Spark job.

A query's SQL is stored in `sql/<query name>.sql` next to its module. It is written for clarity, with
explicit joins where the job uses weights, and omits columns with unspecified values, such as surrogate
keys. It references the source tables by name and may use the shared CTEs below.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Shared CTEs in dependency order: each may reference those listed before it.
SHARED_DEFINITIONS = (
    "sources/sql/feed_lines.sql",
    "sources/sql/latest_lines.sql",
    "sources/sql/current_listings.sql",
    "warehouse/sql/category_links.sql",
    "warehouse/sql/tidy_links.sql",
    "warehouse/sql/dim_business.sql",
    "warehouse/sql/dim_service.sql",
    "warehouse/sql/dim_accessibility.sql",
    "warehouse/sql/dim_restaurant.sql",
    "warehouse/sql/dim_elite.sql",
    "warehouse/sql/current_reviews.sql",
    "warehouse/sql/eligible_reviews.sql",
    "warehouse/sql/kept_reviews.sql",
    "warehouse/sql/fact_tendency.sql",
    "warehouse/sql/rated_businesses.sql",
    "warehouse/sql/visits.sql",
    "quality/sql/warehouse_keys.sql",
)


def spec_path(query: Callable) -> Path:
    """Return the path of the query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def spec_sql(query: Callable) -> str:
    """Return the query's reference SQL as a self-contained statement."""
    return with_definitions(spec_path(query).read_text(encoding="utf-8"))


def with_definitions(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes: list[str] = []
    for path in (Path(__file__).parent / name for name in reversed(SHARED_DEFINITIONS)):
        if any(re.search(rf"\b{path.stem}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{path.stem} AS (\n{path.read_text(encoding='utf-8')})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )
