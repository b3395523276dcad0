"""Warehouse key constraints and their database DDL. Spark does not enforce them, so `checks` validates them."""

from collections.abc import Callable
from dataclasses import dataclass

from starkiln.sources.ddl import Dialect
from starkiln.warehouse.layout import TABLES

PRIMARY_KEYS = {
    "business": ("business_id",),
    "category": ("category_id",),
    "business_category": ("business_id", "category_id"),
    "accessibility": ("accessibility_id",),
    "service": ("service_id",),
    "restaurant": ("restaurant_id",),
    "elite": ("user_id", "year"),
    "review": ("review_id",),
    "tendency": ("business_id", "accessibility_id", "service_id", "restaurant_id"),
}


def primary_key_name(table: str) -> str:
    """Return the table's primary key constraint name, as used in DDL and in `broken_rules`."""
    return f"PK_{table.upper()}"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint requiring every non-null `column` value in `child` to exist in the same column of `parent`."""

    name: str
    child: str
    column: str
    parent: str

    @property
    def applicable(self) -> bool:
        return self.column in TABLES[self.child].names

    @property
    def declarable(self) -> bool:
        """Whether the key can be declared in a database, which requires it to reference a full primary key."""
        return self.applicable and PRIMARY_KEYS[self.parent] == (self.column,)


# The last key is in the data model but is not applicable: the fact table's grain is one row per business, so it
# cannot reference a single review. It is listed so that validation reports it instead of silently skipping it.
FOREIGN_KEYS = (
    ForeignKey("FK1_BUSINESS_CATEGORY", "business_category", "business_id", "business"),
    ForeignKey("FK2_BUSINESS_CATEGORY", "business_category", "category_id", "category"),
    ForeignKey("FK1_REVIEW", "review", "business_id", "business"),
    ForeignKey("FK2_REVIEW", "review", "user_id", "elite"),
    ForeignKey("FK1_TENDENCY", "tendency", "business_id", "business"),
    ForeignKey("FK2_TENDENCY", "tendency", "accessibility_id", "accessibility"),
    ForeignKey("FK3_TENDENCY", "tendency", "restaurant_id", "restaurant"),
    ForeignKey("FK4_TENDENCY", "tendency", "service_id", "service"),
    ForeignKey("FK5_TENDENCY", "tendency", "review_id", "review"),
)

# No parent table is itself a child, so loading child tables last satisfies the foreign key constraints.
TABLES_IN_DEPENDENCY_ORDER = tuple(
    sorted(TABLES, key=lambda table: any(fk.child == table for fk in FOREIGN_KEYS))
)


def constraint_ddl(
    resolve_name: Callable[[str], str] = str, dialect: Dialect = Dialect()
) -> list[str]:
    """Return the DDL statements that add key constraints and foreign key indexes after a load.

    The foreign key from reviews to elite members cannot be declared, so it only gets an index.
    """
    statements = [
        f"ALTER TABLE {resolve_name(name)} ADD CONSTRAINT {primary_key_name(name)} PRIMARY KEY ({dialect.quoted(*pk)})"
        for name, pk in PRIMARY_KEYS.items()
    ]
    for fk in FOREIGN_KEYS:
        child = resolve_name(fk.child)
        column = dialect.quoted(fk.column)
        if fk.applicable:
            statements.append(f"CREATE INDEX I_{fk.name} ON {child} ({column})")
        if fk.declarable:
            statements.append(
                f"ALTER TABLE {child} ADD CONSTRAINT {fk.name} "
                f"FOREIGN KEY ({column}) REFERENCES {resolve_name(fk.parent)} ({column})"
            )
    return statements
