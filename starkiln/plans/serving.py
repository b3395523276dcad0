"""Serving layer for a stored warehouse: materialized dashboard reports and the business profile export."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import sort_array

from starkiln.operators.summaries import row_counts
from starkiln.reports.catalogue import REPORTS, report_arguments, run_report
from starkiln.session import run_concurrently
from starkiln.sources.stores import TableStore
from starkiln.warehouse.layout import AMENITY_IDS, TABLES
from starkiln.warehouse.star import Star
from starkiln.warehouse.views import SUMMARY_VIEW, VIEWS

# Column summed as a control total to identify which load a table or view reflects.
CONTROL_COLUMNS = {
    SUMMARY_VIEW: "total_reviews",
    "tendency": "useful_reviews",
    "review": "useful",
}

BUSINESS_PROFILES = "business_profiles"

# Column from each amenity dimension to include in a business profile.
PROFILE_AMENITIES = {
    "service": "wifi",
    "accessibility": "wheelchair_accessible",
    "restaurant": "take_out",
}


def refresh_dashboard(
    star: Star,
    results_store: TableStore,
    parameters: Mapping[str, str],
    reports: Iterable[str] = REPORTS,
) -> DataFrame:
    """Run each report, overwrite the result table of the same name and return its `row_count`.

    An unknown report or a missing parameter raises `ReportRequestError` before anything is written.
    """
    args_by_report = {name: report_arguments(name, parameters) for name in reports}

    def materialize_report(name: str) -> DataFrame:
        return results_store.write(name, run_report(star, name, args_by_report[name]))

    return row_counts(
        run_concurrently(star.spark, materialize_report, args_by_report), "report_name"
    )


def export_profiles(star: Star, target: TableStore) -> DataFrame:
    """Denormalize the fact table into one row per business, overwrite `BUSINESS_PROFILES` and read it back."""
    profiles_df = star.table("tendency").join(
        star.businesses("state", "category_names"), "business_id"
    )
    for table, column in PROFILE_AMENITIES.items():
        profiles_df = profiles_df.join(
            star.table(table).select(AMENITY_IDS[table], column),
            AMENITY_IDS[table],
            "left",
        )
    categories = sort_array("category_names").alias("categories")
    output_columns = (
        "business_id",
        "state",
        categories,
        *PROFILE_AMENITIES.values(),
        "average_stars",
        "elite_count",
    )
    return target.write(BUSINESS_PROFILES, profiles_df.select(*output_columns))


def control_totals(star: Star) -> DataFrame:
    """Query each table and view by name and return its `kind`, `row_count` and, where defined, `control_total`."""
    relation_kinds = dict.fromkeys(TABLES, "table") | dict.fromkeys(VIEWS, "view")
    return star.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count, "
            f"CAST(sum({CONTROL_COLUMNS.get(name, 'NULL')}) AS BIGINT) AS control_total FROM {name}"
            for name, kind in relation_kinds.items()
        )
    )
