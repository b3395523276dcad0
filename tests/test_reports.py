"""Tests for the dashboard's report catalogue, sort orders, and queries against a stored warehouse."""

import pytest

from starkiln.plans.load import full_refresh
from starkiln.plans.serving import refresh_dashboard
from starkiln.reports.catalogue import REPORTS, ReportRequestError, run_report
from starkiln.sources.raw import Sources
from starkiln.sources.stores import FolderStore
from starkiln.warehouse.star import LiveStar, StoredStar
from tests.support.compare import to_sorted_tuples
from tests.support.sessions import get_query_plan

PARAMETERS = {
    "state": "VQ",
    "business_name": "Quorvel's Kitchen",
    "category": "Restaurants",
}

# Maps each ordered report to (sort columns, descending).
SORT_ORDERS = {
    "report_credit_cards": (["rounded_rating"], False),
    "report_category_rating": (["average_rating"], True),
    "report_category_detail": (["rounded_rating"], False),
    "report_state_rating": (["average_rating"], True),
    "report_monthly_rating": (["business_id", "year", "month"], False),
    "report_service_count": (["number_of_services"], True),
    "report_state_year_reviews": (["year"], False),
}


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    full_refresh(Sources.from_folder(spark, awkward_dir), FolderStore(spark, folder))
    return folder


@pytest.fixture
def stored(spark, warehouse_dir):
    return StoredStar(FolderStore(spark, warehouse_dir))


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_ordered_reports_treat_null_as_largest(stored, name):
    columns, descending = SORT_ORDERS[name]
    rows = run_report(stored, name, PARAMETERS).collect()
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns] for row in rows
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize(
    ("reports", "complaint"),
    [
        (["report_wheelchair", "report_weather"], "unknown report"),
        (REPORTS, "needs a value for category"),
    ],
)
def test_invalid_request_raises_before_writing_output(
    spark, stored, tmp_path, reports, complaint
):
    with pytest.raises(ReportRequestError, match=complaint):
        refresh_dashboard(
            stored, FolderStore(spark, str(tmp_path)), {"state": "VQ"}, reports
        )
    assert not list(tmp_path.iterdir())


def test_report_parameters_are_safe_from_sql_injection(clean):
    star = LiveStar(clean)
    assert to_sorted_tuples(
        run_report(star, "report_state_businesses", {"state": "' OR '' = '"})
    ) == [(0,)]
    monthly_df = run_report(star, "report_monthly_rating", {"business_name": "Joe's"})
    assert to_sorted_tuples(monthly_df) == [("bar", "Joe's", 2022, 5, 2.0)]


def test_state_filter_is_pushed_down_to_scan(stored):
    assert "EqualTo(state,VQ)" in get_query_plan(
        run_report(stored, "report_state_year_reviews", PARAMETERS)
    )


def test_reports_on_stored_warehouse_prune_review_text_column(stored):
    plans = [get_query_plan(run_report(stored, name, PARAMETERS)) for name in REPORTS]
    assert not any("text:string" in plan for plan in plans)
