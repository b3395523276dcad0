"""Registry used by the dashboard and the CLI to run reports by name."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starkiln.reports import amenities, categories, states, trends, usefulness
from starkiln.warehouse.star import Star

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "report_credit_cards": amenities.credit_cards,
    "report_category_rating": categories.category_rating,
    "report_category_detail": categories.category_detail,
    "report_state_rating": states.state_rating,
    "report_state_businesses": states.state_businesses,
    "report_state_review_count": states.state_review_count,
    "report_state_elite": states.state_elite,
    "report_monthly_rating": trends.monthly_rating,
    "report_wheelchair": amenities.wheelchair,
    "report_service_count": amenities.service_count,
    "report_wifi_rating": amenities.wifi_rating,
    "report_wifi_reviews": amenities.wifi_reviews,
    "report_restaurant_rating": amenities.restaurant_rating,
    "report_restaurant_reviews": amenities.restaurant_reviews,
    "report_weekend_rating": amenities.weekend_rating,
    "report_state_year_reviews": trends.state_year_reviews,
    "report_elite_useful_rating": usefulness.elite_useful_rating,
    "report_elite_useful_count": usefulness.elite_useful_count,
    "report_review_summary_view": usefulness.review_summary_view,
    "report_state_category_cube": categories.state_category_cube,
}

# Default values for the dashboard's filters.
DEFAULT_STATE = "VQ"
DEFAULT_BUSINESS_NAME = "Quorvel's Kitchen"
DEFAULT_CATEGORY = "Restaurants"


class ReportRequestError(ValueError):
    """Raised when a report name is unknown or a required parameter is missing."""


def report_arguments(name: str, parameters: Mapping[str, str]) -> dict[str, str]:
    """Validate the request and return only the parameters that the report accepts."""
    if name not in REPORTS:
        raise ReportRequestError(
            f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
        )
    _, *required = inspect.signature(REPORTS[name]).parameters
    if missing := [
        parameter for parameter in required if parameters.get(parameter) is None
    ]:
        raise ReportRequestError(f"{name} needs a value for {', '.join(missing)}")
    return {parameter: parameters[parameter] for parameter in required}


def run_report(star: Star, name: str, parameters: Mapping[str, str]) -> DataFrame:
    """Run the named report. Parameters are compared as literals and never interpolated into SQL."""
    arguments = report_arguments(name, parameters)
    return REPORTS[name](star, **arguments)
