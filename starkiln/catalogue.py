"""Registry of streaming jobs and of queries that run on a directory of source tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkiln.analytics import queries as analytics
from starkiln.merges import queries as merges
from starkiln.models import queries as models
from starkiln.plans import queries as plans
from starkiln.quality import queries as quality
from starkiln.reports import queries as reports
from starkiln.sources.versioned import VersionedStore
from starkiln.streaming import checkins, dimensions, ratings
from starkiln.warehouse import queries as warehouse


class StreamJob(NamedTuple):
    """A streaming job's source table, its start function, and the function that reads its output."""

    table: str
    start: Callable[..., StreamingQuery]
    result: Callable[[VersionedStore], DataFrame]


STREAMS = {
    "reviews": StreamJob(
        "reviews", dimensions.maintain_reviews, dimensions.maintained_reviews
    ),
    "services": StreamJob(
        "business_feed", dimensions.maintain_services, dimensions.maintained_services
    ),
    "state_ratings": StreamJob(
        "reviews", ratings.maintain_state_ratings, ratings.state_ratings
    ),
    "monthly_ratings": StreamJob(
        "reviews", ratings.maintain_monthly_ratings, ratings.monthly_ratings
    ),
    "daily_checkins": StreamJob(
        "checkins", checkins.maintain_daily_checkins, checkins.daily_checkins
    ),
}


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def folder_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that take a session and a source directory. Some also accept optional arguments."""
    return collect_queries(
        warehouse, reports, quality, plans, merges, analytics, models
    )
