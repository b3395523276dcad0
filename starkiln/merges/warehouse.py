"""Incremental updates to the whole star schema between full loads.

New feed records and newly extracted reviews are merged into all affected tables in a single commit, so readers
never see a fact table that lags behind its dimensions. Elite years and profiles are assumed to be unchanged;
`starkiln.merges.members` applies changes to those.
"""

import functools

from starkiln.merges import listings, members, reviews
from starkiln.operators.summaries import union_all
from starkiln.session import run_concurrently
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse import fact
from starkiln.warehouse.layout import AMENITY_IDS, BUCKET_COLUMNS, LISTING_TABLES
from starkiln.warehouse.star import LiveStar


def initialise_warehouse(store: VersionedStore, sources: Sources) -> None:
    """Write all nine tables in the format that `merge_increment` maintains."""
    star = LiveStar(sources)

    def write_table(name: str) -> None:
        store.write(name, star.table(name), BUCKET_COLUMNS.get(name))

    run_concurrently(store.spark, write_table, (*LISTING_TABLES, "elite"))
    members.record_members(store, sources)
    reviews.initialise_facts(store, sources)


def merge_increment(store: VersionedStore, sources: Sources) -> None:
    """Apply `sources.business_feed` and `sources.reviews`, and recompute the affected fact rows.

    The result matches a full load of the current listings and all reviews to date, except that categories
    keep their row and id when no business references them any more.
    """
    if "loaded_at" not in store.read_unmerged("review").columns:
        raise ValueError(
            f"{store.root} doesn't record when its reviews were loaded; build it with start_warehouse"
        )
    valid_listings = listings.validate_and_quarantine_feed(store, sources.business_feed)
    merge_tasks = {
        "business": functools.partial(listings.merge_businesses, store, valid_listings),
        "business_category": functools.partial(
            listings.merge_category_links, store, valid_listings
        ),
        "review": functools.partial(
            reviews.merge_reviews, store, sources.reviews, sources.elite_years
        ),
        **{
            name: functools.partial(
                listings.merge_amenities, store, valid_listings, name
            )
            for name in AMENITY_IDS
        },
    }
    results = run_concurrently(
        store.spark, lambda name: merge_tasks[name](), merge_tasks
    )

    changes = union_all(
        results[name].changes().select("business_id") for name in ("business", "review")
    )
    affected_ids = stage(changes.distinct(), "touched")
    fact_base = fact.fact_base_from_dimensions(
        lambda name: store.read_matching(name, affected_ids, "business_id")
    )
    reviews.refresh_facts(store, sources, affected_ids, fact_base)
    store.commit()
