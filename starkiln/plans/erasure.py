"""Erase deleted accounts from a stored star schema: their elite rows, reviews and contributions to the fact table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starkiln.merges.members import MEMBERS
from starkiln.operators.joins import lookup_join
from starkiln.operators.summaries import union_all
from starkiln.sources.scratch import stage, stage_and_measure
from starkiln.sources.stores import conform_to_schema
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse import fact
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.reviews import with_weights
from starkiln.warehouse.storage import to_stored_values

log = logging.getLogger(__name__)


def erase_accounts(store: VersionedStore, accounts_df: DataFrame) -> DataFrame:
    """Erase every stored `user_id` missing from `accounts_df` and return `erased_reviews` per affected business.

    Rewrites all tables that reference users, recomputes the facts of affected businesses, and commits the changes
    atomically. The store is not modified if there are no users to erase.

    Folders containing the erased rows are deleted only if this `store` instance wrote them. The library never
    deletes folders from other runs, so erasure is complete only once the caller expires `store.unused_parts()`.
    Quarantine tables written by a publish are not searched.
    """
    user_tables = {
        name: store.read(name) for name in ("review", "elite", MEMBERS) if name in store
    }
    users_df = union_all(df.select("user_id") for df in user_tables.values()).distinct()
    erased_users_df, metrics = stage_and_measure(
        users_df.join(accounts_df, "user_id", "left_anti"), "erased", users=count("*")
    )
    erased_reviews_df = lookup_join(
        user_tables["review"].select("user_id", "business_id"),
        erased_users_df,
        "user_id",
        "left_semi",
    )
    erased_counts_df = stage(
        erased_reviews_df.groupBy("business_id").agg(
            count("*").alias("erased_reviews")
        ),
        "losses",
    )
    if metrics["users"]:
        for name, df in user_tables.items():
            store.write(
                name,
                lookup_join(df, erased_users_df, "user_id", "left_anti").select(
                    df.columns
                ),
            )
        store.write("tendency", _recompute_affected_facts(store, erased_counts_df))
        store.commit()
        store.discard_own_unused_parts()
    if unused_parts := store.unused_parts():
        log.warning(
            "erased rows may remain until these folders are expired: %s",
            ", ".join(unused_parts),
        )
    return erased_counts_df


def _recompute_affected_facts(
    store: VersionedStore, affected_df: DataFrame
) -> DataFrame:
    fact_df = store.read("tendency")
    reviews_df = stage(
        lookup_join(
            store.read("review").drop("text"), affected_df, "business_id", "left_semi"
        ),
        "remaining",
    )
    base_df = conform_to_schema(fact_df, TABLES["tendency"]).join(
        affected_df, "business_id", "left_semi"
    )
    recomputed_df = to_stored_values(
        fact.build_tendency_fact(base_df, with_weights(reviews_df, store.read("elite")))
    )
    return union_all(
        [fact_df.join(affected_df, "business_id", "left_anti"), recomputed_df]
    )
