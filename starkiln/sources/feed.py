"""Parse the business feed: listings exported after the snapshot as raw JSON lines, some of them invalid."""

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    try_variant_get,
    when,
)
from pyspark.sql.types import LongType, NumericType

from starkiln.functions import json_text
from starkiln.operators.merging import latest_per_key
from starkiln.operators.summaries import union_all
from starkiln.sources.schemas import BUSINESS_FEED, BUSINESSES
from starkiln.sources.scratch import stage

FEED_QUARANTINE = "feed_quarantine"

# Ordering columns for deduplication: the line with the highest values is a business's latest.
LINE_ORDER = ("source_exported_at", "source_line_id")


def with_document(feed: DataFrame) -> DataFrame:
    """Add a `document` variant column with the parsed line, or null if it is not exactly one complete JSON object.

    Duplicate JSON keys resolve to the last value. This requires a session setting, which is enabled as a side effect.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = col("line")
    # Spark inlines a projected expression into every filter that references it. Wrapping the
    # expression in a generator (explode) ensures that each line is parsed only once.
    parsed_df = feed.withColumn(
        "sealed", explode(array(json_text.parse_json_with_checksum(line)))
    )
    document = when(
        line.rlike(r"\A\s*\{"), json_text.extract_verified_json(col("sealed"), line)
    )
    return parsed_df.withColumn("document", explode(array(document))).drop("sealed")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add `status` to every line, and `listing` (a struct in the business schema) to those that are 'ok'.

    The status is the first match among 'blank', 'malformed' (not one complete JSON object), 'no_id',
    'bad_number' (a type mismatch in a numeric field) and 'ok'.
    """
    type_mismatches = [
        json_text.is_not_number(
            json_text.json_field("document", field.name),
            integer=field.dataType == LongType(),
        )
        for field in BUSINESSES
        if isinstance(field.dataType, NumericType)
    ]
    business_id = try_variant_get("document", "$.business_id", "string")
    status = (
        when(isnull("line") | ~col("line").rlike(r"(?U)\S"), "blank")
        .when(isnull("document"), "malformed")
        .when(coalesce(business_id, lit("")) == "", "no_id")
        .when(functools.reduce(operator.or_, type_mismatches), "bad_number")
        .otherwise("ok")
    )
    listing = when(
        col("status") == "ok",
        try_variant_get("document", "$", BUSINESSES.simpleString()),
    )
    return (
        with_document(feed)
        .withColumn("status", status)
        .withColumn("listing", listing)
        .drop("document")
    )


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the feed once and split it into valid listings and rejected lines.

    Listings have the snapshot columns followed by `LINE_ORDER`. Rejected lines are returned unchanged,
    with their status.
    """
    is_valid = col("status") == "ok"
    parsed_df = stage(
        parse_feed(feed).withColumn("line", when(~is_valid, col("line"))), "feed"
    )
    listings = parsed_df.filter(is_valid).select(
        "listing.*",
        col("exported_at").alias("source_exported_at"),
        col("line_id").alias("source_line_id"),
    )
    return listings, parsed_df.filter(~is_valid).select(*BUSINESS_FEED.names, "status")


def current_listings(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Return a new snapshot with each business's latest valid feed record upserted."""
    listings, _ = split_feed(feed)
    return latest_per_key(
        union_all([snapshot, listings]), ["business_id"], LINE_ORDER
    ).select(*BUSINESSES.names)
