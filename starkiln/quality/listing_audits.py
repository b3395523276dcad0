"""Audits of the business listings snapshot and JSON feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from starkiln.functions import json_text
from starkiln.functions.cleaning import WIFI_TERMS, nullable_flag, wifi_term
from starkiln.sources.feed import with_document
from starkiln.sources.raw import Sources
from starkiln.sources.schemas import ATTRIBUTES

NESTED_OBJECTS = ("attributes", "hours")


def profile_attribute_values(sources: Sources) -> DataFrame:
    """Count businesses per raw attribute value, including null, and flag whether the load can parse the value."""
    value_counts_df = (
        sources.businesses.select("attributes.*")
        .unpivot([], list(ATTRIBUTES), "attribute", "raw_value")
        .groupBy("attribute", "raw_value")
        .agg(count("*").alias("business_count"))
    )
    is_wifi_term = wifi_term("raw_value").isin(*WIFI_TERMS)
    is_flag = nullable_flag("raw_value").isNotNull()
    return value_counts_df.withColumn(
        "understood", when(col("attribute") == "WiFi", is_wifi_term).otherwise(is_flag)
    )


def profile_feed_fields(sources: Sources) -> DataFrame:
    """Return the feed's observed schema: each field path and JSON type, with its line count and first-seen time."""

    def describe_fields(document: Column, prefix: str) -> Column:
        field_structs = transform(
            map_entries(json_text.json_fields(document)),
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("field_path"),
                json_text.json_type(entry["value"]).alias("json_type"),
            ),
        )
        return coalesce(field_structs, array())

    nested_fields = [
        describe_fields(json_text.json_field("document", name), f"{name}.")
        for name in NESTED_OBJECTS
    ]
    fields = array_distinct(
        concat(describe_fields(col("document"), ""), *nested_fields)
    )
    return (
        with_document(sources.business_feed)
        .select("exported_at", inline(fields))
        .groupBy("field_path", "json_type")
        .agg(count("*").alias("line_count"), F.min("exported_at").alias("first_seen"))
    )
