"""Build the dimensions and the bridge table that depend only on business listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    posexplode,
    when,
)

from starkiln.functions import cleaning
from starkiln.functions.times import opening_span
from starkiln.operators.joins import lookup_join
from starkiln.operators.surrogate import with_surrogate_id
from starkiln.sources.schemas import WEEKDAYS
from starkiln.warehouse.layout import (
    ACCESSIBILITY_FLAGS,
    AMENITY_IDS,
    DAYS,
    RESTAURANT_FLAGS,
    SERVICE_FLAGS,
    TABLES,
)


def _listing_column(name: str) -> Column | str:
    """Return the expression that derives a warehouse column from a raw listing.

    Unknown service and accessibility flags default to false. Unknown restaurant flags stay null, which is
    the only way to distinguish a non-restaurant from a restaurant whose flags are all false.
    """
    if attribute := SERVICE_FLAGS.get(name) or ACCESSIBILITY_FLAGS.get(name):
        return cleaning.flag(f"attributes.{attribute}").alias(name)
    if attribute := RESTAURANT_FLAGS.get(name):
        return cleaning.nullable_flag(f"attributes.{attribute}").alias(name)
    if name in DAYS:
        return col(f"hours.{name.capitalize()}").alias(name)
    if name == "wifi":
        return cleaning.wifi_term("attributes.WiFi").alias(name)
    if name == "price_level":
        return cleaning.price_level("attributes.RestaurantsPriceRange2").alias(name)
    if name == "category_names":
        return coalesce(cleaning.category_names("categories"), array()).alias(name)
    return name


def project_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Select the given warehouse columns from raw listings. Columns that need no cleaning pass through."""
    return listings.select([_listing_column(name) for name in columns])


def build_business_dimension(listings: DataFrame) -> DataFrame:
    """Select each listing's scalar fields and flatten its opening hours to seven columns, without cleaning."""
    return project_listings(listings, *TABLES["business"].names)


def parse_opening_hours(listings: DataFrame) -> DataFrame:
    """Parse opening hours into one row per business and `weekday` (1 is Monday).

    `status` is 'valid', 'invalid' or 'not_given'. For valid hours, `opens` and `closes` are minutes since
    that day's midnight; `closes` exceeds 1440 if the business closes after the following midnight.
    """
    weekly_hours = array(*(f"hours.{day}" for day in WEEKDAYS))
    daily_hours = listings.select(
        "business_id", posexplode(weekly_hours).alias("day", "hours")
    )
    status = (
        when(isnull("hours"), "not_given")
        .when(isnull("span"), "invalid")
        .otherwise("valid")
    )
    return daily_hours.withColumn("span", opening_span("hours")).select(
        "business_id",
        (col("day") + 1).alias("weekday"),
        status.alias("status"),
        "span.opens",
        "span.closes",
    )


def amenity_columns(table: str) -> list[str]:
    """Return the columns of the service, accessibility or restaurant dimension, excluding its surrogate id."""
    return [name for name in TABLES[table].names if name != AMENITY_IDS[table]]


def build_amenity_dimension(listings: DataFrame, table: str) -> DataFrame:
    """Build the service, accessibility or restaurant dimension: cleaned attributes and an id per business."""
    return with_surrogate_id(
        project_listings(listings, *amenity_columns(table)),
        ["business_id"],
        AMENITY_IDS[table],
    )


def explode_categories(listings: DataFrame) -> DataFrame:
    """Return one row per business and distinct `category_name`."""
    return listings.select(
        "business_id",
        explode(cleaning.category_names("categories")).alias("category_name"),
    )


def build_category_dimension(listings: DataFrame) -> DataFrame:
    """Assign a surrogate id to each distinct category name."""
    names = explode_categories(listings).select("category_name").distinct()
    return with_surrogate_id(names, ["category_name"], "category_id").select(
        *TABLES["category"].names
    )


def business_category(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the bridge table between businesses and categories, including both category id and name."""
    bridge = lookup_join(explode_categories(listings), categories, "category_name")
    return bridge.select("business_id", "category_id", "category_name")
