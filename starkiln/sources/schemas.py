"""Explicit schemas for the raw sources, which avoid a schema inference pass over every input."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a listing's `attributes` and `hours` structs that the warehouse reads.
ATTRIBUTES = (
    "ByAppointmentOnly",
    "OutdoorSeating",
    "BusinessAcceptsCreditCards",
    "WiFi",
    "GoodForKids",
    "WheelchairAccessible",
    "BikeParking",
    "RestaurantsPriceRange2",
    "RestaurantsGoodForGroups",
    "RestaurantsTakeOut",
    "RestaurantsReservations",
    "RestaurantsDelivery",
    "RestaurantsTableService",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BUSINESSES = struct_of(
    business_id=StringType(),
    name=StringType(),
    address=StringType(),
    city=StringType(),
    state=StringType(),
    postal_code=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    stars=DoubleType(),
    review_count=LongType(),
    is_open=LongType(),
    attributes=struct_of(**dict.fromkeys(ATTRIBUTES, StringType())),
    categories=StringType(),
    hours=struct_of(**dict.fromkeys(WEEKDAYS, StringType())),
)
BUSINESS_FEED = struct_of(
    line_id=LongType(), exported_at=TimestampNTZType(), line=StringType()
)
CHECKINS = struct_of(business_id=StringType(), date=StringType())
REVIEWERS = struct_of(
    user_id=StringType(), average_stars=DoubleType(), useful=LongType()
)
ELITE_YEARS = struct_of(user_id=StringType(), year=IntegerType())
REVIEWS = struct_of(
    review_id=StringType(),
    user_id=StringType(),
    business_id=StringType(),
    stars=DoubleType(),
    useful=LongType(),
    text=StringType(),
    date=TimestampNTZType(),
    loaded_at=TimestampNTZType(),
)

SOURCE_SCHEMAS = {
    "businesses": BUSINESSES,
    "business_feed": BUSINESS_FEED,
    "checkins": CHECKINS,
    "reviewers": REVIEWERS,
    "elite_years": ELITE_YEARS,
    "reviews": REVIEWS,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def require_schema(table: str, actual_schema: StructType) -> None:
    """Validate `actual_schema` against the declared schema, raising `SchemaMismatchError` with all mismatches."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in SOURCE_SCHEMAS[table]
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
