"""Schemas of the nine warehouse tables, before conversion to storage types."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starkiln.sources.schemas import WEEKDAYS, struct_of

# Maximum string length, in characters, supported by the warehouse's storage types.
MAX_TEXT_LENGTH = 4000

DAYS = tuple(day.lower() for day in WEEKDAYS)

# Flag columns mapped to their source listing attributes.
SERVICE_FLAGS = {
    "by_appointment_only": "ByAppointmentOnly",
    "outdoor_seating": "OutdoorSeating",
    "accepts_credit_cards": "BusinessAcceptsCreditCards",
}
ACCESSIBILITY_FLAGS = {
    "good_for_kids": "GoodForKids",
    "wheelchair_accessible": "WheelchairAccessible",
    "bike_parking": "BikeParking",
}
RESTAURANT_FLAGS = {
    "price_range": "RestaurantsPriceRange2",
    "good_for_groups": "RestaurantsGoodForGroups",
    "take_out": "RestaurantsTakeOut",
    "reservations": "RestaurantsReservations",
    "delivery": "RestaurantsDelivery",
    "table_service": "RestaurantsTableService",
}

# Dimensions with one row per business, mapped to the surrogate id column that the fact table references.
AMENITY_IDS = {
    "service": "service_id",
    "restaurant": "restaurant_id",
    "accessibility": "accessibility_id",
}

# Tables derived only from listings.
LISTING_TABLES = (
    "category",
    "business",
    "business_category",
    "service",
    "accessibility",
    "restaurant",
)

# Bucketing on these columns lets reports join the tables without a shuffle. Reviews are excluded because
# a single heavily reviewed business can skew its bucket.
BUCKET_COLUMNS = dict.fromkeys(
    ("business", "business_category", *AMENITY_IDS, "tendency"), "business_id"
)

TABLES = {
    "category": struct_of(category_id=LongType(), category_name=StringType()),
    "business": struct_of(
        business_id=StringType(),
        name=StringType(),
        address=StringType(),
        city=StringType(),
        state=StringType(),
        postal_code=StringType(),
        review_count=LongType(),
        stars=DoubleType(),
        is_open=LongType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        **dict.fromkeys(DAYS, StringType()),
    ),
    "business_category": struct_of(business_id=StringType(), category_id=LongType()),
    "service": struct_of(
        business_id=StringType(),
        **dict.fromkeys(SERVICE_FLAGS, BooleanType()),
        wifi=StringType(),
        service_id=LongType(),
    ),
    "accessibility": struct_of(
        business_id=StringType(),
        **dict.fromkeys(ACCESSIBILITY_FLAGS, BooleanType()),
        accessibility_id=LongType(),
    ),
    "restaurant": struct_of(
        business_id=StringType(),
        **dict.fromkeys(RESTAURANT_FLAGS, BooleanType()),
        restaurant_id=LongType(),
    ),
    "review": struct_of(
        review_id=StringType(),
        user_id=StringType(),
        year=IntegerType(),
        business_id=StringType(),
        stars=DoubleType(),
        useful=LongType(),
        text=StringType(),
        date=TimestampNTZType(),
    ),
    "elite": struct_of(
        user_id=StringType(),
        year=IntegerType(),
        average_stars=DoubleType(),
        useful=LongType(),
    ),
    "tendency": struct_of(
        business_id=StringType(),
        business_name=StringType(),
        review_count=LongType(),
        business_stars=DoubleType(),
        **dict.fromkeys(AMENITY_IDS.values(), LongType()),
        average_stars=DoubleType(),
        useful_reviews=LongType(),
        category_count=LongType(),
        elite_average_stars=DoubleType(),
        elite_count=LongType(),
    ),
}
