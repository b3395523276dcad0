"""Peer comparisons between outlets of the same chain and between nearby businesses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    trim,
    try_divide,
    zeroifnull,
)

from starkiln.functions.means import UNITS_PER_ONE, to_fixed_point, mean_of_stored
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage
from starkiln.warehouse.star import Star

# A hundredth of a degree of latitude is about 1.1 km.
CELLS_PER_DEGREE = 100


def chain_ratings(star: Star) -> DataFrame:
    """Compute rating statistics per chain: two or more businesses with the same name, ignoring case and spacing."""
    normalised_name = lower(trim(regexp_replace("name", " +", " ")))
    return (
        star.businesses("name", "state", "is_open", "rating")
        .groupBy(normalised_name.alias("chain"))
        .agg(
            count("*").alias("outlets"),
            count_if(col("is_open") == 1).alias("open_outlets"),
            count_distinct("state").alias("states"),
            mean_of_stored("rating").alias("average_rating"),
            F.min("rating").alias("lowest_rating"),
            F.max("rating").alias("highest_rating"),
        )
        .filter((col("chain") != "") & (col("outlets") > 1))
    )


def neighbourhood_ratings(
    star: Star, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the rating and mean neighbour rating for each business with valid coordinates.

    Neighbours are the other businesses in the same grid cell and the eight adjacent cells. Aggregating by cell and
    subtracting each business's own contribution avoids a pairwise self-join, even in dense areas.
    """
    num_longitude_cells = 360 * cells_per_degree

    def get_cell_id(row_offset: int = 0, col_offset: int = 0) -> Column:
        return (col("row") + row_offset) * num_longitude_cells + pmod(
            col("column") + col_offset, lit(num_longitude_cells)
        )

    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    gridded_df = (
        star.businesses("latitude", "longitude", "rating")
        .filter(has_valid_coordinates)
        .select(
            "business_id",
            "rating",
            zeroifnull(to_fixed_point(col("rating"))).alias("units"),
            floor(col("latitude") * cells_per_degree).alias("row"),
            floor(col("longitude") * cells_per_degree).alias("column"),
        )
    )
    gridded_df = stage(gridded_df.withColumn("cell", get_cell_id()), "placed")

    nearby_cells = array(
        *(
            get_cell_id(row_offset, col_offset)
            for row_offset in (-1, 0, 1)
            for col_offset in (-1, 0, 1)
        )
    )
    neighbourhood_totals_df = (
        gridded_df.groupBy("row", "column")
        .agg(
            count("*").alias("listed"),
            count("rating").alias("rated"),
            F.sum("units").alias("all_units"),
        )
        .withColumn("cell", explode(nearby_cells))
        .groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in ("listed", "rated", "all_units")))
    )
    rated_neighbours = col("rated") - isnotnull("rating").cast("int")
    return lookup_join(gridded_df, neighbourhood_totals_df, "cell").select(
        "business_id",
        "rating",
        (col("listed") - 1).alias("neighbours"),
        rated_neighbours.alias("rated_neighbours"),
        try_divide(
            col("all_units") - col("units"), rated_neighbours * UNITS_PER_ONE
        ).alias("neighbour_rating"),
    )
