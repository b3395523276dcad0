"""Deterministic means that do not depend on row order or partitioning.

Reports round their means, and the mean of low-precision decimals often falls exactly on a rounding boundary.
A plain floating-point sum would end up slightly above or below it depending on summation order, so the
rounded result would vary between runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, try_divide, when

# Number of decimal places the warehouse stores for fractional values.
STORED_DECIMALS = 4
UNITS_PER_ONE = 10.0**STORED_DECIMALS

# Above this magnitude, a double can no longer hold the fixed-point value as an exact integer.
MAX_SCALABLE_VALUE = 1e11


def round_to_stored_precision(value: Column | str) -> Column:
    """Round the value to the warehouse's precision, with ties rounded away from zero."""
    return F.round(value, STORED_DECIMALS)


def to_fixed_point(value: Column) -> Column:
    """Convert the value to a whole number of ten-thousandths, which can be summed exactly as doubles."""
    return rint(value * UNITS_PER_ONE)


def mean_of_stored(column_name: str) -> Column:
    """Return the mean of a column that is already at the warehouse's precision."""
    return try_divide(
        F.sum(to_fixed_point(col(column_name))), count(column_name) * UNITS_PER_ONE
    )


def weighted_stars(stars: Column, weight: Column) -> Column:
    """Return the weighted mean of non-null star ratings. They are multiples of 0.5, so sums are already exact."""
    return F.sum(stars * weight) / F.sum(when(stars.isNotNull(), weight))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of arbitrary doubles, ignoring nulls.

    Each value is split into a fixed-point part and a remainder. Only the remainders, which are zero
    for low-precision decimals, are subject to rounding errors.
    """
    scaled = when(F.abs(value) < MAX_SCALABLE_VALUE, to_fixed_point(value)).otherwise(
        0.0
    )
    remainder = value - scaled / UNITS_PER_ONE
    total_weight = F.sum(when(value.isNotNull(), weight))
    return (
        F.sum(scaled * weight) / (total_weight * UNITS_PER_ONE)
        + F.sum(remainder * weight) / total_weight
    )
