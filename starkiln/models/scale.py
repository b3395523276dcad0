"""The valid range for predicted star ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

FEWEST_STARS = 1.0
NEUTRAL_STARS = 3.0
MOST_STARS = 5.0


def clip_stars(stars: Column) -> Column:
    """Clip a star rating to the valid range."""
    return least(greatest(stars, lit(FEWEST_STARS)), lit(MOST_STARS))
