"""Group long-tail categories into families based on co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from starkiln.functions.cleaning import clean_category_names
from starkiln.operators.joins import lookup_join
from starkiln.operators.overlaps import find_overlap_groups
from starkiln.warehouse.star import Star


def category_families(
    star: Star, min_overlap: int = 2, min_overlap_ratio: float = 0.5
) -> DataFrame:
    """Map each trimmed category name to its family, which is named after its most frequent category.

    Two categories are linked if they share at least `min_overlap` businesses, and those account for at least
    `min_overlap_ratio` of the smaller category. A family is a connected component of the resulting graph.
    """
    baskets = star.businesses("category_names").withColumn(
        "names", clean_category_names("category_names")
    )
    categories = find_overlap_groups(
        baskets, "business_id", "names", min_overlap, min_overlap_ratio
    )
    families = categories.groupBy("group").agg(
        min_by("item", struct(-col("size"), "item")).alias("family"),
        count("*").alias("family_size"),
    )
    return lookup_join(categories, families, "group").select(
        col("item").alias("category_name"),
        col("size").alias("business_count"),
        "family",
        "family_size",
    )
