"""Models that represent businesses as binary amenity feature vectors.

There are at most 2 ** 7 or 2 ** 12 distinct vectors (*patterns*), regardless of the number of businesses. A single
aggregation counts the businesses per pattern, and the models are fitted to the patterns weighted by those counts.
"""

import operator
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    count,
    getbit,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
    zip_with,
)

from starkiln.operators.summaries import literal_table
from starkiln.sources.scratch import stage_and_measure
from starkiln.warehouse.layout import (
    ACCESSIBILITY_FLAGS,
    RESTAURANT_FLAGS,
    SERVICE_FLAGS,
)
from starkiln.warehouse.star import Star

EFFECT_FEATURES = (*SERVICE_FLAGS, *ACCESSIBILITY_FLAGS, "free_wifi")
SEGMENT_FEATURES = (
    *EFFECT_FEATURES,
    *(name for name in RESTAURANT_FLAGS if name != "price_range"),
)

MAX_ITERATIONS = 300


def amenity_effects(star: Star, penalty: float = 1.0) -> DataFrame:
    """Estimate each amenity's effect on the listed star rating by ridge regression, controlling for the others.

    Returns one row per `term`, including the unpenalised 'intercept', or no rows if no business has a rating.
    """
    patterns = (
        _with_feature_bitmask(star, EFFECT_FEATURES, "stars")
        .filter(isnotnull("stars"))
        .groupBy("pattern")
        .agg(_unpack_feature_bitmask(EFFECT_FEATURES), count("*"), F.sum("stars"))
        .collect()
    )
    schema = "term string, coefficient double, business_count bigint"
    if not patterns:
        return literal_table(star.spark, schema, [])

    _, vectors, counts, star_sums = map(np.array, zip(*sorted(patterns), strict=True))
    design = np.column_stack([np.ones(len(patterns)), vectors])
    normal_matrix = design.T @ (design * counts[:, None]) + np.diag(
        [0.0] + [penalty] * len(EFFECT_FEATURES)
    )
    coefficients = np.linalg.solve(normal_matrix, design.T @ star_sums).tolist()
    business_counts = (design.T @ counts).astype(int).tolist()
    terms = ["intercept", *EFFECT_FEATURES]
    return literal_table(
        star.spark, schema, zip(terms, coefficients, business_counts, strict=True)
    )


def business_segments(star: Star, num_segments: int = 8, seed: int = 0) -> DataFrame:
    """Cluster businesses by their amenities using k-means.

    Returns each business's amenity count, `segment` and squared `distance` from the segment's centroid. The
    result is deterministic for a given set of businesses and seed, regardless of row order.
    """
    businesses = _with_feature_bitmask(star, SEGMENT_FEATURES)
    assignments = _cluster_patterns(
        businesses.groupBy("pattern").count(), num_segments, seed
    )
    return businesses.join(broadcast(assignments), "pattern").select(
        "business_id",
        bit_count("pattern").alias("amenity_count"),
        "segment",
        "distance",
    )


def _cluster_patterns(
    pattern_counts: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    # Initial centroids are sampled per partition, so sort the few patterns into one partition for determinism.
    sorted_patterns = pattern_counts.repartition(1).sortWithinPartitions("pattern")
    patterns, metrics = stage_and_measure(
        sorted_patterns, "patterns", patterns=count("*")
    )
    if metrics["patterns"] <= num_segments:
        segment_id = monotonically_increasing_id().cast("int")
        return patterns.select(
            "pattern", segment_id.alias("segment"), lit(0.0).alias("distance")
        )

    vector = _unpack_feature_bitmask(SEGMENT_FEATURES)
    points = patterns.withColumn("features", array_to_vector(vector))
    # With few points, the default initialisation can produce fewer than k centroids, which makes the fit fail.
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        initMode="random",
        seed=seed,
        tol=0,
        maxIter=MAX_ITERATIONS,
    ).fit(points)
    centroid = lit([centroid.tolist() for centroid in model.clusterCenters()])[
        col("segment")
    ]
    squared_diffs = zip_with(vector, centroid, lambda value, mean: (value - mean) ** 2)
    distance = aggregate(squared_diffs, lit(0.0), operator.add)
    return model.transform(points).select(
        "pattern", "segment", distance.alias("distance")
    )


def _with_feature_bitmask(
    star: Star, features: Sequence[str], *columns: str
) -> DataFrame:
    """Return businesses with their features packed into a `pattern` bitmask, least significant bit first."""
    flags = [name for name in features if name != "free_wifi"]
    businesses = star.businesses(*flags, "wifi", *columns).withColumn(
        "free_wifi", col("wifi") == "free"
    )
    bitmask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(features)
    )
    return businesses.select("business_id", *columns, bitmask.alias("pattern"))


def _unpack_feature_bitmask(features: Sequence[str]) -> Column:
    """Unpack the `pattern` bitmask into an array of ones and zeros."""
    return array(
        *(getbit("pattern", lit(bit)).cast("double") for bit in range(len(features)))
    )
