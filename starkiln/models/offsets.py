"""Business ratings adjusted for author bias and low review counts.

The model is  stars = mean + business offset + author offset,  fitted by ridge regression. Given the
business offsets, the optimal author offsets have a closed form. Substituting it leaves a positive definite
system in the business offsets alone, which is solved by conjugate gradients with a diagonal
preconditioner. Each iteration runs two joins, writes one table and collects only four sums to the driver.
Iterations use integer surrogate keys, since the business and author ids would dominate the shuffle size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from starkiln.models.scale import NEUTRAL_STARS
from starkiln.operators.joins import RepeatedLookup, lookup_join, shuffle_join
from starkiln.sources.scratch import IterationCheckpointer, stage, stage_and_measure
from starkiln.warehouse.star import Star

PENALTY = 5.0
MAX_ITERATIONS = 1000
ROUNDING_ERROR = 1e-15


@dataclass(frozen=True)
class OffsetModel:
    """A fitted model of business and author offsets.

    `pairs` has the number of `reviews` and the sum of their `stars` per business and author;
    `businesses` has the same per business, plus its `offset`. `numbered_pairs` replaces the ids with the
    surrogate keys `business` and `author`, which `businesses` and `author_numbers` map back to ids.
    """

    mean: float
    pairs: DataFrame
    businesses: DataFrame
    numbered_pairs: DataFrame
    author_numbers: DataFrame

    def authors(self) -> DataFrame:
        """Return the `author_offset` for each `user_id`."""
        with_offsets = lookup_join(
            self.numbered_pairs,
            self.businesses.select("business", "offset"),
            "business",
        )
        author_offsets = _fit_author_offsets(
            with_offsets, col("stars") - col("reviews") * (self.mean + col("offset"))
        )
        return shuffle_join(self.author_numbers, author_offsets, "author").drop(
            "author"
        )


def adjusted_ratings(star: Star) -> DataFrame:
    """Return each rated business's review count, mean rating and adjusted rating (global mean plus offset)."""
    model = fit_offsets(star)
    return model.businesses.select(
        "business_id",
        col("reviews").alias("number_of_reviews"),
        (col("stars") / col("reviews")).alias("plain_rating"),
        (model.mean + col("offset")).alias("adjusted_rating"),
    )


def fit_offsets(star: Star, tolerance: float = 1e-10) -> OffsetModel:
    """Fit the model on rated reviews of known businesses, until the relative residual is within `tolerance`."""
    rated_reviews = star.with_business(star.reviews().filter(isnotnull("stars")))
    pair_totals = rated_reviews.groupBy("business_id", "user_id").agg(
        count("*").alias("reviews"), F.sum("stars").alias("stars")
    )
    pairs, totals = stage_and_measure(
        pair_totals, "pairs", reviews=F.sum("reviews"), stars=F.sum("stars")
    )
    mean = totals["stars"] / totals["reviews"] if totals["reviews"] else NEUTRAL_STARS
    business_keys = _assign_surrogate_keys(pairs, "business_id", "business")
    author_keys = _assign_surrogate_keys(pairs, "user_id", "author")
    with_author_keys = lookup_join(pairs, author_keys, "user_id").drop("user_id")
    with_both_keys = lookup_join(
        with_author_keys, business_keys, "business_id", skewed_like=pairs
    ).drop("business_id")
    keyed_pairs = stage(with_both_keys, "numbered-pairs")
    with RepeatedLookup(keyed_pairs, "business") as by_business, RepeatedLookup(
        keyed_pairs, "author"
    ) as by_author:
        business_offsets = _solve_conjugate_gradient(
            _initial_state(keyed_pairs, mean, by_author),
            by_business,
            by_author,
            tolerance,
        )
    businesses = stage(
        shuffle_join(business_keys, business_offsets, "business"), "businesses"
    )
    return OffsetModel(mean, pairs, businesses, keyed_pairs, author_keys)


def _assign_surrogate_keys(
    pairs: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each distinct `natural_key` to a unique integer. Staged because the assignment is nondeterministic."""
    return stage(
        pairs.select(natural_key)
        .distinct()
        .withColumn(surrogate_key, monotonically_increasing_id()),
        "numbers",
    )


def _fit_author_offsets(pairs: DataFrame, residual: Column) -> DataFrame:
    return pairs.groupBy("author").agg(
        (F.sum(residual) / (F.sum("reviews") + PENALTY)).alias("author_offset")
    )


def _initial_state(
    pairs: DataFrame, mean: float, by_author: RepeatedLookup
) -> DataFrame:
    """Initialize business offsets to zero and compute the residual after the mean and author offsets."""
    centered_stars = col("stars") - col("reviews") * mean
    state = (
        by_author.join(_fit_author_offsets(pairs, centered_stars))
        .groupBy("business")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.sum("stars").alias("stars"),
            F.sum(centered_stars - col("reviews") * col("author_offset")).alias(
                "residual"
            ),
        )
    )
    return stage(
        state.withColumns(dict.fromkeys(("offset", "direction", "image"), lit(0.0))),
        "offsets",
    )


def _solve_conjugate_gradient(
    state: DataFrame,
    by_business: RepeatedLookup,
    by_author: RepeatedLookup,
    tolerance: float,
) -> DataFrame:
    """Solve for the business offsets by conjugate gradients. `image` is the system matrix times `direction`.

    The next squared residual norm is derived from aggregates over the current state, so each iteration
    needs one pass instead of the usual two.
    """
    diagonal = col("reviews") + PENALTY
    offset, residual, direction, matvec = map(
        col, ("offset", "residual", "direction", "image")
    )
    metric_exprs = {
        "size": F.sum(residual * residual / diagonal),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / diagonal),
        "image_size": F.sum(matvec * matvec / diagonal),
    }
    author_correction = F.sum(col("reviews") * col("author_offset")).alias("absorbed")
    step_size = beta = 0.0
    target_norm_sq = None
    checkpointer = IterationCheckpointer(state.sparkSession)
    for _ in range(MAX_ITERATIONS):
        updated_state = state.withColumns(
            {
                "offset": offset + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        with_direction = updated_state.withColumn(
            "direction", residual / diagonal + beta * direction
        )
        pair_directions = by_business.join(
            with_direction.select("business", "direction")
        )
        author_offsets = _fit_author_offsets(
            pair_directions, col("reviews") * direction
        )
        corrections = (
            by_author.join(author_offsets).groupBy("business").agg(author_correction)
        )
        joined = shuffle_join(corrections, with_direction, "business")
        with_matvec = joined.withColumn("image", diagonal * direction - col("absorbed"))
        state, metrics = checkpointer.stage_and_measure(
            with_matvec.drop("absorbed"), "offsets", **metric_exprs
        )

        if not metrics["size"]:
            return state.select("business", "reviews", "stars", "offset")
        target_norm_sq = target_norm_sq or metrics["size"] * tolerance**2
        step_size = metrics["size"] / metrics["curvature"]
        next_norm_sq = max(
            metrics["size"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["image_size"],
            0.0,
        )
        if next_norm_sq + metrics["size"] * ROUNDING_ERROR <= target_norm_sq:
            return state.select(
                "business",
                "reviews",
                "stars",
                (offset + step_size * direction).alias("offset"),
            )
        beta = next_norm_sq / metrics["size"]
    raise RuntimeError(f"the offsets have not converged after {MAX_ITERATIONS} steps")
