"""Predict a review's star rating from its text."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, year

from starkiln.functions.cleaning import words
from starkiln.models.scale import NEUTRAL_STARS, clip_stars
from starkiln.sources.scratch import stage_and_measure
from starkiln.warehouse.star import Star

# Feature hashing keeps the model size fixed regardless of vocabulary size.
WORD_BUCKETS = 1 << 16
PENALTY = 1.0

# MLlib requires an iteration limit. Use the largest it accepts so that training runs until convergence.
NO_LIMIT = 2**31 - 1


def stars_from_text(
    star: Star, first_scored_year: int = 2023, tolerance: float = 1e-6
) -> DataFrame:
    """Train on reviews before `first_scored_year` and return `predicted_stars` for those from that year on.

    The model is a ridge regression on binary bag-of-words features, L2-normalized so that long and short
    reviews are comparable. Training stops once further iterations improve the loss by less than `tolerance`.
    """
    dated_reviews = star.reviews().filter(isnotnull("date"))
    reviews = dated_reviews.select(
        "review_id",
        "stars",
        (year("date") >= first_scored_year).alias("scored"),
        words("text").alias("words"),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=WORD_BUCKETS, binary=True
    )
    features = Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(reviews)
    )

    is_training_row = ~col("scored") & isnotnull("stars")
    features, metrics = stage_and_measure(
        features.drop("words", "present"),
        "features",
        examples=count_if(is_training_row),
    )
    scoring_df = features.filter("scored")
    if metrics["examples"]:
        regression = LinearRegression(
            labelCol="stars",
            regParam=PENALTY / metrics["examples"],
            standardization=False,
            solver="l-bfgs",
            maxIter=NO_LIMIT,
            tol=tolerance,
        )
        predictions = regression.fit(features.filter(is_training_row)).transform(
            scoring_df
        )
    else:
        predictions = scoring_df.withColumn("prediction", lit(NEUTRAL_STARS))
    return predictions.select(
        "review_id", "stars", clip_stars(col("prediction")).alias("predicted_stars")
    )
