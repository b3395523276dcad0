"""Tests that validate models and estimates against dense linear algebra, brute force and held-out reviews."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starkiln.analytics.queries import approx_elite_reach_cube
from starkiln.models import amenities, offsets, queries, recommend, text
from starkiln.warehouse.star import LiveStar
from tests.support.awkward import awkward_tables
from tests.support.compare import assert_same_rows, expected_rows, to_sorted_tuples
from tests.support.tables import make_elite_years, make_listing, make_review

FEATURES_SQL = """
    SELECT business_id, stars, {features}
    FROM (SELECT *, wifi = 'free' AS free_wifi FROM dim_service)
    JOIN dim_accessibility USING (business_id)
    JOIN dim_restaurant USING (business_id)
    JOIN businesses USING (business_id)
"""


def load_features(source_dir, feature_names):
    """Return the listed star rating and feature vector of each business, ordered by business ID."""
    rows = sorted(
        expected_rows(
            source_dir, FEATURES_SQL.format(features=", ".join(feature_names))
        )
    )
    matrix = np.array([row[1:] for row in rows], dtype=float)
    return matrix[:, 0], np.nan_to_num(matrix[:, 1:])


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_adjusted_ratings_match_ridge_regression(any_spark, awkward_dir):
    sql = "SELECT business_id, user_id, stars FROM kept_reviews SEMI JOIN businesses USING (business_id)"
    business_ids, user_ids, stars = zip(
        *expected_rows(awkward_dir, f"{sql} WHERE stars NOTNULL"), strict=True
    )
    unique_business_ids, stars = sorted(set(business_ids)), np.array(stars)
    business_one_hot = np.equal.outer(business_ids, unique_business_ids)
    design = np.hstack(
        [business_one_hot, np.equal.outer(user_ids, sorted(set(user_ids)))]
    ).astype(float)
    coefficients = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (stars - stars.mean()),
    )

    expected = [
        (
            business_id,
            int(mask.sum()),
            float(stars[mask].mean()),
            float(stars.mean() + offset),
        )
        for business_id, mask, offset in zip(
            unique_business_ids, business_one_hot.T, coefficients, strict=False
        )
    ]
    assert_same_rows(queries.reviewer_adjusted_rating(any_spark, awkward_dir), expected)


def test_amenity_effects_match_ridge_regression(spark, awkward_dir):
    stars, features = load_features(awkward_dir, amenities.EFFECT_FEATURES)
    design = np.column_stack([np.ones(len(stars)), features])[~np.isnan(stars)]
    penalties = np.eye(design.shape[1])[1:]
    targets = np.concatenate([stars[~np.isnan(stars)], np.zeros(len(penalties))])
    coefficients = np.linalg.lstsq(np.vstack([design, penalties]), targets)[0]

    terms = ["intercept", *amenities.EFFECT_FEATURES]
    expected = zip(
        terms,
        coefficients.tolist(),
        design.sum(axis=0).astype(int).tolist(),
        strict=True,
    )
    assert_same_rows(queries.model_amenity_effects(spark, awkward_dir), expected)


def test_segments_are_compact_converged_and_independent_of_row_order(spark, sample_dir):
    star = LiveStar.from_folder(spark, sample_dir)
    rows = sorted(amenities.business_segments(star).collect())
    _, counts, segments, distances = map(np.array, zip(*rows, strict=True))
    _, vectors = load_features(sample_dir, amenities.SEGMENT_FEATURES)
    centroid_distances = np.array(
        [
            np.square(vectors - vectors[segments == n].mean(axis=0)).sum(axis=1)
            for n in range(8)
        ]
    )

    assert counts.tolist() == vectors.sum(axis=1).tolist()
    assert distances == pytest.approx(
        centroid_distances[segments, np.arange(len(rows))]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=0))
    assert distances.sum() <= 0.72 * np.square(vectors - vectors.mean(axis=0)).sum()
    reordered_star = LiveStar(
        star.sources.replacing(businesses=star.sources.businesses.repartition(5))
    )
    assert sorted(amenities.business_segments(reordered_star).collect()) == rows


def test_distinct_vectors_get_separate_segments_when_fewer_than_k(clean):
    rows = {
        row.business_id: row
        for row in amenities.business_segments(LiveStar(clean)).collect()
    }
    assert rows["bar"].segment == rows["shop"].segment != rows["cafe"].segment
    assert {(row.amenity_count, row.distance) for row in rows.values()} == {
        (0, 0.0),
        (2, 0.0),
    }


def test_text_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    [(train_mean,)] = expected_rows(
        sample_dir, "SELECT avg(stars) FROM kept_reviews WHERE year(date) < 2023"
    )
    rows = queries.model_stars_from_text(spark, sample_dir).collect()
    _, stars, predicted = map(
        np.array, zip(*(row for row in rows if row.stars is not None), strict=True)
    )

    holdout_rows = expected_rows(
        sample_dir, "SELECT review_id, stars FROM kept_reviews WHERE year(date) >= 2023"
    )
    assert_same_rows([row[:2] for row in rows], holdout_rows)
    assert all(1 <= row.predicted_stars <= 5 for row in rows)
    assert root_mean_square(stars - predicted) <= 0.85 * root_mean_square(
        stars - train_mean
    )


def test_holdout_reviews_do_not_leak_into_text_model_training(star_of):
    train_reviews = [
        make_review("good", text="lovely tea", stars=5.0),
        make_review("bad", text="awful tea", stars=1.0),
    ]
    holdout_reviews = [
        make_review("liar", "2023-01-01", text="Lovely!", stars=1.0),
        make_review("same words", "2023-06-01", text="Lovely?", stars=None),
        make_review("no letters", "2023-06-01", text="42", stars=1.0),
    ]

    def predict_stars(reviews):
        star = star_of(reviews=reviews, elite_years=make_elite_years("ann", 2020))
        return dict(
            text.stars_from_text(star).select("review_id", "predicted_stars").collect()
        )

    predictions = predict_stars(train_reviews + holdout_reviews)
    assert (
        predictions["liar"]
        == predictions["same words"]
        > predictions["no letters"]
        == pytest.approx(3.0, abs=0.01)
    )
    assert set(predict_stars(holdout_reviews).values()) == {3.0}
    assert set(predict_stars(train_reviews[:1] + holdout_reviews).values()) == {5.0}
    reviews_without_tokens = [
        make_review("four", text="4", stars=4.0),
        make_review("five", text="", stars=5.0),
    ]
    assert list(
        predict_stars(reviews_without_tokens + holdout_reviews).values()
    ) == pytest.approx([4.5] * 3)


def test_recommendations_match_brute_force_top_k_of_converged_model(spark, awkward):
    star = LiveStar(awkward)
    tables = awkward_tables()
    top_k = 3
    model = offsets.fit_offsets(star, tolerance=1e-13)
    business_offsets = {
        row.business_id: row.offset for row in model.businesses.collect()
    }
    user_offsets = dict(model.authors().collect())
    categories = dict(recommend.primary_categories(star).collect())
    business_groups = {
        row["business_id"]: (row["state"], categories.get(row["business_id"]))
        for row in tables["businesses"]
    }
    reviewed = {(row["user_id"], row["business_id"]) for row in tables["reviews"]}
    user_affinities = defaultdict(Counter)
    for pair in model.pairs.collect():
        for depth in range(3):
            user_affinities[pair.user_id][
                business_groups[pair.business_id][:depth]
            ] += (pair.stars / pair.reviews)

    def score(user_id, business_id):
        affinity = user_affinities[user_id]
        group = business_groups[business_id]
        bonus = (
            recommend.STATE_BONUS * affinity[group[:1]]
            + recommend.CATEGORY_BONUS * affinity[group]
        )
        predicted = (
            model.mean
            + user_offsets.get(user_id, 0)
            + business_offsets.get(business_id, 0)
        )
        return predicted + bonus / (affinity[()] + recommend.PRIOR_STARS)

    expected = []
    for user_id in {row["user_id"] for row in tables["elite_years"]} - {None}:
        open_ids = [
            row["business_id"] for row in tables["businesses"] if row["is_open"] == 1
        ]
        scores = sorted(
            (
                score(user_id, candidate)
                for candidate in open_ids
                if (user_id, candidate) not in reviewed
            ),
            reverse=True,
        )
        expected += [
            (user_id, rank, top_score)
            for rank, top_score in enumerate(scores[:top_k], 1)
        ]

    actual = recommend.recommend(star, top_k).collect()
    assert_same_rows(
        [(row.user_id, row.place, row.score) for row in actual],
        expected,
        tolerance=1e-6,
    )
    assert all(
        row.score == pytest.approx(score(row.user_id, row.business_id), abs=2e-6)
        for row in actual
    )
    assert not reviewed & {(row.user_id, row.business_id) for row in actual}


@pytest.mark.parametrize("copies", [1, 2])
def test_recommends_next_best_unreviewed_businesses(star_of, copies):
    names = [f"cafe {i:02}" for i in range(30)]
    review_counts = {"ann": 0, "bob": 3, "cy": 20, "dee": 29}
    star = star_of(
        businesses=[make_listing(name) for name in names] * copies,
        reviews=[
            make_review(user + name, user_id=user, business_id=name)
            for user in review_counts
            for name in names[: review_counts[user]]
        ],
        elite_years=[
            row for user in review_counts for row in make_elite_years(user, 2020)
        ],
    )
    expected = [
        (user, rank, name)
        for user in review_counts
        for rank, name in enumerate(names[review_counts[user] :][:3], 1)
    ]
    assert_same_rows(
        recommend.recommend(star, 3).select("user_id", "place", "business_id"), expected
    )


def test_estimated_reach_is_close_to_the_exact_cube(spark, sample_dir):
    sql = """
        SELECT if(grouping(state), 'Total', state), if(grouping(category_name), 'All Categories', category_name),
            grouping(state, category_name), count(DISTINCT user_id)
        FROM kept_reviews JOIN businesses USING (business_id) JOIN category_links USING (business_id)
        GROUP BY CUBE (state, category_name)
    """
    exact = {row[:3]: row[3] for row in expected_rows(sample_dir, sql)}
    estimated = {
        row[:3]: row[3]
        for row in to_sorted_tuples(approx_elite_reach_cube(spark, sample_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize(
    "query",
    [
        queries.reviewer_adjusted_rating,
        queries.model_amenity_effects,
        queries.model_business_segments,
        queries.model_stars_from_text,
        queries.recommend_businesses,
        approx_elite_reach_cube,
    ],
)
def test_empty_sources_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
