"""Tests for the ordinal regression model: gradients, held-out accuracy and edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starkiln.llm import queries
from starkiln.llm.fitting import bounded_sample, minimise, sigmoid
from starkiln.llm.grading import fit_grades, grade_documents, ordinal_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(seed, grade):
    """Generate synthetic text whose share of noisy words (uppercase plus "!!") decreases from grade 0 to grade 3."""
    noise_interval = (2, 5, 20, 10_000)[grade]
    words = generate_text(seed, 120).split()
    return " ".join(
        word if position % noise_interval else f"{word.upper()}!!"
        for position, word in enumerate(words, 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df = make_documents(
        spark, [generate_graded_text(seed, seed % 4) for seed in range(160)] + [None]
    )
    invalid_ratings = [(None, 0), (0, None), (1, 9), (2, -1), (160, 0), (999, 1)]
    ratings = [(seed, seed % 4) for seed in range(160)] * 2 + invalid_ratings
    return fit_grades(documents_df, spark.createDataFrame(ratings, RATINGS_SCHEMA), 3)


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 10)) * np.logspace(0, 2, 10)
    target = rng.normal(size=40)

    def compute_loss_and_gradient(weights):
        residuals = matrix @ weights - target
        return residuals @ residuals, 2 * matrix.T @ residuals

    assert minimise(compute_loss_and_gradient, np.ones(10), 1e-9) == pytest.approx(
        np.linalg.lstsq(matrix, target)[0], abs=1e-6
    )


def test_loss_is_negative_log_likelihood_and_gradients_match_finite_differences():
    scores = np.linspace(-3, 4, 8)
    grades = np.array([0, 2, 1, 0, 3, 1, 2, 3])
    thresholds = np.array([-1.0, 0.5, 2.0])
    loss, score_grads, threshold_grads = ordinal_loss(scores, grades, thresholds)
    tail_probabilities = np.column_stack(
        [np.ones(8), sigmoid(scores[:, None] - thresholds), np.zeros(8)]
    )
    assert loss == pytest.approx(
        -np.log(-np.diff(tail_probabilities)[np.arange(8), grades]).sum()
    )
    numerical_grads = [
        (ordinal_loss(scores + delta, grades, thresholds)[0] - loss) / 1e-7
        for delta in 1e-7 * np.eye(8)
    ]
    assert score_grads == pytest.approx(numerical_grads, abs=1e-5)
    numerical_grads = [
        (ordinal_loss(scores, grades, thresholds + delta)[0] - loss) / 1e-7
        for delta in 1e-7 * np.eye(3)
    ]
    assert threshold_grads == pytest.approx(numerical_grads, abs=1e-5)


def test_predicts_grades_for_held_out_texts(spark, model):
    assert np.all(np.diff(model.thresholds) > 0)
    texts = [generate_graded_text(1_000 + seed, seed % 4) for seed in range(100)]
    rows = collect_sorted_by_id(
        grade_documents(make_documents(spark, texts), model, min_grade=2)
    )
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 4 for row in rows]) >= 0.95
    )
    assert [row.kept for row in rows] == [row.doc_id % 4 >= 2 for row in rows]


def test_spam_at_end_of_long_text_lowers_grade(spark, model):
    clean_text = generate_text(5, 100_000)
    clean_row, spam_row = collect_sorted_by_id(
        grade_documents(
            make_documents(spark, [clean_text, clean_text + " BUY!!" * 100_000]),
            model,
            3,
        )
    )
    assert spam_row.expected_grade < clean_row.expected_grade


def test_handles_edge_case_texts_duplicate_rows_and_column_conflicts(spark, model):
    df = make_documents_from_rows(
        spark,
        [(None, text, "old", 1) for text in EDGE_CASE_TEXTS * 2],
        "kept string, grades int",
    )
    rows = grade_documents(df, model, 1).collect()
    assert rows[: len(EDGE_CASE_TEXTS)] == rows[len(EDGE_CASE_TEXTS) :]
    assert [row[2:] for row in rows[:3]] == [(False, 1, 0, 0)] * 3
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3 for row in rows
    )
    assert (
        grade_documents(df, model, 1, min_probability=rows[-1].tail_probability)
        .collect()[-1]
        .kept
    )


def test_handles_no_ratings_single_grade_and_empty_input(spark, model):
    documents_df = make_documents(spark, [generate_text(1, 30), generate_text(2, 30)])
    for ratings, expected_kept in (
        ([], True),
        ([(0, 2)], True),
        ([(0, 0), (0, 2)], False),
    ):
        fitted_model = fit_grades(
            documents_df, spark.createDataFrame(ratings, RATINGS_SCHEMA), 2
        )
        assert [
            row.kept for row in grade_documents(documents_df, fitted_model, 2).collect()
        ] == [expected_kept, expected_kept]
    assert grade_documents(make_documents(spark, []), model, 1).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_sample, second_sample = (
        sorted(
            bounded_sample(spark.range(0, 500, 1, num_partitions), "id", 20).collect()
        )
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 20


def test_predicts_held_out_labels_of_sample_corpus(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labels_df.filter(col("doc_id") % 4 > 0).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.quality_grades(spark, str(tmp_path))
        .join(labels_df.filter(col("doc_id") % 4 == 0), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.97
    assert np.mean([row.kept for row in rows if row.toxic or not row.quality]) <= 0.15
