"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each text, and ordered thresholds divide the scores into
grades: P(grade >= k) = sigmoid(score - threshold k). The model is fitted on a bounded sample of the rated documents.
Scoring is a single scan of the corpus, and only the fixed-size weights are sent to the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, size, struct

from starkiln.llm.documents import unpack_rows
from starkiln.llm.fitting import bounded_sample, minimise, sigmoid
from starkiln.llm.hashing import RollingHash, splitmix64
from starkiln.llm.texts import Texts, map_texts
from starkiln.sources.scratch import stage

FEATURE_BITS = 20
STEM_BYTES = (4, 6)
THRESHOLD_PENALTY = 1e-3

# A feature gets a weight only if its frequency in some grade is at least this multiple of the frequency expected
# from that grade's size.
MIN_FREQUENCY_RATIO = 1.25

# The further a sample falls below this size, the more the fit relies on its few most discriminative features.
LARGE_SAMPLE_SIZE = 2_000

# Byte classes used for word shape features. All remaining bytes form one additional class.
BYTE_CLASSES = (
    bytes(range(0x61, 0x7B)),
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b".,;:",
    b"!?",
    bytes(range(128, 256)),
)

FEATURES_SCHEMA = "indices array<int>, values array<float>"
GRADES_SCHEMA = "expected_grade double, tail_probability double"


class SparseRows(NamedTuple):
    """A CSR sparse matrix with one row per text. A row's non-zero entries span `offsets[row]` to `offsets[row + 1]`."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.append(weights[self.indices] * self.values, 0), self.offsets[:-1]
        )
        return np.where(np.diff(self.offsets) > 0, sums, 0)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.indices,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            n_columns,
        )


@dataclass(frozen=True)
class GradeModel:
    """An ordinal model with one weight per hashed feature and ascending score thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: Texts) -> np.ndarray:
        """Return P(grade >= k) for each text and each grade k, starting from 1."""
        features = text_features(texts)
        has_words = np.diff(features.offsets) > 0
        return (
            sigmoid(features.times(self.weights)[:, None] - self.thresholds)
            * has_words[:, None]
        )


def fit_grades(
    documents: DataFrame,
    ratings: DataFrame,
    max_grade: int,
    max_examples: int = 8_000,
    l2_penalty: float = 0.03,
    tolerance: float = 1e-4,
) -> GradeModel:
    """Fit a model to document `ratings`, each a `doc_id` and a `grade` from 0 (worst) to `max_grade`.

    Trains on the full text of at most `max_examples` rated documents, until the gradient norm falls to `tolerance`
    times its initial value. Ratings with a null id or grade, an out-of-range grade, or a document without words are
    dropped. Each document uses its lowest rating, and documents are deduplicated by id. With no valid ratings, every
    text gets the maximum grade.
    """
    if max_grade < 1:
        raise ValueError("a scale has at least the grades 0 and 1")
    valid_ratings_df = ratings.filter(
        isnotnull("doc_id") & col("grade").between(0, max_grade)
    )
    min_grades_df = valid_ratings_df.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    sampled_grades_df = broadcast(bounded_sample(min_grades_df, "doc_id", max_examples))
    rated_df = documents.select("doc_id", "text").join(sampled_grades_df, "doc_id")
    features_df = stage(
        rated_df.withColumn("text", map_texts("text", _feature_lists, FEATURES_SCHEMA)),
        "rated",
    )
    examples_df = features_df.select("doc_id", "grade", "text.*").filter(
        size("indices") > 0
    )
    sample = examples_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    if not len(sample):
        return GradeModel(
            np.zeros(1 << FEATURE_BITS, np.float32), np.full(max_grade, -np.inf)
        )
    return _fit(sample, max_grade, l2_penalty, tolerance)


def grade_documents(
    documents: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row, adding `expected_grade`, the `tail_probability` of `min_grade` or higher, and a `kept` flag.

    The `min_probability` threshold is inclusive. Null texts and texts without words get grade 0 with probability 1,
    and long texts are not truncated. Duplicate rows are preserved, existing columns with these three names are
    replaced, and empty input returns an empty result.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie from 1 to {len(model.thresholds)}")

    def predict_grades(texts: Texts) -> pa.StructArray:
        tail_probs = model.tail_probabilities(texts)
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]],
            ["expected_grade", "tail_probability"],
        )

    return unpack_rows(
        documents.select(
            struct("*").alias("row"),
            map_texts("text", predict_grades, GRADES_SCHEMA).alias("grades"),
        ),
        expected_grade=col("grades.expected_grade"),
        tail_probability=col("grades.tail_probability"),
        kept=col("grades.tail_probability") >= min_probability,
    )


def text_features(texts: Texts) -> SparseRows:
    """Compute hashed features: square roots of the relative frequencies of each text's words, stems and word shapes.

    A word shape encodes the word's byte classes, whether it ends a line, and whether it repeats the previous word.
    """
    words = texts.words()
    hasher = RollingHash(np.frombuffer(texts.data.tobytes().lower(), np.uint8))
    word_hashes = hasher.of(words.starts, words.ends)
    stem_hashes = [
        hasher.of(words.starts, np.minimum(words.starts + length, words.ends))
        for length in STEM_BYTES
    ]
    is_repeat = np.zeros(len(word_hashes), bool)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    class_masks = np.bitwise_or.reduceat(
        _byte_class_masks()[texts.data] * texts.in_word(), words.starts
    ).astype(np.int64)
    word_shapes = (
        class_masks << 2 | (texts.data[words.ends] == ord("\n")) << 1 | is_repeat
    )
    feature_indices = [
        (
            splitmix64(splitmix64(feature_group) + np.uint64(salt))
            >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)
        for salt, feature_group in enumerate([word_hashes, *stem_hashes, word_shapes])
    ]
    packed_keys, counts = np.unique(
        np.array(feature_indices) | words.owners << FEATURE_BITS, return_counts=True
    )
    row_indices = packed_keys >> FEATURE_BITS
    return SparseRows(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32),
        (packed_keys & (1 << FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(counts / texts.total(words.owners)[row_indices]).astype(np.float32),
    )


def ordinal_loss(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the grades and its gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    gap_factor = -np.expm1(lower - upper)
    loss = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = 1 / gap_factor - 1
    grad_lower = np.bincount(grades, prob_below + gap_term, len(bounds))
    grad_upper = np.bincount(grades + 1, -prob_above - gap_term, len(bounds))
    return loss.sum(), prob_above - prob_below, (grad_lower + grad_upper)[1:-1]


def _byte_class_masks() -> np.ndarray:
    masks = np.full(256, 1 << len(BYTE_CLASSES), np.uint8)
    for bit, byte_class in enumerate(BYTE_CLASSES):
        masks[list(byte_class)] = 1 << bit
    return masks


def _feature_lists(texts: Texts) -> pa.StructArray:
    offsets, indices, values = text_features(texts)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, entries) for entries in (indices, values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])


def _fit(
    sample: pa.Table, max_grade: int, l2_penalty: float, tolerance: float
) -> GradeModel:
    """Fit the weights and thresholds. Thresholds after the first are parameterised as log gaps to keep them ordered."""
    grades = sample["grade"].to_numpy()
    scales = _sharpen_relevance(_feature_relevance(sample, max_grade), len(sample))
    active_features = np.flatnonzero(scales)
    matrix = _scale_features(sample, scales)
    n_features = len(active_features)
    penalties = np.append(
        np.full(n_features, l2_penalty), np.full(max_grade, THRESHOLD_PENALTY)
    )

    def get_gaps(params: np.ndarray) -> np.ndarray:
        return np.append(params[n_features], np.exp(params[n_features + 1 :]))

    def regularised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad_scores, grad_thresholds = ordinal_loss(
            matrix.times(params), grades, np.cumsum(get_gaps(params))
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, get_gaps(params)[1:]
        )
        gradient = np.append(
            matrix.transposed_times(grad_scores, n_features), grad_gaps
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    squared_norms = np.append(
        np.bincount(matrix.indices, matrix.values**2, n_features),
        np.full(max_grade, len(grades)),
    )
    fitted_params = minimise(
        regularised_loss, penalties + squared_norms / 100, tolerance
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = fitted_params[:n_features] * scales[active_features]
    return GradeModel(weights, np.cumsum(get_gaps(fitted_params)))


def _feature_relevance(sample: pa.Table, max_grade: int) -> np.ndarray:
    """Return each feature's highest over-representation in any grade as a smoothed log ratio, or zero if negligible.

    Scaling by relevance weakens the regularisation of discriminative features, so that a few rare words can outweigh
    the vocabulary noise in a small sample (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    doc_freqs = np.zeros(1 << FEATURE_BITS, np.float32)
    sums_by_grade = np.zeros((max_grade + 1, 1 << FEATURE_BITS), np.float32)
    for grade, indices, values in _iter_examples(sample):
        doc_freqs[indices] += 1
        sums_by_grade[grade, indices] += values
    doc_freq_scale = doc_freqs / np.where(doc_freqs > 0, sums_by_grade.sum(axis=0), 1)
    max_ratio = 1
    for feature_sums, n_docs in zip(
        sums_by_grade, np.bincount(sample["grade"]).tolist()
    ):
        max_ratio = np.maximum(
            max_ratio,
            (feature_sums * doc_freq_scale + 1)
            / (doc_freqs * n_docs / len(sample) + 1),
        )
    return np.where(max_ratio >= MIN_FREQUENCY_RATIO, np.log(max_ratio), 0)


def _sharpen_relevance(relevance: np.ndarray, n_examples: int) -> np.ndarray:
    """Sharpen relevance by sample size: unchanged for large samples, approaching `3 * relevance**3` for tiny ones.

    A small sample is separable by its many weakly informative words alone, so the model would otherwise fail to learn
    the discriminative ones.
    """
    exponent = max(0.0, 1 - n_examples / LARGE_SAMPLE_SIZE)
    return relevance * (3 * relevance**2) ** exponent


def _scale_features(sample: pa.Table, scales: np.ndarray) -> SparseRows:
    """Multiply the sample's features by `scales`, dropping zero-scale features and reindexing the remaining columns."""
    column_map = np.cumsum(scales > 0) - 1
    indices = []
    values = []
    for _, feature_indices, feature_values in _iter_examples(sample):
        scaled = feature_values * scales[feature_indices]
        indices.append(column_map[feature_indices[scaled > 0]])
        values.append(scaled[scaled > 0])
    return SparseRows(
        np.cumsum([0, *map(len, indices)]),
        np.concatenate(indices),
        np.concatenate(values),
    )


def _iter_examples(sample: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the grade and features of one example at a time to avoid copying the whole sample."""
    for grade, indices, values in zip(
        sample["grade"], sample["indices"], sample["values"]
    ):
        yield grade.as_py(), indices.values.to_numpy(), values.values.to_numpy()
