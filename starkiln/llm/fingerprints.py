"""FracMinHash document sketches: all shingle hashes below a fixed fraction of the hash range.

Whether a shingle is sampled depends only on the shingle itself. As a result, a sketch grows with its text, the sketch
of a collection is the union of its members' sketches, and the fraction of one sketch found in another estimates
containment, such as how much of a paragraph appears in a book (Broder, 1997; Irber et al., 2022, "FracMinHash").

A sketch is an ascending array of distinct, non-negative bigints. This module uses only built-in Spark functions, and
its sketch operations are row-wise except for `merge_sketches`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starkiln.llm.documents import WORD, document_key
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage


@dataclass(frozen=True)
class ScaledSketcher:
    """Samples one in `scale` shingles of `shingle_words` words. Sketches are comparable only if settings match."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    @property
    def largest_kept(self) -> int:
        return (1 << 63) // self.scale - 1

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text without truncating it, ignoring case and whitespace between words.

        A text with fewer than `shingle_words` words forms one shingle. If no hash is below the threshold, the minimum
        hash is used so that short texts don't all have the same sketch. Only null texts and texts without words have
        an empty sketch.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
        word_hashes = transform(words, lambda word: xxhash64(word))
        return _evaluate_once(
            _evaluate_once(word_hashes, self._shingle_hashes), self._kept
        )

    def union(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of their texts' combined shingles."""
        return _evaluate_once(concat(left, right), self._kept)

    def estimated_shingles(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles in the sketched text."""
        return (
            size(F.filter(sketch, lambda value: value <= self.largest_kept)).cast(
                "long"
            )
            * self.scale
        )

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(
            lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
        )
        return when(size(word_hashes) > 0, transform(starts, hash_shingle)).otherwise(
            word_hashes
        )

    def _kept(self, hashes: Column) -> Column:
        threshold = greatest(array_min(hashes), lit(self.largest_kept))
        sampled_hashes = _evaluate_once(
            threshold,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )
        return sort_array(array_distinct(sampled_hashes))


def with_sketches(
    documents: DataFrame, sketcher: ScaledSketcher = ScaledSketcher()
) -> DataFrame:
    """Add or replace the `sketch` column, computed from `text`. Preserves all rows, including duplicates and nulls."""
    return documents.withColumn("sketch", sketcher.sketch("text"))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles in `reference`. An empty sketch is contained only in an empty one."""
    return _safe_ratio(
        size(array_intersect(query, reference)), size(query), size(reference) == 0
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 for two empty sketches."""
    return _safe_ratio(
        size(array_intersect(left, right)), size(array_union(left, right)), lit(True)
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def merge_sketches(
    sketches_df: DataFrame, sketcher: ScaledSketcher = ScaledSketcher()
) -> DataFrame:
    """Return the union of the `sketch` column as one row per `hash`, since it can be too large for a single value."""
    hashes_df = sketches_df.select(explode("sketch").alias("hash"))
    return hashes_df.filter(col("hash") <= sketcher.largest_kept).distinct()


def containment_in_corpus(
    documents: DataFrame, corpus: DataFrame, sketcher: ScaledSketcher = ScaledSketcher()
) -> DataFrame:
    """Estimate each document's containment in another corpus, returning `doc_id`, `hashes` and `containment`.

    `hashes` is the sample size of the estimate. When it is zero, as for null and very short texts, `containment` is
    null. Rows are deduplicated by id and text.
    """
    corpus_hashes_df = stage(
        merge_sketches(with_sketches(corpus, sketcher), sketcher).withColumn(
            "found", lit(1)
        ),
        "sketch",
    )
    sampled_hashes = F.filter(
        sketcher.sketch("text"), lambda value: value <= sketcher.largest_kept
    )
    doc_hashes_df = documents.select(
        document_key().alias("key"), explode_outer(sampled_hashes).alias("hash")
    )
    joined_df = lookup_join(
        stage(doc_hashes_df.distinct(), "hashes"), corpus_hashes_df, "hash", "left"
    )
    counts_df = joined_df.groupBy("key").agg(
        count("hash").alias("hashes"), count("found").alias("found")
    )
    return counts_df.select(
        "key.doc_id", "hashes", try_divide("found", "hashes").alias("containment")
    )


def _safe_ratio(numerator: Column, denominator: Column, default: Column) -> Column:
    return when(denominator == 0, default.cast("double")).otherwise(
        numerator / denominator
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]
