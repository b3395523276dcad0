"""Quality rules on repetition: how much of a text lies inside word n-grams and lines that it repeats.

Every text is measured on its own, so the operator is one scan without a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from starkiln.llm.documents import unpack_rows
from starkiln.llm.hashing import RollingHash, splitmix64
from starkiln.llm.texts import Spans, Texts, map_texts

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """The most repetition that a kept text may have. Coverages are shares of the characters in its words."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.45, 6: 0.4, 8: 0.35, 10: 0.3}
    )

    def __post_init__(self):
        if any(length < 1 for length in self.max_ngram_coverage):
            raise ValueError("an n-gram has at least one word")


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add measures of repetition in `text` and a verdict to every row. Columns of the same names are replaced.

    n_words, word_chars  runs of anything but ASCII white space, and the code points in them
    n_symbols            characters out of `SYMBOLS`
    n_dup_lines          lines with a word that equal an earlier line
    n_repeat_words       words in three-word windows that occur twice or more, the first occurrence included
    base_failed          too few words, or too many repeat words
    kept                 not `base_failed`, and no coverage is over its limit
    line_coverage        the share of `word_chars` in those duplicate lines
    coverage_<n>         the share in n-word windows that occur twice or more; overlaps count once

    A null or empty text measures zero throughout and so has too few words. Long texts are measured whole, a
    coverage exactly at its limit passes, repeated rows stay repeated, and an empty table gives an empty result.
    """
    lengths = sorted({BASE_WINDOW, *rules.max_ngram_coverage})
    coverages = ["line_coverage", *(f"coverage_{length}" for length in lengths)]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in coverages),
        ]
    )
    measures = map_texts("text", lambda texts: _compute_metrics(texts, lengths), schema)
    return unpack_rows(
        documents.select(struct("*").alias("row"), measures.alias("measures")),
        **{name: col("measures")[name] for name in COUNT_COLUMNS},
        **_evaluate_rules(col("measures"), rules),
        **{name: col("measures")[name] for name in coverages},
    )


def _evaluate_rules(measures: Column, rules: RepetitionRules) -> dict[str, Column]:
    too_short = measures["n_words"] < rules.min_words
    base_failed = too_short | (
        100 * measures["n_repeat_words"]
        > rules.max_repeat_word_percent * measures["n_words"]
    )
    kept = ~base_failed & (measures["line_coverage"] <= rules.max_line_coverage)
    for length, limit in rules.max_ngram_coverage.items():
        kept &= measures[f"coverage_{length}"] <= limit
    return {"base_failed": base_failed, "kept": kept}


def _compute_metrics(texts: Texts, lengths: list[int]) -> pa.StructArray:
    words = texts.words()
    spellings = _assign_word_ids(texts, words)
    chars = _count_code_points(texts, words)
    word_chars = texts.total(words.owners, chars)
    in_ngrams = dict(_repeated_ngrams(spellings, words.owners, lengths))
    duplicate_lines, in_lines = _repeated_lines(texts, words)

    def coverage(covered: np.ndarray) -> np.ndarray:
        return texts.total(words.owners[covered], chars[covered]) / np.maximum(
            word_chars, 1
        )

    measures = {
        "n_words": texts.total(words.owners),
        "word_chars": word_chars,
        "n_symbols": texts.count(
            np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[texts.data])
        ),
        "n_dup_lines": duplicate_lines,
        "n_repeat_words": texts.total(words.owners[in_ngrams[BASE_WINDOW]]),
        "line_coverage": coverage(in_lines),
        **{f"coverage_{length}": coverage(in_ngrams[length]) for length in lengths},
    }
    return pa.StructArray.from_arrays(list(measures.values()), list(measures))


def _assign_word_ids(texts: Texts, words: Spans) -> np.ndarray:
    """Number the words so that equal ones, and only those, share a number."""
    offsets = np.append(0, np.cumsum(words.ends - words.starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[texts.in_word()])]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_code_points(texts: Texts, words: Spans) -> np.ndarray:
    continuation_bytes = np.flatnonzero((texts.data & 0xC0) == 0x80)
    their_words = np.searchsorted(words.ends, continuation_bytes)
    return (
        words.ends - words.starts - np.bincount(their_words, minlength=len(words.ends))
    )


def _repeated_ngrams(
    spellings: np.ndarray, owners: np.ndarray, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each ascending length, which words lie in a window of that length that their text has twice or more.

    A window can repeat only where the shorter one at its start does, so each length looks at fewer places.
    """
    count = len(spellings)
    windows = RollingHash(splitmix64((owners << 32) | spellings))
    text_ends = np.cumsum(np.bincount(owners))[owners]
    starts = np.arange(count)
    for length in lengths:
        starts = starts[starts + length <= text_ends[starts]]
        _, window_numbers, occurrences = np.unique(
            windows.of(starts, starts + length), return_inverse=True, return_counts=True
        )
        starts = starts[occurrences[window_numbers] > 1]
        opened = np.bincount(starts, minlength=count + 1) - np.bincount(
            starts + length, minlength=count + 1
        )
        yield length, np.cumsum(opened[:count]) > 0


def _repeated_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """The number of lines with a word that repeat an earlier line, per text, and which words lie in them."""
    lines = texts.lines()
    word_counts = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    first_seen: dict[tuple[int, bytes], int] = {}
    owned_lines = zip(lines.owners.tolist(), lines.contents(texts.data))
    repeats = np.array(
        [
            first_seen.setdefault(line, number) < number
            for number, line in enumerate(owned_lines)
        ]
    )
    return texts.total(lines.owners[repeats & (word_counts > 0)]), np.repeat(
        repeats, word_counts
    )
