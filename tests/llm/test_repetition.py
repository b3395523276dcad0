"""Tests for repetition metrics (checked against a reference implementation) and the resulting filter decisions."""

import random
from collections import Counter

import numpy as np
import pytest

from starkiln.llm import queries
from starkiln.llm.hashing import RollingHash
from starkiln.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
    split_words,
)
from tests.support.sessions import get_query_plan


def repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))
    duplicate_lines = [
        line
        for line, count in Counter(lines).items()
        if split_words(line)
        for _ in range(count - 1)
    ]
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_ngram_positions(words, 3)),
        "line_coverage": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        )
        / max(word_chars, 1),
        **{
            f"coverage_{ngram_size}": sum(
                len(words[position])
                for position in repeated_ngram_positions(words, ngram_size)
            )
            / max(word_chars, 1)
            for ngram_size in (3, 4, 6, 8, 10)
        },
    }


def assert_counts_match_reference(row, text):
    expected = reference_counts(text)
    assert {name: row[name] for name in expected} == expected
    assert row.base_failed == (
        row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
    )
    assert not (row.kept and row.base_failed)


def test_rolling_hash_is_position_independent():
    hashes = RollingHash(np.array([7, 1, 2, 3, 9, 1, 2, 3], np.uint64)).of(
        np.array([1, 5, 0]), np.array([4, 8, 3])
    )
    assert hashes[0] == hashes[1] != hashes[2]


def test_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<🙂>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)
    ]
    texts += [
        "a b",
        "c a b c",
        "a a a a",
        generate_text(0, 120_000) + " " + generate_text(0, 500),
    ]
    for row in evaluate_repetition(make_documents(spark, texts).coalesce(2)).collect():
        assert_counts_match_reference(row, row.text)


def test_each_rule_rejects_documents_independently(spark):
    repeated_phrase = generate_text(1, 20)
    repeated_line = "supercalifragilistic expialidocious"
    texts = [
        generate_text(0, 50),
        generate_text(0, 49),
        "spam " * 80,
        f"{repeated_phrase} {generate_text(2, 60)} {repeated_phrase}",
        "\n".join(
            f"{generate_text(seed, 12)}\n{repeated_line}" for seed in range(10, 16)
        ),
    ]
    filter_results = [
        (row.base_failed, row.kept)
        for row in collect_sorted_by_id(
            evaluate_repetition(make_documents(spark, texts))
        )
    ]
    assert filter_results == [
        (False, True),
        (True, False),
        (True, False),
        (False, False),
        (False, False),
    ]


def test_max_ngram_coverage_is_inclusive(spark):
    rules = RepetitionRules(min_words=1, max_ngram_coverage={2: 0.5})
    rows = collect_sorted_by_id(
        evaluate_repetition(
            make_documents(spark, ["a b c a b d e f", "a b c a b d e"]), rules
        )
    )
    assert [row.kept for row in rows] == [True, False]


def test_handles_duplicate_rows_and_column_conflicts(spark):
    row = (None, "a b c a b c", "old", 1, 2)
    result_df = evaluate_repetition(
        make_documents_from_rows(
            spark, [row, row], "kept string, row int, measures int"
        )
    )
    assert (
        result_df.select("kept", "row", "measures", "n_repeat_words").collect()
        == [(False, 1, 2, 6)] * 2
    )


def test_handles_empty_input(spark):
    assert evaluate_repetition(make_documents(spark, [])).collect() == []


def test_rejects_zero_ngram_size():
    with pytest.raises(ValueError):
        RepetitionRules(max_ngram_coverage={0: 0.5})


def test_evaluates_sample_corpus_in_single_scan(spark, sample_dir):
    texts_by_id = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.repetition_verdicts(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    assert [row.doc_id for row in rows] == sorted(texts_by_id)
    for row in rows:
        assert_counts_match_reference(row, texts_by_id[row.doc_id])
