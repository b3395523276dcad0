"""Tests for scaled MinHash sketches, checked against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from starkiln.llm.fingerprints import (
    ScaledSketcher,
    containment,
    containment_in_corpus,
    merge_sketches,
    estimate_jaccard,
    sketch_to_hex,
    with_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
    split_words,
)
from tests.support.sessions import get_query_plan

SKETCHER = ScaledSketcher()


def get_shingles(text):
    words = split_words((text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def compute_similarities(spark, pairs, sketcher=SKETCHER):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    sketches_df = pairs_df.select(
        sketcher.sketch("first").alias("a"), sketcher.sketch("second").alias("b")
    )
    return sketches_df.select(
        containment("a", "b"), containment("b", "a"), estimate_jaccard("a", "b")
    ).collect()


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, seed) for seed in range(30)]
        + ["a b c " * 50, generate_text(0, 60_000)]
    )
    rows = (
        make_documents(spark, texts)
        .select("text", ScaledSketcher(1).sketch("text"), SKETCHER.sketch("text"))
        .collect()
    )
    for text, all_hashes, sketch in rows:
        assert len(all_hashes) == len(get_shingles(text))
        assert all_hashes == sorted(set(all_hashes))
        assert sketch == (
            [value for value in all_hashes if value < 2**63 // 8] or all_hashes[:1]
        )


def test_unscaled_estimates_are_exact(spark):
    first_text = generate_text(1, 90)
    second_text = f"{generate_text(1, 60)} {generate_text(2, 200)}"
    first_shingles = get_shingles(first_text)
    second_shingles = get_shingles(second_text)
    intersection_size = len(first_shingles & second_shingles)
    expected = (
        intersection_size / len(first_shingles),
        intersection_size / len(second_shingles),
        intersection_size / len(first_shingles | second_shingles),
    )
    assert compute_similarities(
        spark, [(first_text, second_text)], ScaledSketcher(1)
    ) == [expected]


def test_containment_detects_excerpt_in_long_document(spark):
    excerpt = generate_text(1, 600)
    document = (
        f"{generate_text(2, 20_000)} {generate_text(1, 600)} {generate_text(3, 20_000)}"
    )
    full_match, half_match, no_match = compute_similarities(
        spark,
        [
            (excerpt, document),
            (f"{excerpt} {generate_text(4, 600)}", document),
            (generate_text(4, 600), document),
        ],
    )
    assert full_match[0] == 1 and full_match[1] < 0.03
    assert half_match[0] == pytest.approx(0.5, abs=0.12)
    assert no_match == (0, 0, 0)


def test_short_and_empty_texts_match_only_when_equal_after_normalisation(spark):
    pairs = [
        ("Hi  there", "hi\nthere"),
        ("hi there", "bye now"),
        (None, " "),
        ("", "word"),
    ]
    assert compute_similarities(spark, pairs) == [
        (1, 1, 1),
        (0, 0, 0),
        (1, 1, 1),
        (0, 0, 0),
    ]


def test_merged_sketch_is_union_of_hashes(spark):
    sketches_df = with_sketches(
        make_documents(
            spark,
            [
                generate_text(1, 4_000),
                f"{generate_text(1, 2_000)} {generate_text(2, 4_000)}",
                None,
            ],
        )
    )
    first_sketch, second_sketch, _ = (
        row.sketch for row in collect_sorted_by_id(sketches_df)
    )
    union_col = SKETCHER.union("a", "b")
    pair_df = spark.createDataFrame(
        [(first_sketch, second_sketch)], "a array<bigint>, b array<bigint>"
    )
    merged_sketch, estimated_count, hex_sketch = pair_df.select(
        union_col, SKETCHER.estimated_shingles(union_col), sketch_to_hex("a")
    ).first()
    assert (
        merged_sketch
        == sorted({*first_sketch, *second_sketch})
        == sorted(row.hash for row in merge_sketches(sketches_df).collect())
    )
    assert estimated_count == pytest.approx(8_000, rel=0.12)
    assert hex_sketch == "".join(f"{value:016x}" for value in first_sketch)


def test_estimates_containment_in_corpus(shuffling_spark):
    corpus_df = make_documents(
        shuffling_spark, [generate_text(1, 800), generate_text(2, 800)] * 3
    )
    texts = [
        generate_text(1, 400),
        f"{generate_text(2, 800)} {generate_text(3, 800)}",
        generate_text(4, 400),
        None,
    ]
    actual = [
        row.containment
        for row in collect_sorted_by_id(
            containment_in_corpus(make_documents(shuffling_spark, texts), corpus_df)
        )
    ]
    assert actual == [1, pytest.approx(0.5, abs=0.12), 0, None]


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark):
    first_row, second_row = with_sketches(
        make_documents_from_rows(
            spark, [(None, generate_text(1, 99), "old")] * 2, "sketch string"
        )
    ).collect()
    assert first_row == second_row and len(first_row) == 3 and len(first_row.sketch) > 1
    assert with_sketches(make_documents(spark, [])).collect() == []


def test_sketch_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_query_plan(
        with_sketches(spark.range(3).select(col("id").cast("string").alias("text")))
    )
    assert "Python" not in plan and "Exchange" not in plan
