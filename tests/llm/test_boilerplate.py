"""Tests for boilerplate removal, checked against exact distinct-site counts."""

import duckdb
import pytest

from starkiln.llm import queries
from starkiln.llm.boilerplate import (
    BoilerplateRule,
    boilerplate_lines,
    remove_boilerplate,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_from_rows,
)

MIN_THREE_SITES_RULE = BoilerplateRule(min_sites=3)


def test_threshold_counts_distinct_sites_not_occurrences(any_spark):
    rows = [
        (0, "cookies\nfirst\nhouse style\ncookies", "a"),
        (1, "house style\n\n  cookies\r\nsecond\n", "b"),
        (2, "cookies", "c"),
        (3, "house style\ncookies\n\nthird", None),
        *((doc_id, "house style", "a") for doc_id in range(4, 40)),
    ]
    result = collect_sorted_by_id(
        remove_boilerplate(
            make_documents_from_rows(any_spark, rows, "source string"),
            MIN_THREE_SITES_RULE,
        )
    )
    assert [(row.text, row.removed_lines) for row in result] == [
        ("first\nhouse style", 2),
        ("house style\n\nsecond\n", 1),
        ("", 1),
        ("house style\n\nthird", 1),
        *[("house style", 0)] * 36,
    ]


def test_uses_exact_counts_only_near_threshold(shuffling_spark):
    site_counts = [5, *range(190, 211), 2_000]
    rows = [
        (site, "\n".join(f"on {n} sites" for n in site_counts if site < n), site)
        for site in range(2_000)
    ]
    rule = BoilerplateRule(site="host", min_sites=200, sketch_bits=7)
    detected_lines = boilerplate_lines(
        make_documents_from_rows(shuffling_spark, rows, "host int"), rule
    ).collect()
    assert sorted(line.sites for line in detected_lines if line.is_exact) == list(
        range(200, 211)
    )
    assert [line.sites for line in detected_lines if not line.is_exact] == [
        pytest.approx(2_000, rel=0.3)
    ]


def test_handles_edge_case_texts_duplicate_rows_and_column_conflicts(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "menu\none", "a"),
        (None, "two\nmenu", "b"),
        (20, "menu\nthree", "c"),
        (20, "menu\nthree", "c"),
    ]
    extra_schema = "source string, key int, lines int, removed_lines string"
    df = make_documents_from_rows(
        spark, [(*row, 1, 2, "old") for row in rows], extra_schema
    )
    result_df = remove_boilerplate(df, MIN_THREE_SITES_RULE)
    assert result_df.columns == df.columns
    expected = [
        ("one", 1),
        ("two", 1),
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("three", 1),
        ("three", 1),
    ]
    assert [row[1:2] + row[3:] for row in collect_sorted_by_id(result_df)] == [
        (text, 1, 2, count) for text, count in expected
    ]


def test_handles_document_with_many_lines(spark):
    content_lines = [f"line {i}" for i in range(40_000)]
    df = make_documents_from_rows(
        spark,
        [(0, "\nmenu\n".join(content_lines), "a"), (1, "menu", "b"), (2, "menu", "c")],
        "source string",
    )
    assert collect_sorted_by_id(remove_boilerplate(df, MIN_THREE_SITES_RULE))[
        0
    ].text == "\n".join(content_lines)


def test_handles_empty_input(spark):
    assert (
        remove_boilerplate(
            make_documents_from_rows(spark, [], "source string")
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = sorted(
        connection.execute(queries.TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    )
    assert (
        collect_sorted_by_id(queries.texts_without_boilerplate(spark, sample_dir))
        == expected
    )
    assert any(removed_lines for *_, removed_lines in expected)
