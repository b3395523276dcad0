"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

import pytest

import corpus_pipeline
from starkiln.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
)

CONFLICTING_COLUMNS = (
    "row",
    "key",
    "kept",
    "removed_lines",
    "epoch",
    "domain",
    "n_tokens",
    "ids",
    "a.b",
)
COLUMNS = "lang string, source string, n_chars bigint, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)
CLEAN = range(60)
JUNK = range(60, 80)
TOXIC = range(80, 100)
COPIES = range(100, 104)


def corpus(spark):
    """Build clean texts sharing a cookie banner, all-caps junk, mock toxic texts and near-duplicates of the first text."""
    texts = [f"Accept our cookies\n{generate_text(seed, 150)}" for seed in CLEAN]
    texts += [generate_text(seed, 150).upper().replace(" ", "!! ") for seed in JUNK]
    texts += [
        f"{generate_text(seed, 70)} blorfhead {generate_text(seed + 500, 70)} blorfhead"
        for seed in TOXIC
    ]
    texts += [generate_text(0, 150).replace(" ", "  ") for _ in COPIES]
    rows = [
        (doc_id, text, "en", f"src{doc_id % 12}", len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in enumerate(texts)
    ]
    return make_documents_from_rows(spark, rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    corpus(spark).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(0, 100, 2)
    ]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_filter_documents_remove_boilerplate_and_deduplicate(spark, folder):
    filtered_df = corpus_pipeline.keep_clean_documents(
        spark, corpus(spark), folder
    ).cache()
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        *CLEAN,
        *COPIES,
    ]
    cleaned_df = corpus_pipeline.remove_boilerplate_lines(spark, filtered_df, folder)
    deduplicated_rows = collect_sorted_by_id(
        corpus_pipeline.keep_one_of_near_duplicates(spark, cleaned_df, folder)
    )
    expected = [
        (seed, generate_text(seed, 150), len(generate_text(seed, 150)))
        for seed in CLEAN
    ]
    assert [
        (row.doc_id, row.text, row.n_chars) for row in deduplicated_rows
    ] == expected
    filtered_df.unpersist()


def test_end_to_end_run_encodes_mixture_of_clean_texts(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    rows = result_df.withColumn(
        "text", bpe.decode("ids", queries.production_vocabulary()).cast("string")
    ).collect()
    assert all(
        row.doc_id in CLEAN and row.text == generate_text(row.doc_id, 150)
        for row in rows
    )
    assert all(row.n_tokens == len(row.ids) for row in rows)
    assert 0.9 * len(CLEAN) <= len(rows) <= 0.9 * len(CLEAN) + 12
    assert len({row.doc_id for row in rows}) < len(CLEAN)


@pytest.mark.parametrize(
    ("name", "apply"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, apply):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        generate_text(1, 150),
        generate_text(1, 150),
    ]
    df = make_documents_from_rows(
        spark,
        [(None, text, None, None, None, *CONFLICTING_COLUMNS) for text in texts],
        COLUMNS,
    ).coalesce(2)
    result_df = apply(spark, df, folder)
    rows = result_df.collect()
    if name == corpus_pipeline.STAGES[-1][0]:
        assert [row.n_tokens > 0 for row in rows] == [bool(text) for text in texts]
    else:
        assert result_df.dtypes == df.dtypes
        assert generate_text(0, 100_000) in [row.text for row in rows]
        assert all(row.text in texts and row[5:] == CONFLICTING_COLUMNS for row in rows)
    assert (
        apply(spark, make_documents_from_rows(spark, [], COLUMNS), folder).collect()
        == []
    )
