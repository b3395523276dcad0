"""Test content-defined chunking against a byte-by-byte reference, and the passage deduplication built on it."""

import random

import numpy as np
import pyarrow as pa

from starkiln.llm import queries
from starkiln.llm.substrings import GEAR, Chunker, gear_hashes, remove_repeated_passages
from starkiln.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
    split_words,
)


def reference_rolling_hashes(data):
    value = 0
    return [value := ((value << 1) + int(GEAR[byte])) % 65536 for byte in data]


def reference_chunks(text, window_radius=20, max_bytes=160):
    data = (text or "").encode()
    hashes = reference_rolling_hashes(data)
    boundaries = [
        offset
        for offset in range(window_radius + 16, len(data) - window_radius)
        if hashes[offset] < min(hashes[offset - window_radius : offset])
        and hashes[offset] <= min(hashes[offset : offset + window_radius + 1])
    ]
    segments = (
        data[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(data)])
    )
    return [
        segment[start : start + max_bytes]
        for segment in segments
        for start in range(0, len(segment), max_bytes)
    ]


def chunk_texts(*texts):
    batch = Texts(pa.array(texts, pa.string()))
    return list(Chunker().chunks(batch).contents(batch.data))


def assert_only_duplicates_removed(originals, rows):
    """Assert that deleting the removed spans yields the output text and that they cover only previously seen chunks."""
    seen = set()
    for text, row in zip(originals, rows, strict=True):
        first_seen_mask = []
        for chunk in chunk_texts(text):
            first_seen_mask += [chunk not in seen] * len(chunk)
            seen.add(chunk)
        for start, length in reversed(row.removed_spans):
            assert not any(
                first_seen_mask[
                    len(text[:start].encode()) : len(text[: start + length].encode())
                ]
            )
            text = text[:start] + text[start + length :]
        assert row.text == text
        assert row.removed_chars == sum(span.length for span in row.removed_spans)
        assert bool(row.removed_spans) == (bytes(80) in bytes(first_seen_mask))


def test_vectorized_gear_hash_matches_rolling_hash():
    for data in (b"", b"abc", random.Random(0).randbytes(300)):
        assert gear_hashes(
            np.frombuffer(data, np.uint8)
        ).tolist() == reference_rolling_hashes(data)


def test_chunks_match_reference_regardless_of_adjacent_texts():
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, 3 * seed) for seed in range(40)]
        + ["ab " * 400]
    )
    assert chunk_texts(*texts) == [
        chunk for text in texts for chunk in reference_chunks(text)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 3_000)
    before = chunk_texts(text)
    after = chunk_texts(f"{text[:5_000]}something new{text[5_000:]}")
    assert len(before) > 300
    assert len(set(after) - set(before)) <= 4


def test_keeps_only_first_occurrence_of_fifty_word_passages(any_spark):
    passages = [generate_text(seed, 51) for seed in range(1_000, 1_060)]
    texts = [
        f"{generate_text(seed, 20 + seed % 7)} {passages[seed % 60]} {generate_text(seed + 500, 30)}"
        for seed in range(180)
    ]
    texts += [generate_text(seed, 300) for seed in range(2_000, 2_040)]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents(any_spark, texts).repartition(3))
    )
    assert_only_duplicates_removed(texts, rows)
    assert [row.doc_id for row in rows if row.removed_chars] == list(range(60, 180))
    assert all(
        set(split_words(row.text)) <= set(split_words(text))
        for row, text in zip(rows, texts)
    )


def test_handles_duplicates_long_texts_internal_repeats_and_cjk(spark):
    rng = random.Random(0)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(300))
    long_text = generate_text(1, 100_000)
    passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        f"{passage} and {passage}",
        cjk_text,
        f"前{cjk_text}後",
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert_only_duplicates_removed(texts, rows)
    assert [row.text for row in rows[:-3]] == [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        "",
    ]
    assert (
        rows[-3].text.startswith(passage) and rows[-3].removed_chars > len(passage) / 2
    )
    assert rows[-1].removed_chars > 200


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    first = generate_text(1, 99)
    second = generate_text(2, 99)
    rows = [
        (*row, 1, "old")
        for row in [
            (7, first),
            (7, first),
            (8, first),
            (8, first),
            (3, second),
            (None, second),
        ]
    ]
    for num_partitions in (1, 6):
        documents_df = make_documents_from_rows(
            spark, rows, "ranges int, removed_chars string"
        ).repartition(num_partitions)
        result = collect_sorted_by_id(remove_repeated_passages(documents_df))
        assert [row.text for row in result] == [second, "", first, first, "", ""]
        assert result[-1][2:] == (1, len(first), [(0, len(first))])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_removes_only_duplicates_from_sample_corpus(spark, sample_dir):
    originals = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, sample_dir, "documents")
        )
    ]
    assert_only_duplicates_removed(
        originals,
        collect_sorted_by_id(
            queries.texts_without_repeated_passages(spark, sample_dir)
        ),
    )
