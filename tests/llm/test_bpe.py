"""Tests for BPE prefix encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from starkiln.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
)
from tests.support.sessions import get_query_plan

TEXT_FRAGMENTS = ["aa", "the", "ing", "  ", "'s", "'ll", "12", *"a \n\x1f\xa0'0.-é漢🙂"]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=30
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.production_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.PrefixEncoder(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@HYPOTHESIS_SETTINGS
@given(text=TEXT_STRATEGY | strategies.text())
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, expected_ids, text):
    assert encoder.encode([text]).to_pylist() == [expected_ids(text)]


def test_pretokenization_matches_tiktoken_across_code_points(encoder, expected_ids):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    texts = [f"{character}'s" for character in characters]
    assert [
        text
        for text, ids in zip(texts, encoder.encode(texts).to_pylist())
        if ids != expected_ids(text)
    ] == []


def test_encodes_concatenated_tokens_and_repeated_characters(
    vocabulary, encoder, expected_ids
):
    rng = random.Random(0)
    words = [token.decode() for token in vocabulary.tokens if token.isalpha()]
    texts = ["".join(rng.choices(words, k=4)) for _ in range(5_000)]
    texts += [
        character * count for character in "a.=-0 é\x00" for count in range(1, 140)
    ]
    assert encoder.encode(texts).to_pylist() == [expected_ids(text) for text in texts]


def test_prefix_table_supports_truncate_and_append_at_every_prefix(
    vocabulary, expected_ids
):
    prefix_table = bpe.PrefixTable(vocabulary)
    word = generate_text(0, 60).replace(" ", "").encode("ascii", "ignore")
    prefix_table.append(word)
    for length in range(len(word), -1, -1):
        prefix_table.cut_to(length)
        assert prefix_table.ids() == expected_ids(word[:length].decode())
        prefix_table.append(b"ingly")
        assert prefix_table.ids() == expected_ids(f"{word[:length].decode()}ingly")


def test_automaton_reset_does_not_change_token_ids(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "AUTOMATON_ENTRIES", 300)
    assert bpe.PrefixEncoder(vocabulary).encode(
        [generate_text(0, 1_000)]
    ).to_pylist() == [expected_ids(generate_text(0, 1_000))]


@HYPOTHESIS_SETTINGS
@given(head=TEXT_STRATEGY, old=TEXT_STRATEGY, new=TEXT_STRATEGY, tail=TEXT_STRATEGY)
def test_incremental_reencoding_matches_full_encoding(
    encoder, expected_ids, head, old, new, tail
):
    edited = head + new + tail
    assert encoder.reencode(
        [expected_ids(head + old + tail)], [edited]
    ).to_pylist() == [expected_ids(edited)]


def test_round_trips_edge_case_and_long_texts(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 100_000), "ab" * 5_000]
    encoded_df = bpe.encode_documents(
        make_documents(spark, texts).coalesce(2), vocabulary
    )
    for row in encoded_df.withColumn(
        "decoded", bpe.decode("ids", vocabulary)
    ).collect():
        assert row.ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encodes_very_long_pretoken_in_linear_time(vocabulary, encoder):
    text = "ab" * 300_000
    assert (
        b"".join(
            vocabulary.tokens[token_id]
            for token_id in encoder.encode([text])[0].as_py()
        )
        == text.encode()
    )


def test_reencode_updates_stored_ids_after_appends_and_edits(
    spark, vocabulary, expected_ids
):
    edits = [
        ("it was the be", "it was the best"),
        ("one two three", "one 2 three"),
        (None, "new"),
        ("gone", None),
    ]
    rows = [(old and expected_ids(old), new) for old, new in edits]
    df = spark.createDataFrame(rows, "ids array<int>, text string").coalesce(1)
    reencoded_rows = df.select(bpe.reencode("ids", "text", vocabulary)).collect()
    assert [ids for (ids,) in reencoded_rows] == [
        expected_ids(new or "") for _, new in edits
    ]


def test_decode_skips_unknown_ids(spark, vocabulary, expected_ids):
    rows = [(None,), ([],), ([-5, None, *expected_ids("fine"), 10**6],)]
    decoded_df = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(bpe.decode("ids", vocabulary))
    )
    assert decoded_df.collect() == [(b"",), (b"",), (b"fine",)]


def test_handles_duplicate_rows_column_conflicts_and_empty_input(
    spark, vocabulary, expected_ids
):
    df = make_documents_from_rows(
        spark, [(None, "twice", "old")] * 2, "ids string"
    ).coalesce(1)
    assert (
        bpe.encode_documents(df, vocabulary).collect()
        == [(None, "twice", expected_ids("twice"))] * 2
    )
    assert bpe.encode_documents(make_documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize(
    "tokens", [[b"a", b"b"], [bytes([byte]) for byte in range(256)] + [b"abc"]]
)
def test_rejects_vocabulary_not_derivable_from_bpe_merges(tokens):
    with pytest.raises(ValueError):
        bpe.Vocabulary(tokens)


def test_encodes_sample_corpus_in_single_scan(spark, sample_dir, expected_ids):
    def compute_expected_digests(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result_df = queries.token_digests(spark, sample_dir)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count(") ArrowEvalPython") == 1
    )
    assert get_query_plan(result_df).count("token_ids") == 1
    rows = collect_sorted_by_id(queries.read_table(spark, sample_dir, "documents"))
    assert collect_sorted_by_id(result_df) == [
        compute_expected_digests(row.doc_id, row.text or "") for row in rows
    ]
