"""Test SimHash groups against brute-force pairwise comparison, and connected components against union-find."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
import xxhash

from starkiln.llm import components, queries
from starkiln.llm.simhash import (
    HammingBall,
    near_duplicate_links,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
    split_words,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint_by_hand(text, length=4):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [
            words[start : start + length]
            for start in range(max(1, len(words) - length + 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def reference_groups(fingerprints, distance=4):
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (id_a, id_b)
        for (id_a, hash_a), (id_b, hash_b) in pairs
        if (hash_a ^ hash_b).bit_count() <= distance
    )
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprints_match_reference_implementation(spark, length):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, seed) for seed in range(12)]
        + ["a b c d " * 9, generate_text(0, 100_000), "A\tB\n\nc É"]
    )
    rows = (
        make_documents(spark, texts)
        .coalesce(2)
        .select("text", simhash("text", length))
        .collect()
    )
    assert [actual for _, actual in rows] == [
        to_signed_int64(fingerprint_by_hand(text, length)) for text, _ in rows
    ]


@pytest.mark.parametrize(
    ("distance", "claimed_count"), [(0, 1), (1, 1), (3, 1), (4, 1), (4, 5_000_000)]
)
def test_links_yield_same_components_as_brute_force(spark, distance, claimed_count):
    rng = random.Random(distance)
    values = [0, (1 << 64) - 1]
    for _ in range(300):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 5, 6, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = near_duplicate_links(fingerprints_df, claimed_count, distance).collect()
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_packed_flip_masks_cover_hamming_ball():
    groups = HammingBall(4, 1).flips_by_shift
    assert len(groups) == 79
    assert (
        len({flip_mask for group in groups.values() for flip_mask in group})
        == 1 + 64 + 64 * 63 // 2
    )


def test_components_converge_quickly_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(
        components, "_sweep", sweep_spy := Mock(wraps=components._sweep)
    )
    rng = random.Random(0)
    chain = rng.sample(range(-300, 0), 300)
    edges = list(zip(chain, chain[1:])) + [
        (leaf, 5_000) for leaf in range(3_000, 5_000)
    ]
    edges += [(leaf, 7_000) for leaf in range(6_000, 8_000) if leaf != 7_000]
    edges += [tuple(rng.sample(range(1_000), 2)) for _ in range(550)] * 2
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "child bigint, parent bigint"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components.component_roots(edges_df).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert sweep_spy.call_count <= 12


def test_groups_handle_edge_case_texts_and_many_duplicates(shuffling_spark):
    base_text = generate_text(1, 200)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, 80) for seed in range(2, 30)]
        + [base_text] * 60
    )
    texts += [
        f"{base_text} {generate_text(seed, 1 + seed % 12)}" for seed in range(100)
    ]
    expected = reference_groups(dict(enumerate(map(fingerprint_by_hand, texts))))
    rows = collect_sorted_by_id(
        near_duplicate_groups(make_documents(shuffling_spark, texts))
    )
    assert [(row.doc_id, row.component_id) for row in rows] == sorted(expected.items())
    assert [row.component_id for row in rows[:3]] == [0, 0, 0]


def test_handles_null_and_duplicate_ids(spark):
    first, second, third, fourth = (generate_text(seed, 50) for seed in range(4))
    rows = [(None, first), (5, first), (5, first), (9, first.replace("a", "A"))]
    rows += [(5, second), (None, third), (2, fourth)]
    documents_df = make_documents_from_rows(
        spark, [(*row, "mine", 7, 8) for row in rows], "key string, row int, copy int"
    )
    groups = collect_sorted_by_id(
        near_duplicate_groups(documents_df).drop("fingerprint")
    )
    assert groups == [(None, 5), (None, None), (2, 2), (5, 5), (5, 5), (5, 5), (9, 5)]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (*row, "mine", 7, 8)
        for row in [(5, first), (5, second), (None, third), (2, fourth)]
    ]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    documents = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: fingerprint_by_hand(text) for doc_id, text in documents}
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(groups)
    ]
    assert collect_sorted_by_id(queries.simhash_groups(spark, sample_dir)) == expected
