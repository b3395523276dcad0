"""Tests for token budgets (checked against worked examples and reference water-filling) and document sampling."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, expr

from starkiln.llm import queries
from starkiln.llm.mixing import Recipe, leaf_budgets, mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    make_documents_from_rows,
    split_words,
)
from tests.support.sessions import get_query_plan

COLUMNS = "domain string, lang string, source string, size bigint"


def make_sized_documents(spark, leaves_and_sizes):
    return make_documents_from_rows(
        spark,
        [
            (doc_id, "x", *leaf, size)
            for doc_id, (leaf, size) in enumerate(leaves_and_sizes)
        ],
        COLUMNS,
    )


def collect_budgets(df, recipe):
    return {
        tuple(row.path): row.budget
        for row in leaf_budgets(df, recipe, tokens=col("size")).collect()
    }


def reference_budgets(capacities, weights, budget, node=()):
    """Allocate `budget` by weight, capping children at capacity and redistributing the rest until none exceeds it."""
    if node in capacities:
        return {node: budget}
    pending_capacities, allocations = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(node)] == node:
            pending_capacities[leaf[: len(node) + 1]] += capacity
    while pending_capacities:
        tokens_per_weight = Fraction(
            budget - sum(allocations.values()),
            sum(weights[child] for child in pending_capacities),
        )
        for child in [
            child
            for child in pending_capacities
            if pending_capacities[child] <= tokens_per_weight * weights[child]
        ] or list(pending_capacities):
            allocations[child] = min(
                pending_capacities.pop(child), tokens_per_weight * weights[child]
            )
    subtree_budgets = (
        reference_budgets(capacities, weights, allocation, child)
        for child, allocation in allocations.items()
    )
    return {
        leaf: allocation
        for budgets in subtree_budgets
        for leaf, allocation in budgets.items()
    }


def test_unused_budget_is_redistributed_to_sibling_nodes_first(spark):
    token_counts = {
        ("a", "en", "s"): 10,
        ("a", "en", "t"): 900,
        ("a", "de", "s"): 900,
        ("b", "en", "s"): 30,
    }
    token_counts |= {("b", "de", "s"): 40, ("c", "en", "s"): 900, ("d", "en", "s"): 900}
    recipe = Recipe({("a",): 2, ("a", "en"): 3, ("d", "en"): 0}, total_tokens=670)
    assert collect_budgets(
        make_sized_documents(spark, token_counts.items()), recipe
    ) == dict(zip(token_counts, [10, 290, 100, 30, 40, 200, 0]))


def test_budgets_match_reference_water_filling(spark):
    rng = random.Random(3)
    leaves = [
        (domain, lang, source)
        for domain in "abcd"
        for lang in ("en", "de", None)
        for source in "stuv"
    ]
    token_counts = {leaf: rng.choice([3, 50, 1_000, 20_000]) for leaf in leaves}
    weights = {
        leaf[:depth]: rng.randint(1, 5) for leaf in leaves for depth in (1, 2, 3)
    }
    total_tokens = sum(token_counts.values())
    actual = collect_budgets(
        make_sized_documents(spark, token_counts.items()), Recipe(weights, max_epochs=2)
    )
    expected = reference_budgets(
        {leaf: 2 * count for leaf, count in token_counts.items()}, weights, total_tokens
    )
    assert sum(actual.values()) == total_tokens
    assert actual == pytest.approx(
        {leaf: float(budget) for leaf, budget in expected.items()}, abs=3
    )


def test_samples_full_epochs_then_shuffled_prefix_per_leaf(shuffling_spark):
    rng = random.Random(0)
    leaves = (
        [("web", "en", "hot")] * 400
        + [("web", "en", "small")] * 30
        + [("books", None, "s")] * 70
    )
    df = make_sized_documents(
        shuffling_spark, [(leaf, rng.randint(1, 99)) for leaf in leaves]
    )
    recipe = Recipe({("web",): 2}, corpus_share=0.8, max_epochs=2.5, seed=7)
    epoch_sort_keys = [
        expr(f"xxhash64(7L, {epoch}L, xxhash64(doc_id, text)) >>> 1")
        for epoch in range(3)
    ]
    rows = df.withColumn("places", array(*epoch_sort_keys)).collect()
    expected = []
    for leaf, remaining_budget in collect_budgets(df, recipe).items():
        for epoch in range(3):
            for row in sorted(
                (row for row in rows if row[2:5] == leaf),
                key=lambda row: row.places[epoch],
            ):
                expected += (
                    [(row.doc_id, epoch, min(remaining_budget, row.size))]
                    if remaining_budget > 0
                    else []
                )
                remaining_budget -= row.size
    sampled_df = mix(df.repartition(5), recipe, tokens=col("size"))
    assert sorted(
        sampled_df.select("doc_id", "epoch", "tokens_taken").collect()
    ) == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_handles_edge_case_texts_duplicate_rows_and_column_conflicts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "same row", "same row"]
    rows = [(None, text, None, "mine", "old") for text in texts]
    df = make_documents_from_rows(
        spark, rows, "source string, path string, epoch string"
    )
    sampled_df = mix(df, Recipe(total_tokens=10**12, max_epochs=2), levels=["source"])
    assert sampled_df.columns == [*df.columns, "n_tokens", "tokens_taken"]
    expected = [
        (text, "mine", epoch, len(split_words(text)))
        for text in texts
        if split_words(text)
        for epoch in (0, 1)
    ]
    assert sorted(
        sampled_df.select("text", "path", "epoch", "tokens_taken").collect()
    ) == sorted(expected)


def test_handles_empty_input(spark):
    assert mix(make_sized_documents(spark, []), Recipe()).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Recipe({("web",): -1})


def test_sample_corpus_meets_budget_without_python_udfs(spark, sample_dir):
    result_df = queries.training_mixture(spark, sample_dir)
    assert "Python" not in get_query_plan(result_df)
    available_tokens = sum(
        len(split_words(row.text))
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    )
    tokens_by_domain = defaultdict(int)
    for row in collect_sorted_by_id(result_df):
        tokens_by_domain[row.domain] += row.tokens_taken
    assert sum(tokens_by_domain.values()) == int(0.9 * available_tokens)
    assert tokens_by_domain["web"] / tokens_by_domain["news"] == pytest.approx(
        5 / 2, rel=0.001
    )
