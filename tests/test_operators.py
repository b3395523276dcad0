"""Tests that validate the generic operators against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import collect_set, desc

from starkiln.operators.components import connected_components
from starkiln.operators.copies import add_copy_number, repeat_rows
from starkiln.operators.merging import MergeRule
from starkiln.operators.ordered import build_scd2_history, with_position
from starkiln.operators.overlaps import find_overlap_groups
from starkiln.operators.surrogate import with_stable_surrogate_id, with_surrogate_id
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.sessions import without_coalescing
from tests.support.tables import make_dataframe

# Using this many slot bits leaves only eight blocks, which forces hash collisions for most keys.
CROWDED = 60


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("slot_bits", [12, CROWDED])
def test_surrogate_ids_are_unique_and_independent_of_row_order(spark, slot_bits):
    keys_df = spark.range(500)
    ids = to_sorted_tuples(
        with_surrogate_id(keys_df, ["id"], "number", slot_bits=slot_bits)
    )
    reordered_df = keys_df.orderBy(desc("id")).repartition(7)

    assert len({surrogate_id for _, surrogate_id in ids}) == 500
    assert min(surrogate_id for _, surrogate_id in ids) >= 0
    assert (
        to_sorted_tuples(
            with_surrogate_id(reordered_df, ["id"], "number", slot_bits=slot_bits)
        )
        == ids
    )


def test_surrogate_id_block_overflow_raises_instead_of_reusing_ids(spark):
    with pytest.raises(PySparkException, match="too many keys"):
        with_surrogate_id(
            make_dataframe(spark, "key int", [[1]] * 3), ["key"], "number", slot_bits=1
        ).collect()


def test_stable_surrogate_ids_are_preserved_and_never_reused(any_spark):
    existing_ids = dict(
        with_surrogate_id(
            any_spark.range(20, 60), ["id"], "number", slot_bits=CROWDED
        ).collect()
    )
    existing_ids[60] = 3 << CROWDED | 999
    existing_df = make_dataframe(
        any_spark, "id long, number long", [*existing_ids.items()] * 2
    )
    assigned_ids = dict(
        with_stable_surrogate_id(
            any_spark.range(0, 80, 2), "id", "number", existing_df, slot_bits=CROWDED
        ).collect()
    )

    assert all(
        assigned_ids[key] == existing_ids[key]
        for key in assigned_ids.keys() & existing_ids.keys()
    )
    assert len(set((existing_ids | assigned_ids).values())) == len(
        existing_ids | assigned_ids
    )


def test_copy_numbers_are_consecutive_across_chunks(spark):
    counts_df = make_dataframe(
        spark, "name string, rows long", [("a", 7), (None, 1), ("gone", 0)]
    )
    assert_same_rows(
        repeat_rows(counts_df, "rows", copies_per_run=3),
        [*(("a", n) for n in range(1, 8)), (None, 1)],
    )
    assert_same_rows(
        add_copy_number(make_dataframe(spark, "name string", [[None], [None]])),
        [(None, 1), (None, 2)],
    )


def test_incremental_merge_matches_full_merge(any_spark):
    rule = MergeRule(
        key=["key"],
        newest_by=["time"],
        summed=["total"],
        lowest=["low"],
        highest=["high"],
    )
    schema = "key string, time int, value string, total long, low int, high int"
    existing_rows = [
        ("a", 2, None, 1, 5, 5),
        (None, None, "old", 1, 1, 1),
        ("c", 1, "c", 1, 1, 1),
        ("gone", 1, "x", 4, 1, 1),
    ]
    incoming_rows = [
        ("a", 1, "late", 2, 3, 3),
        (None, 1, "new", 1, 2, 2),
        ("gone", 2, "x", -4, 1, 1),
    ]
    target_df = make_dataframe(any_spark, schema, existing_rows)
    changes_df = make_dataframe(any_spark, schema, incoming_rows)
    expected = [
        ("a", 2, None, 3, 3, 5),
        (None, 1, "new", 2, 1, 2),
        ("c", 1, "c", 1, 1, 1),
    ]

    assert_same_rows(rule.apply(changes_df.union(target_df)), expected)
    assert_same_rows(rule.apply_changes(target_df, changes_df), expected)


def test_positions_are_consecutive_across_partitions_of_a_large_group(spark):
    rows = [("large", score) for score in range(300)] + [("small", 5)]
    df = make_dataframe(without_coalescing(spark), "shelf string, score int", rows)
    expected = [("large", score, 299 - score) for score in range(300)] + [
        ("small", 5, 0)
    ]
    assert_same_rows(with_position(df, "shelf", [desc("score")]), expected)


def test_scd2_versions_are_consecutive_across_partitions_of_a_hot_key(spark):
    rng = random.Random(1)
    values_by_key = {
        "restless": [rng.choice(["a", "b", None]) for _ in range(100)],
        "steady": ["a"] * 150 + [None] * 150 + ["a"],
        "single": [None],
    }
    records, expected = [], []
    for key, series in values_by_key.items():
        events = list(zip([None, *range(1, len(series))], series, strict=True))
        records += [(key, time, value) for time, value in events]
        change_points = [
            next(run)
            for _, run in itertools.groupby(events, key=lambda event: event[1])
        ]
        for version, ((start, value), (end, _)) in enumerate(
            itertools.pairwise([*change_points, (None, None)]), 1
        ):
            expected.append((key, version, value, start, end))
    rng.shuffle(records)

    df = make_dataframe(
        without_coalescing(spark), "key string, time int, value string", records
    )
    assert_same_rows(build_scd2_history(df, "key", "time", ["value"]), expected)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), (50, 51), (51, 50), (52, 51), (60, 60)]
    expected = [*((node, 0) for node in range(1, 40)), (51, 50), (52, 50)]
    assert_same_rows(
        connected_components(make_dataframe(spark, "a int, b int", edges), "a", "b"),
        expected,
    )


@pytest.mark.parametrize(("min_shared", "min_share"), [(2, 0.5), (1, 0.9)])
def test_overlap_groups_match_brute_force(spark, min_shared, min_share):
    rng = random.Random(3)
    items = [f"item {i}" for i in range(120)]
    baskets = [rng.sample(items, rng.choice([0, 1, 2, 2, 3, 4])) for _ in range(150)]
    baskets += [
        items[:60],
        ["twin 1", "twin 2"],
        ["twin 1", "twin 2"],
        ["lone 1", "lone 2"],
    ]
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    edges = [
        (smaller, larger)
        for smaller, larger in itertools.combinations(
            sorted(baskets_by_item, key=lambda item: len(baskets_by_item[item])), 2
        )
        if len(baskets_by_item[smaller] & baskets_by_item[larger])
        >= max(min_shared, min_share * len(baskets_by_item[smaller]))
    ]

    df = make_dataframe(spark, "basket int, items array<string>", enumerate(baskets))
    actual_df = (
        find_overlap_groups(df, "basket", "items", min_shared, min_share)
        .groupBy("group")
        .agg(collect_set("item"))
    )
    expected = reference_connected_components(baskets_by_item, edges)
    assert {frozenset(members) for _, members in actual_df.collect()} == expected
    assert 10 < len(expected) < len(baskets_by_item)
