"""Tests for histogram-based bin packing (checked against a per-item reference) and shard and slot assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from starkiln.llm import queries
from starkiln.llm.packing import OpenBins, best_fit_decreasing, find_bin_capacity
from starkiln.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_documents_from_rows,
)


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            contents for contents in bins if sum(contents) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def expand_runs_to_bins(runs):
    bins = defaultdict(list)
    for run in runs:
        bins[run.bin] += [run.size] * (run.stop - run.first)
    return [bins[bin_id] for bin_id in range(len(bins))]


def assert_slots_are_contiguous(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_decreasing_matches_reference_packing(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(0, rng.choice([5, 40, 120])) for _ in range(300)]
    assert expand_runs_to_bins(
        best_fit_decreasing(Counter(sizes), 100)
    ) == reference_bin_packing(sizes, 100)


def test_open_bins_tree_stays_balanced():
    bins = OpenBins()
    for free_space in range(4_000):
        bins.add(free_space, free_space)
    assert [bins.take_tightest(1_000) for _ in range(2_000)] == [
        (free_space, free_space) for free_space in range(1_000, 3_000)
    ]
    assert bins.height <= 15
    assert bins.take_tightest(4_000) is None


@pytest.mark.parametrize(
    "sizes", [[], [0, 0], [5], [9, 8, 7], [3] * 41, [10**9, *range(1, 500)]]
)
def test_find_bin_capacity_respects_max_bin_count(sizes):
    assert len(reference_bin_packing(sizes, find_bin_capacity(Counter(sizes), 8))) <= 8


def test_oversized_item_does_not_skew_other_bins():
    counts = Counter([10**9, *range(1, 500)])
    loads = [
        sum(contents)
        for contents in expand_runs_to_bins(
            best_fit_decreasing(counts, find_bin_capacity(counts, 8))
        )
    ]
    assert len(loads) == 8 and max(loads[1:]) - min(loads[1:]) < 8


def test_groups_are_colocated_and_match_reference_packing(shuffling_spark):
    rng = random.Random(0)
    sizes = {
        str(group): rng.choice([10, 10, 10, rng.randint(1, 300)])
        for group in range(400)
    }
    groups = rng.choices(list(sizes), k=600) + ["0"] * 300
    df = make_documents_from_rows(
        shuffling_spark,
        [(doc_id, group, sizes[group]) for doc_id, group in enumerate(groups)],
        "size int",
    )
    rows = collect_sorted_by_id(
        assign_shards(df, col("size"), col("text"), capacity=1_000)
    )
    assert [row.doc_id for row in rows] == list(range(900))
    assert_slots_are_contiguous(rows)
    group_sizes_by_shard = defaultdict(Counter)
    for row in rows:
        group_sizes_by_shard[row.shard][row.text] += row.size
    expected = reference_bin_packing(
        [sizes[group] * count for group, count in Counter(groups).items()], 1_000
    )
    assert [
        sorted(group_sizes_by_shard[shard].values(), reverse=True)
        for shard in sorted(group_sizes_by_shard)
    ] == expected
    assert (
        collect_sorted_by_id(
            assign_shards(df.repartition(3), col("size"), col("text"), capacity=1_000)
        )
        == rows
    )


def test_shards_respect_capacity_for_large_sizes_and_are_written_in_slot_order(
    spark, tmp_path
):
    df = spark.range(200).withColumn("size", col("id") * 1_234_567_891 + 1)
    assigned_df = assign_shards(df, col("size"), col("id"), capacity=10**12)
    write_shards(assigned_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pydict()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert len(shards) == 25
    assert all(
        sum(shard["size"]) <= 10**12 and shard["slot"] == list(range(len(shard["id"])))
        for shard in shards
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_conflicts(spark):
    df = make_documents_from_rows(
        spark,
        [(None, text, "old", 1, 2) for text in EDGE_CASE_TEXTS * 3],
        "shard string, position int, row int",
    )
    result_df = assign_shards(df, length("text"), col("text"), shards=3)
    rows = result_df.collect()
    assert result_df.columns == [*df.columns, "slot"]
    assert Counter((row.text, row.position, row.row) for row in rows) == {
        (text, 1, 2): 3 for text in EDGE_CASE_TEXTS
    }
    assert len({(row.text, row.shard) for row in rows}) == len(EDGE_CASE_TEXTS)
    assert_slots_are_contiguous(rows)


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert (
        assign_shards(
            make_documents(spark, []), lit(1), col("text"), shards=4
        ).collect()
        == []
    )
    for invalid_kwargs in ({}, {"shards": 0}, {"shards": 2, "capacity": 2}):
        with pytest.raises(ValueError):
            assign_shards(
                make_documents(spark, []), lit(1), col("text"), **invalid_kwargs
            )


def test_sample_corpus_is_balanced_across_forty_shards(spark, sample_dir):
    texts = [
        (row.text or "").encode()
        for row in collect_sorted_by_id(
            queries.read_table(spark, sample_dir, "documents")
        )
    ]
    rows = collect_sorted_by_id(queries.shard_assignments(spark, sample_dir))
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))
    assert_slots_are_contiguous(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert sum(shard_sizes) == sum(row.size for row in rows)
    assert max(shard_sizes) < 1.05 * min(shard_sizes)
