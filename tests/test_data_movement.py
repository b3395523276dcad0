"""Test how much the large jobs shuffle and scan when nothing can be broadcast, using executed plan metrics."""

import contextlib
import random
import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from starkiln.merges import reviews as merges
from starkiln.models import offsets, recommend
from starkiln.operators.joins import lookup_join
from starkiln.operators.overlaps import find_overlap_groups
from starkiln.plans import queries as plans
from starkiln.quality import queries as quality
from starkiln.reports import categories, states, trends
from starkiln.sources.raw import Sources
from starkiln.sources.versioned import VersionedStore
from starkiln.warehouse import queries as warehouse
from starkiln.warehouse.checkins import build_checkin_table
from starkiln.warehouse.star import LiveStar
from tests.support.compare import to_sorted_tuples
from tests.support.sessions import get_query_plan, without_coalescing
from tests.support.tables import (
    make_valid_tables,
    make_elite_years,
    make_dataframe,
    make_listing,
    make_review,
    write_sources,
)

REVIEWS, TEXT = 600, "tea " * 900
TEXT_BYTES = REVIEWS * len(TEXT)


class PlanNode(NamedTuple):
    """An executed plan node and its metrics: bytes shuffled, rows shuffled and files read."""

    description: str
    bytes: int
    rows: int
    files: int


def get_plan_nodes(df):
    def walk_plan(node):
        metrics, name = node.metrics(), node.nodeName()
        if name == "Exchange":
            yield PlanNode(
                node.simpleString(99),
                *(metrics.apply(m).value() for m in ("dataSize", "recordsRead")),
                0,
            )
        elif name.startswith("Scan parquet"):
            yield PlanNode(
                node.relation().location().rootPaths().mkString(" "),
                0,
                0,
                metrics.apply("numFiles").value(),
            )
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan()))


@contextlib.contextmanager
def on_every_write(observe):
    original_write = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: observe(writer._df, path)
            or original_write(writer, path),
        )
        yield


def capture_job_plan_nodes(job):
    """Run a job and return the plan nodes of every DataFrame it writes or returns."""
    nodes = []
    with on_every_write(lambda df, _: nodes.extend(get_plan_nodes(df))):
        result_df = job()
    return nodes + (get_plan_nodes(result_df) if result_df is not None else [])


def count_text_shuffles(nodes):
    return sum(node.bytes > TEXT_BYTES / 4 for node in nodes)


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write sources with long cafe reviews, a few updated or duplicated, plus two that switch between cafe and bar."""
    rows = [make_review(f"r{number}", text=TEXT) for number in range(REVIEWS)]
    rows += rows[:5] + [
        make_review(f"r{number}", loaded_at="2023-01-01", text=TEXT)
        for number in range(5, 10)
    ]
    rows += [
        make_review("arrives"),
        make_review("arrives", loaded_at="2023-01-01", business_id="bar", stars=2.0),
    ]
    rows += [
        make_review("leaves", business_id="bar"),
        make_review("leaves", loaded_at="2023-01-01"),
    ]
    return write_sources(
        tmp_path_factory.mktemp("wordy"),
        files=2,
        **make_valid_tables() | {"reviews": rows},
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (warehouse.dim_review, 1),
        (quality.audit_review_load, 1),
        (quality.check_primary_keys, 0),
        (quality.check_column_widths, 0),
        (quality.audit_release_changes, 0),
    ],
)
def test_review_text_is_shuffled_at_most_once(
    shuffling_spark, wordy_dir, query, expected
):
    assert (
        count_text_shuffles(
            capture_job_plan_nodes(lambda: query(shuffling_spark, wordy_dir))
        )
        == expected
    )


def test_checkin_text_is_shuffled_once_and_skewed_duplicates_get_unique_ids(
    shuffling_spark,
):
    records = [(f"business {number % 500}", TEXT) for number in range(REVIEWS)] + [
        ("hot", None)
    ] * 5_000
    checkins_df = make_dataframe(
        shuffling_spark, "business_id string, date string", records
    )
    assert (
        count_text_shuffles(
            capture_job_plan_nodes(lambda: build_checkin_table(checkins_df))
        )
        == 1
    )
    rows_with_ids = to_sorted_tuples(build_checkin_table(checkins_df))
    assert len({row[-1] for row in rows_with_ids}) == len(rows_with_ids) == len(records)
    assert (
        to_sorted_tuples(build_checkin_table(checkins_df.repartition(3)))
        == rows_with_ids
    )


@pytest.mark.parametrize(
    ("report", "parameter", "expected"),
    [
        (trends.state_year_reviews, "KZ", (1, 2022, "KZ")),
        (states.state_elite, "KZ", (1, 1.0)),
        (categories.category_detail, "Bars", (2, 10)),
    ],
)
def test_report_parameter_filters_reviews_before_any_shuffle(
    shuffling_spark, wordy_dir, report, parameter, expected
):
    result_df = report(LiveStar.from_folder(shuffling_spark, wordy_dir), parameter)
    assert to_sorted_tuples(result_df) == [expected]
    assert 0 < max(node.rows for node in get_plan_nodes(result_df)) < REVIEWS / 20


def test_small_incremental_merge_scans_stored_reviews_twice(
    shuffling_spark, wordy_dir, tmp_path
):
    sources = Sources.from_folder(shuffling_spark, wordy_dir)
    store = VersionedStore(shuffling_spark, str(tmp_path))
    is_late = (col("review_id") == "arrives") & (col("business_id") == "bar")
    merges.initialise_facts(
        store, sources.replacing(reviews=sources.reviews.filter(~is_late))
    )
    [initial_load_dir] = (tmp_path / "review").iterdir()

    nodes = capture_job_plan_nodes(
        lambda: merges.merge_into_facts(
            store, sources.replacing(reviews=sources.reviews.filter(is_late))
        )
    )
    assert sorted(
        node.files for node in nodes if initial_load_dir.name in node.description
    ) == [1, 8]
    assert (
        max(node.rows for node in nodes if "review_id" in node.description)
        < 2 * REVIEWS
    )
    assert count_text_shuffles(nodes) == 0


def test_merge_on_read_shuffles_only_updated_texts(
    shuffling_spark, wordy_dir, tmp_path
):
    sources = Sources.from_folder(shuffling_spark, wordy_dir)
    store = VersionedStore(shuffling_spark, str(tmp_path))
    merges.load_review_batches(
        store,
        merges.batches_by_load_time(sources.reviews, ["2023-01-01"]),
        sources.elite_years,
    )
    assert store.read("review").count() == REVIEWS + 2
    assert count_text_shuffles(get_plan_nodes(store.read("review"))) == 0


def test_exploded_table_is_not_broadcast_based_on_size_estimate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    exploded_df = session.range(10).select(
        "id", explode(sequence(lit(1), lit(5_000))).alias("number")
    )
    lookup_df = exploded_df.select(
        xxhash64("id", "number").alias("id"), lit("x").alias("name")
    )
    assert "_salt" in get_query_plan(
        lookup_join(session.range(10**5), lookup_df, "id", "left")
    )


def test_pair_generation_for_equally_large_baskets_is_split_across_tasks(spark):
    rng = random.Random(0)
    session = without_coalescing(spark)
    nodes = []
    baskets = [
        (number, [str(item) for item in rng.sample(range(250), 200)])
        for number in range(40)
    ]
    with on_every_write(
        lambda df, path: nodes.extend(
            get_plan_nodes(df) if "/candidates-" in path else []
        )
    ):
        groups_df = find_overlap_groups(
            make_dataframe(session, "basket int, items array<string>", baskets),
            "basket",
            "items",
            2,
            0.5,
        )
    assert to_sorted_tuples(groups_df.groupBy("group").count().drop("group")) == [
        (250,)
    ]
    assert [node.rows for node in nodes if "start" in node.description] == [40 * 7]


def test_recommend_does_not_shuffle_candidate_list_per_visited_category(
    shuffling_spark, tmp_path
):
    user_ids = [f"member {number}" for number in range(20)]
    category_names = [f"Kind {number}" for number in range(12)]
    businesses = [
        make_listing(f"{category} {number}", categories=category)
        for category in category_names
        for number in range(25)
    ]
    visited_ids = [f"{category} 0" for category in category_names] + ["Kind 0 1"]
    reviews = [
        make_review(
            f"{user_id} {business_id}", user_id=user_id, business_id=business_id
        )
        for user_id in user_ids
        for business_id in visited_ids
    ]
    elite_years = [
        row for user_id in user_ids for row in make_elite_years(user_id, 2020)
    ]
    source_dir = write_sources(
        tmp_path, businesses=businesses, reviews=reviews, elite_years=elite_years
    )

    nodes = capture_job_plan_nodes(
        lambda: recommend.recommend(LiveStar.from_folder(shuffling_spark, source_dir))
    )
    assert (
        0
        < max(node.rows for node in nodes if "user_id" in node.description)
        <= 2 * len(reviews)
    )


def test_offset_fit_iterations_do_not_shuffle_on_business_or_user_ids(
    shuffling_spark, clean_dir
):
    nodes = []
    with on_every_write(
        lambda df, path: nodes.extend(
            get_plan_nodes(df) if "/iteration-" in path else []
        )
    ):
        offsets.fit_offsets(LiveStar.from_folder(shuffling_spark, clean_dir))
    shuffles = [node.description for node in nodes if node.rows]
    assert shuffles
    assert not [
        description
        for description in shuffles
        if "business_id" in description or "user_id" in description
    ]


def test_dashboard_refresh_does_not_broadcast_per_business_tables(
    spark, clean_dir, tmp_path
):
    plans_by_output = {}

    def record_plan(df, path):
        plans_by_output[path.rpartition("/")[2]] = (
            df._jdf.queryExecution().sparkPlan().toString()
        )

    with on_every_write(record_plan):
        plans.dashboard_refresh(spark, clean_dir, str(tmp_path))
    broadcast_join_pattern = re.compile(
        r"BroadcastHashJoin \[business_id#\d+\], \[business_id#\d+\], (Inner|LeftOuter)"
    )
    assert sum(name.startswith("report_") for name in plans_by_output) == 20
    assert [
        name
        for name, plan in plans_by_output.items()
        if broadcast_join_pattern.search(plan)
    ] == []
