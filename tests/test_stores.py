"""Tests for the versioned store and staging tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starkiln.operators.merging import MergeRule
from starkiln.session import run_concurrently
from starkiln.sources import scratch, versioned
from starkiln.sources.versioned import ConcurrentCommitError, VersionedStore
from tests.support.compare import assert_same_rows
from tests.support.tables import make_dataframe

LATEST_BY_KEY_RULE = MergeRule(key=["key"], newest_by=["time"])
SCHEMA = "key string, time int"


def test_uncommitted_writes_are_invisible_and_old_versions_stay_readable(
    spark, tmp_path
):
    root = str(tmp_path)
    store = VersionedStore(spark, root)
    store.write("t", make_dataframe(spark, SCHEMA, [("a", 1)]))
    store.commit({"batch": 1})
    store.upsert("t", make_dataframe(spark, SCHEMA, [("a", 2)]), LATEST_BY_KEY_RULE)
    store.write("other", make_dataframe(spark, SCHEMA, []))

    assert list(VersionedStore(spark, root)) == ["t"]
    assert_same_rows(VersionedStore(spark, root).read("t"), [("a", 1)])

    store.commit({"batch": 2})
    assert VersionedStore(spark, root).progress == {"batch": 2}
    assert_same_rows(VersionedStore(spark, root).read("t"), [("a", 2)])
    assert_same_rows(VersionedStore(spark, root, version=1).read("t"), [("a", 1)])


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = VersionedStore(spark, str(tmp_path))
    second_writer = VersionedStore(spark, str(tmp_path))
    first_writer.commit({"writer": 1})
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit({"writer": 2})
    assert VersionedStore(spark, str(tmp_path)).progress == {"writer": 1}


def test_upsert_reports_applied_and_replaced_rows(any_spark, tmp_path):
    store = VersionedStore(any_spark, str(tmp_path))
    store.write(
        "t",
        make_dataframe(
            any_spark,
            SCHEMA,
            [("revised", 1), ("late", 5), ("again", 3), ("untouched", 1)],
        ),
    )
    batch_df = make_dataframe(
        any_spark, SCHEMA, [("revised", 2), ("late", 4), ("again", 3), ("new", 1)]
    )
    upsert = store.upsert("t", batch_df, LATEST_BY_KEY_RULE)

    assert_same_rows(
        upsert.changes(), [("revised", 2, 1), ("revised", 1, -1), ("new", 1, 1)]
    )
    assert_same_rows(
        store.read("t"),
        [("revised", 2), ("late", 5), ("again", 3), ("untouched", 1), ("new", 1)],
    )


def test_upsert_applies_deletes_and_fills_new_columns_with_null(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.write("t", make_dataframe(spark, "key string", [["a"], ["b"]]))
    rule = MergeRule(key=["key"], newest_by=["time"], deleted="removed")
    store.upsert(
        "t", make_dataframe(spark, f"{SCHEMA}, removed boolean", [("a", 1, True)]), rule
    )
    assert_same_rows(store.read("t"), [("b", None)])


def test_partial_and_full_compaction_preserve_data_and_old_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_FOLD", 2)
    store = VersionedStore(spark, str(tmp_path))
    store.write("t", make_dataframe(spark, "key string, total long", [("a", 100)]))
    for _ in range(5):
        store.upsert(
            "t",
            make_dataframe(spark, "key string, total long", [("a", 1)]),
            MergeRule(key=["key"], summed=["total"]),
        )

    assert_same_rows(store.read_unmerged("t"), [("a", 100), ("a", 4), ("a", 1)])
    store.compact("t")
    assert_same_rows(store.read_unmerged("t"), [("a", 105)])
    assert len(store.unused_parts()) == len(list((tmp_path / "t").iterdir())) - 1
    assert all(Path(part).is_dir() for part in store.unused_parts())


def test_rows_are_staged_in_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    staged_df = scratch.stage(spark.range(3), "numbers")
    assert staged_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_only_tables_staged_inside_context_are_deleted_on_exit(spark):
    def create_staged_file(_=None):
        return Path(
            urlparse(scratch.stage(spark.range(1), "numbers").inputFiles()[0]).path
        )

    retained_path = create_staged_file()
    with scratch.short_lived_tables(spark):
        temp_paths = [
            create_staged_file(),
            *run_concurrently(spark, create_staged_file, ["in a thread"]).values(),
        ]
        assert all(path.exists() for path in temp_paths)
    assert not any(path.exists() for path in temp_paths)
    assert retained_path.exists()


def test_cluster_without_shared_checkpoint_dir_raises():
    class ClusterContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=ClusterContext())
        )
