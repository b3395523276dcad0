"""Versioned Parquet tables with atomic commits, for publish, merge and streaming jobs.

    <root>/<table>/<part>/       an immutable part: a full load or a batch of changed rows
    <root>/_versions/<n>.json    the manifest for version n: each table's parts, and job progress

A commit creates the next manifest. New parts are invisible to readers until then, so an interrupted job
leaves the previous version intact. Upserts are merge-on-read: they write only the incoming rows, which
reads merge with existing rows in a Spark aggregation. Large parts of keyed tables are hash-partitioned
by key, so lookups for a small batch benefit from partition pruning.
"""

import functools
import json
import logging
import re
import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from starkiln.operators.merging import MergeRule
from starkiln.operators.narrowing import filter_by_keys
from starkiln.operators.summaries import empty_table, union_all
from starkiln.session import shuffle_partitions
from starkiln.sources import files
from starkiln.sources.scratch import scratch_path
from starkiln.sources.stores import conform_to_schema

log = logging.getLogger(__name__)

# Tiered compaction: this many parts with the same upsert count are compacted into one. For a stream, both
# the number of folders and the write amplification then grow logarithmically with the number of batches.
PARTS_PER_FOLD = 8

BUCKET_COLUMN = "key_bucket"
PART_NAME_PATTERN = re.compile("[0-9a-f]{32}")


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed to the store since it was opened."""


class Part(NamedTuple):
    """A Parquet folder relative to the root, with its upsert count (0 for a full load) and bucket count."""

    path: str
    upserts: int
    buckets: int = 0


@dataclass(frozen=True)
class Table:
    """A table's manifest entry. Keys are unique within each part, and `rule` merges rows across parts."""

    schema: StructType
    parts: tuple[Part, ...] = ()
    rule: MergeRule | None = None

    def with_parts(self, *parts: Part) -> "Table":
        return replace(self, parts=parts)

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "parts": self.parts,
            "rule": self.rule and asdict(self.rule),
        }

    @classmethod
    def from_json(cls, entry: dict) -> "Table":
        parts = tuple(Part(*part) for part in entry["parts"])
        return cls(
            StructType.fromJson(entry["schema"]),
            parts,
            entry["rule"] and MergeRule(**entry["rule"]),
        )


@dataclass(frozen=True)
class UpsertResult:
    """The incoming and previous rows of an upsert, for propagating changes to downstream tables."""

    scan: Callable[..., DataFrame]
    before: Table
    part: Part

    def incoming(self) -> DataFrame:
        """Read back the upserted rows."""
        return self.scan(self.before.with_parts(self.part))

    def previous(self) -> DataFrame:
        """Return the pre-upsert rows that match the incoming rows on the first key column."""
        rule = self.before.rule
        keys_df = self.incoming().select(rule.key[0])
        return rule.without_deleted(
            rule.apply(
                filter_by_keys(self.scan(self.before, keys_df), keys_df, rule.key[0])
            )
        )

    def changes(self) -> DataFrame:
        """Return the changelog under a latest-wins rule: applied rows (`sign` 1) and the rows they replaced (-1)."""
        rule = self.before.rule
        incoming_df = self.incoming().withColumn("sign", lit(1))
        if not self.before.parts:
            return incoming_df
        combined_df = incoming_df.unionByName(
            self.previous().withColumn("sign", lit(-1))
        )
        recency_then_existing = struct(*rule.newest_by, -col("sign"))
        latest_sign = max_by("sign", recency_then_existing).over(
            Window.partitionBy(*rule.key)
        )
        return (
            combined_df.withColumn("_winner", latest_sign)
            .filter(col("_winner") == 1)
            .drop("_winner")
        )


class VersionedStore:
    """A snapshot of the tables under `root` at one version (the latest by default), plus this instance's changes.

    Each root supports a single writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(files.read_text(spark, self._version_file(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, int] = manifest.get("progress", {})
        self._tables = {
            name: Table.from_json(entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._commit_lock = threading.Lock()
        self._own_folders: dict[str, files.UniqueFolder] = {}

    @classmethod
    def or_scratch(cls, spark: SparkSession, root: str | None) -> "VersionedStore":
        """Return the store at `root`, or a temporary store if no root is given."""
        return cls(spark, root or scratch_path(spark, "tables"))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        table = self._table(name)
        if table.rule is None:
            return conform_to_schema(self._scan(table), schema)
        base, *deltas = table.parts
        if not deltas:
            df = self._scan(table)
        elif base.upserts:
            df = table.rule.apply_to_repeats(self._scan(table))
        else:
            df = table.rule.apply_changes(
                self._scan(table.with_parts(base)),
                self._scan(table.with_parts(*deltas)),
            )
        return conform_to_schema(table.rule.without_deleted(df), schema)

    def read_unmerged(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read the selected parts, including superseded rows. Unlike `read`, this never needs a shuffle."""
        table = self._table(name)
        return self._scan(table.with_parts(*table.parts[parts]))

    def read_matching(
        self, name: str, keys_df: DataFrame, key: str, *, skewed: bool = False
    ) -> DataFrame:
        """Apply `narrowing.filter_by_keys` on the table's first key column and merge only the matching rows."""
        table = self._table(name)
        matched_df = filter_by_keys(
            self._scan(table, keys_df.select(key)), keys_df, key, skewed=skewed
        )
        return (
            table.rule.without_deleted(table.rule.apply(matched_df))
            if table.rule
            else matched_df
        )

    def write(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Overwrite a table. If upserts will follow, pass their first key column as `key` to hash-partition it."""
        self._tables[name] = Table(
            df.schema, (self._write_part(name, df, upserts=0, key=key),)
        )
        return self.read(name)

    def upsert(self, name: str, df: DataFrame, rule: MergeRule) -> UpsertResult:
        """Upsert rows into a table, creating it if needed. The rows must be unique on the merge key.

        Incoming columns are cast to the table's types. New columns are added, and are null in existing rows.
        """
        target = self._tables.get(name, Table(df.schema))
        new_fields = [
            StructField(f.name, f.dataType)
            for f in df.schema
            if f.name not in target.schema.names
        ]
        before = Table(StructType([*target.schema, *new_fields]), target.parts, rule)
        write_schema = StructType(
            [column for column in before.schema if column.name in df.columns]
        )
        part = self._write_part(name, conform_to_schema(df, write_schema), upserts=1)
        self._tables[name] = self._folded(name, before.with_parts(*before.parts, part))
        return UpsertResult(self._scan, before, part)

    def compact(self, name: str) -> None:
        """Rewrite an upserted table as a single full load, so that reads no longer need a merge."""
        if rule := self._table(name).rule:
            self.write(name, self.read(name), rule.key[0])

    def commit(self, progress: Mapping[str, int] | None = None) -> None:
        """Atomically commit all pending changes and the given progress markers as a new version."""
        with self._commit_lock:
            progress = {**self.progress, **(progress or {})}
            manifest = json.dumps(
                {
                    "tables": {name: self._tables[name].to_json() for name in self},
                    "progress": progress,
                }
            )
            try:
                files.create_text_file(
                    self.spark, self._version_file(self.version + 1), manifest
                )
            except FileExistsError as exc:
                raise ConcurrentCommitError(
                    f"{self.root} has moved on from version {self.version}"
                ) from exc
            self.version += 1
            self.progress = progress
            log.info("committed version %d of %s", self.version, self.root)

    def unused_parts(self) -> list[str]:
        """List the parts that this version doesn't reference, for a retention policy to expire. Nothing is deleted.

        This includes orphaned parts from blocked or interrupted loads, even if their table was never committed.
        """
        referenced_paths = {
            part.path for table in self._tables.values() for part in table.parts
        }
        existing_paths = {
            f"{name}/{part}"
            for name in files.list_names(self.spark, self.root)
            for part in filter(
                PART_NAME_PATTERN.fullmatch,
                files.list_names(self.spark, f"{self.root}/{name}"),
            )
        }
        return [
            f"{self.root}/{path}" for path in sorted(existing_paths - referenced_paths)
        ]

    def discard_own_unused_parts(self) -> None:
        """Delete the `unused_parts` written by this instance. Versions that reference them become unreadable."""
        for path in self.unused_parts():
            if folder := self._own_folders.pop(path, None):
                folder.remove()

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _table(self, name: str) -> Table:
        if name not in self._tables:
            raise KeyError(
                f"version {self.version} of {self.root} has no table {name!r}"
            )
        return self._tables[name]

    def _write_part(
        self, name: str, df: DataFrame, upserts: int, key: str | None = None
    ) -> Part:
        folder = files.UniqueFolder(self.spark, f"{self.root}/{name}")
        part = Part(
            f"{name}/{folder.name}",
            upserts,
            shuffle_partitions(self.spark) if key else 0,
        )
        self._own_folders[folder.path] = folder
        writer = df.write
        if key:
            bucketed_df = df.withColumn(BUCKET_COLUMN, _key_bucket(key, part.buckets))
            writer = (
                bucketed_df.repartitionById(part.buckets, BUCKET_COLUMN)
                .sortWithinPartitions(BUCKET_COLUMN, key)
                .write
            )
            writer = writer.partitionBy(BUCKET_COLUMN)
        writer.parquet(folder.path)
        return part

    def _scan(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Scan the table's parts. Given a single-column `keys_df`, prune buckets that none of its keys hash to."""

        def read_parts(*parts: Part) -> DataFrame:
            schema = StructType(
                [*table.schema, StructField(BUCKET_COLUMN, IntegerType())]
            )
            return self.spark.read.schema(schema).parquet(
                *(f"{self.root}/{part.path}" for part in parts)
            )

        @functools.cache
        def get_bucket_ids(num_buckets: int) -> list[int]:
            return [
                bucket
                for (bucket,) in keys_df.select(
                    _key_bucket(keys_df.columns[0], num_buckets)
                )
                .distinct()
                .collect()
            ]

        scans = [
            (
                read_parts(part)
                if keys_df is None
                else read_parts(part).filter(
                    col(BUCKET_COLUMN).isin(get_bucket_ids(part.buckets))
                )
            )
            for part in table.parts
            if part.buckets
        ]
        if unbucketed_parts := [part for part in table.parts if not part.buckets]:
            scans.append(read_parts(*unbucketed_parts))
        return (
            union_all(scans).drop(BUCKET_COLUMN)
            if scans
            else empty_table(self.spark, table.schema)
        )

    def _folded(self, name: str, table: Table) -> Table:
        older_parts = table.parts[:-PARTS_PER_FOLD]
        recent_parts = table.parts[-PARTS_PER_FOLD:]
        if (
            len(recent_parts) < PARTS_PER_FOLD
            or recent_parts[0].upserts != recent_parts[-1].upserts
        ):
            return table
        merged_df = table.rule.apply(self._scan(table.with_parts(*recent_parts)))
        compacted = self._write_part(
            name,
            merged_df,
            upserts=sum(part.upserts for part in recent_parts),
            key=table.rule.key[0],
        )
        return self._folded(name, table.with_parts(*older_parts, compacted))


def _key_bucket(key: str, num_buckets: int) -> Column:
    return pmod(F.hash(key), lit(num_buckets))
