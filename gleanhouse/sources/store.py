"""Parquet table storage with atomic multi-table commits.

A queue and its master table must stay consistent, and updating a few rows must not rewrite a
large table. A commit therefore writes only new or changed rows, one new folder per change, and
then publishes a small JSON manifest listing every table's folders. A job that fails before
publishing leaves the tables unchanged. Files are never overwritten or deleted.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from functools import reduce
from typing import Any, Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.operators.dedup import last_per_key
from gleanhouse.schemas import Table
from gleanhouse.session import map_concurrently
from gleanhouse.sources.filesystem import Folder
from gleanhouse.sources.parquet import file_name

# Number of similarly sized changes that triggers a merge. Only ``compact`` rewrites the full table.
MERGE_FOLDERS = 8


class Change(NamedTuple):
    mode: Literal["append", "upsert", "replace"]
    table: Table
    rows: DataFrame
    folder: str | None = None


def append(table: Table, rows: DataFrame) -> Change:
    """Build a change that appends rows with new keys. Missing columns get the table's defaults."""
    return Change("append", table, rows)


def upsert(table: Table, rows: DataFrame) -> Change:
    """Build a change that updates or inserts by key. Expects complete rows, one per key."""
    return Change("upsert", table, rows)


def replace(table: Table, rows: DataFrame) -> Change:
    """Build a change that overwrites the entire table with ``rows``."""
    return Change("replace", table, rows)


class _Part(NamedTuple):
    """A manifest entry for one data folder. Empty ``partitions`` means it may contain any."""

    mode: str
    folder: str
    size: int = 0
    partitions: Sequence[str] = ()

    def touches(self, partitions: Collection[str]) -> bool:
        return not (
            partitions
            and self.partitions
            and set(partitions).isdisjoint(self.partitions)
        )


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. No changes were applied, so it is safe to retry."""


class TableStore:
    """A snapshot of the tables at a location, taken on opening and advanced by its own commits.

    A table with no commits is read from the read-only ``inputs`` folder. If it is missing there
    too, it is treated as empty.
    """

    def __init__(self, spark: SparkSession, location: str, inputs: str | None = None):
        if inputs and not Folder(spark, inputs).exists():
            raise FileNotFoundError(f"There is no input folder {inputs}")
        self.spark = spark
        self.location = location
        self.inputs = inputs
        self._commits = Folder(spark, f"{location}/_commits")
        self._state = {"version": 0, "tables": {}, "progress": {}}
        if version := self._newest_version():
            self._state = json.loads(self._commits.read_text(_commit_name(version)))

    def reopen(self) -> "TableStore":
        """Return a fresh snapshot of the store, including commits made by other jobs."""
        return TableStore(self.spark, self.location, self.inputs)

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata that jobs commit with their changes so they can resume after a restart."""
        return self._state["progress"]

    def note(self, key: str, value: Any) -> None:
        """Set a ``progress`` entry to be published with the next commit."""
        self._state = {**self._state, "progress": {**self.progress, key: value}}

    def read(self, table: Table, partitions: Collection[str] = ()) -> DataFrame:
        """Read a table. Pass ``column=value`` partitions to prune folders that have none of them."""
        parts = [part for part in self._parts(table) if part.touches(partitions)]
        base_folders = [part.folder for part in parts if part.mode != "upsert"]
        upsert_folders = [part.folder for part in parts if part.mode == "upsert"]
        base_df = self._scan(table, *base_folders)
        if not upsert_folders:
            return base_df
        unchanged_df = base_df.join(
            self._scan(table, *upsert_folders), list(table.key), "left_anti"
        )
        return unchanged_df.select(*table.columns).union(
            self._newest(table, *upsert_folders)
        )

    def prepare(self, change: Change) -> Change:
        """Stage a change without publishing it, so other changes in the same commit can read it."""
        if change.folder:
            return change
        table = change.table
        folder_name = (
            f"{self._state['version'] + 1:012}-{change.mode}-{uuid4().hex[:12]}"
        )
        folder = Folder(
            self.spark, f"{self.location}/{table.name}/{folder_name}"
        ).location
        df = table.conform(change.rows)
        if table.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.orderBy(*map(F.expr, table.sort_by))
        df.write.partitionBy(*table.partition_by).parquet(folder)
        return change._replace(rows=self._scan(table, folder), folder=folder)

    def after(self, *staged_changes: Change) -> "TableStore":
        """Return a snapshot with the staged changes applied, without committing them."""
        snapshot = copy(self)
        for mode, table, _, location in staged_changes:
            folder = Folder(self.spark, location)
            partitions = folder.partitions() if table.partition_by else []
            parts = [] if mode == "replace" else snapshot._parts(table)
            if partitions or not table.partition_by:
                mode = mode if parts else "replace"
                parts.append(_Part(mode, location, folder.size(), partitions))
            snapshot._set_parts(table, parts)
        return snapshot

    def commit(
        self,
        *changes: Change | Callable[[], Change],
        progress: Mapping[str, Any] | None = None,
    ) -> list[DataFrame]:
        """Write the changes concurrently, commit them atomically and return the written rows.

        If building a change runs Spark jobs, pass it as a callable to avoid blocking the others.
        """

        def stage_change(change: Change | Callable[[], Change]) -> Change:
            return self.prepare(change() if callable(change) else change)

        staged_changes = map_concurrently(self.spark, stage_change, changes)
        snapshot = self.after(*staged_changes)
        for change in staged_changes:
            snapshot._merge_up_to(change)
        merged_progress = {**self.progress, **(progress or {})}
        state = {
            **snapshot._state,
            "version": self._state["version"] + 1,
            "progress": merged_progress,
        }
        if not self._commits.publish_text(
            _commit_name(state["version"]), json.dumps(state)
        ):
            raise ConcurrentCommitError(
                f"{self.location} changed while this job was running"
            )
        self._state = state
        return [change.rows for change in staged_changes]

    def compact(self, table: Table) -> DataFrame:
        """Rewrite a table as a single Parquet folder that can be read without a join."""
        return self.commit(replace(table, self.read(table)))[0]

    def _parts(self, table: Table) -> list[_Part]:
        if table.name in self._state["tables"]:
            return [_Part(*part) for part in self._state["tables"][table.name]]
        if self.inputs:
            input_folder = Folder(self.spark, self.inputs)
            if input_folder.has(file_name(table)):
                return [_Part("replace", f"{input_folder.location}/{file_name(table)}")]
        return []

    def _set_parts(self, table: Table, parts: list[_Part]) -> None:
        self._state = {
            **self._state,
            "tables": {**self._state["tables"], table.name: parts},
        }

    def _merge_up_to(self, change: Change) -> None:
        """Compact a change with the most recent parts that have the same mode and partitions.

        Compaction is size-tiered: an older folder is included only if the result is several times
        its size, so the number of rewrites per row is logarithmic in the table size.
        """
        mode, table, _, location = change
        parts = self._parts(table)
        same_mode_parts = [part for part in parts if part.mode == mode]
        if (
            not same_mode_parts
            or (latest_part := same_mode_parts[-1]).folder != location
        ):
            return
        candidates = [
            part for part in same_mode_parts if part.touches(latest_part.partitions)
        ]
        while len(candidates) >= MERGE_FOLDERS:
            max_size = 2 * sum(part.size for part in candidates) / MERGE_FOLDERS
            if all(
                part.size <= max_size and part.partitions == latest_part.partitions
                for part in candidates[:-1]
            ):
                read_folders = self._newest if mode == "upsert" else self._scan
                merged_df = read_folders(table, *(part.folder for part in candidates))
                folder = self.prepare(Change(mode, table, merged_df)).folder
                merged_part = latest_part._replace(
                    folder=folder, size=Folder(self.spark, folder).size()
                )
                self._set_parts(
                    table,
                    [*(part for part in parts if part not in candidates), merged_part],
                )
                return
            del candidates[0]

    def _scan(self, table: Table, *folders: str) -> DataFrame:
        # Spark's partition discovery supports only one root folder per read.
        groups = [[folder] for folder in folders] if table.partition_by else [folders]
        dfs = [
            self.spark.read.schema(table.schema).parquet(*group)
            for group in groups
            if group
        ]
        return reduce(DataFrame.union, dfs or [table.rows(self.spark)])

    def _newest(self, table: Table, *folders: str) -> DataFrame:
        if len(folders) == 1:
            return self._scan(table, *folders)
        versioned_dfs = (
            self._scan(table, folder).withColumn("_commit", F.lit(commit_index))
            for commit_index, folder in enumerate(folders)
        )
        latest_df = last_per_key(
            reduce(DataFrame.union, versioned_dfs), table.key, ["_commit"]
        )
        return latest_df.drop("_commit")

    def _newest_version(self) -> int:
        """Find the latest commit by exponential search, relying on contiguous version numbers."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_name(version: int) -> str:
    return f"{version:012}.json"
