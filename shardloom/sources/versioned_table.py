"""A Parquet table updated by appending commits, never by modifying files in place.

A commit is a folder of changed rows that becomes visible once its marker file exists. Write cost
therefore scales with the change rather than the table, a failed write leaves the table unchanged,
and a replayed micro-batch is detected by its version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.sources.tables import limit_listing_parallelism

MergeFunction = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A commit covering the changes in versions ``since`` through ``version``.

    It supersedes earlier commits in the partitions listed in ``replaces``.
    """

    version: int
    since: int
    attempt: str
    replaces: frozenset[str] = frozenset()

    @classmethod
    def parse(cls, name: str) -> _Commit:
        version, start_version, attempt = name.split("-")
        return cls(int(version), int(start_version), attempt)

    def __str__(self) -> str:
        return f"{self.version:010d}-{self.since:010d}-{self.attempt}"


def last_write_wins(*key_columns: str) -> MergeFunction:
    """Return a merge function that keeps the most recently committed row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*key_columns, "commit")
        ]
        latest = df.groupBy(*key_columns).agg(
            max_by(struct(*value_columns), "commit").alias("row")
        )
        return latest.select(*key_columns, "row.*")

    return merge


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored in ``folder``.

    ``merge`` reduces the rows of several commits, each already reduced, to the current rows; it
    may order them by the ``commit`` column. Without it, commits are appends. If the schema has a
    ``deleted`` column, rows where it is true are tombstones and are excluded from the table.

    Once there are ``max_commits`` commits, the next one compacts the recent ones to keep reads
    fast. An old commit is compacted only when the combined size of later commits reaches its own.
    Each compaction first runs ``vacuum`` to remove the commits superseded by the previous one.
    This bounds the number of commits in a long-running stream and gives readers until the next
    compaction to finish.
    """

    spark: SparkSession
    folder: Location
    schema: str
    merge: MergeFunction | None = None
    partition_by: tuple[str, ...] = ()
    max_commits: int = 16

    @property
    def version(self) -> int:
        """The version of the latest commit, or -1 if there are no commits."""
        return max((commit.version for commit in self._live_commits()), default=-1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``only`` on all of its columns."""
        commits = self._live_commits()
        df = self._scan(commits)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return _drop_deleted_rows(
            self._merged(df) if len(commits) > 1 else df.drop("commit")
        )

    def changes(self) -> DataFrame:
        """Return the unmerged rows, including tombstones, with their commit's ``version``."""
        version_expr = "bigint(substring_index(commit, '-', 1)) AS version"
        return self._scan(self._live_commits()).selectExpr(
            *self._columns(), version_expr
        )

    def commit(
        self,
        changes: DataFrame,
        version: int | None = None,
        replace: Iterable[int] = (),
    ) -> None:
        """Commit changes as the given or next version. Already committed versions are skipped.

        Partitions whose first partition column has a value in ``replace`` are overwritten.
        """
        commits = self._live_commits()
        next_version = commits[-1].version + 1 if commits else 0
        if version is not None and version < next_version:
            return
        commits_to_compact = self._due_for_absorbing(commits)
        start_version = (
            commits_to_compact[0].since if commits_to_compact else next_version
        )
        replaced_partitions = frozenset(
            f"{self.partition_by[0]}={value}" for value in replace
        )
        commit = _Commit(version or next_version, start_version, uuid.uuid4().hex)
        df = changes.select(self._columns())
        if commits_to_compact:
            self.vacuum()
            new_rows = df.withColumn("commit", lit(str(commit)))
            df = self._merged(
                self._scan(commits_to_compact, replaced_partitions).unionByName(
                    new_rows
                )
            )
            df = (df if start_version else _drop_deleted_rows(df)).hint(
                "rebalance", *self.partition_by
            )
        folder = storage.reserve_location(self._data(commit))
        df.write.parquet(folder, partitionBy=list(self.partition_by) or None)
        replaced_partitions = replaced_partitions.union(
            *(earlier.replaces for earlier in commits_to_compact)
        )
        marker = storage.reserve_location(self._marker(commit))
        storage.write_bytes(marker, " ".join(sorted(replaced_partitions)).encode())

    def add_new(self, df: DataFrame) -> None:
        """Append only rows that are not already in the table, making reruns idempotent."""
        if self.version >= 0:
            if df.isEmpty():
                return
            row_struct = struct(*self._columns())
            existing_rows = self.read().select(row_struct.alias("_known"))
            df = df.join(existing_rows, row_struct == col("_known"), "left_anti")
        self.commit(df)

    def vacuum(self) -> list[str]:
        """Delete unreferenced folders. DataFrames read before the vacuum must be read again.

        Only folders written by this process are deleted. The rest are returned for the table's
        owner to clean up.
        """
        commits = self._live_commits()
        referenced = set(self._folders(commits))
        live_folders = set(map(self._data, commits))
        for marker in {marker.name for marker in self._markers()} - set(
            map(str, commits)
        ):
            storage.delete_if_reserved(self._marker(_Commit.parse(marker)))
        unreferenced = []
        for folder in self._subfolders(self.folder, "commit") - referenced:
            candidates = (
                self._subfolders(folder, self.partition_by[0])
                if folder in live_folders
                else {folder}
            )
            unreferenced += candidates - referenced
        return [
            folder
            for folder in sorted(unreferenced)
            if not storage.delete_if_reserved(folder)
        ]

    def _markers(self) -> list[storage.Entry]:
        entries = storage.list_directory(
            storage.join(self.folder, "_commits"), missing_ok=True
        )
        return [entry for entry in entries if entry.name[0].isdigit()]

    def _live_commits(self) -> list[_Commit]:
        """Return the commits that have not been compacted into a later one, oldest first."""
        live_commits: list[_Commit] = []
        for marker in reversed(self._markers()):
            commit = _Commit.parse(marker.name)
            if not live_commits or commit.version < live_commits[-1].since:
                marker_content = (
                    storage.read_bytes(self._marker(commit)) if marker.n_bytes else b""
                )
                live_commits.append(
                    commit._replace(replaces=frozenset(marker_content.decode().split()))
                )
        return live_commits[::-1]

    def _folders(
        self, commits: list[_Commit], replaced_partitions: frozenset[str] = frozenset()
    ) -> list[str]:
        """Return the data folders of the commits, excluding overwritten partitions."""
        folders = []
        for commit in reversed(commits):
            if replaced_partitions:
                partition_paths = self._subfolders(
                    self._data(commit), self.partition_by[0]
                )
                folders += (
                    path
                    for path in partition_paths
                    if path.rpartition("/")[2] not in replaced_partitions
                )
            else:
                folders.append(self._data(commit))
            replaced_partitions |= commit.replaces
        return sorted(folders)

    @staticmethod
    def _subfolders(folder: Location, column: str) -> set[str]:
        names = (
            entry.name for entry in storage.list_directory(folder, missing_ok=True)
        )
        return {
            storage.join(folder, name)
            for name in names
            if name.startswith(f"{column}=")
        }

    def _due_for_absorbing(self, commits: list[_Commit]) -> list[_Commit]:
        if len(commits) < self.max_commits:
            return []
        sizes = [
            sum(
                file.n_bytes
                for file in storage.list_directory(self._data(commit), recursive=True)
            )
            for commit in commits
        ]
        start = len(commits) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return commits[start:]

    def _data(self, commit: _Commit) -> str:
        return storage.join(self.folder, f"commit={commit}")

    def _marker(self, commit: _Commit) -> str:
        return storage.join(self.folder, "_commits", str(commit))

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _scan(
        self, commits: list[_Commit], replaced_partitions: frozenset[str] = frozenset()
    ) -> DataFrame:
        schema = f"{self.schema}, commit string"
        folders = self._folders(commits, replaced_partitions)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", storage.qualify(self.folder)
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*folders)

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self.merge(df) if self.merge else df).select(self._columns())


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter("NOT deleted") if "deleted" in df.columns else df
