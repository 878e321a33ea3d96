"""Versioned tables with upsert support, backed by plain Parquet folders."""

import re
from collections.abc import Sequence
from posixpath import join
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from stargauge.sources.folders import (
    get_folder_size,
    is_write_complete,
    list_entry_names,
    mark_write_complete,
)
from stargauge.sources.scratch import Scratch
from stargauge.sources.tables import create_small_dataframe

# Matches the version, commit type, first version covered by a compacted delta, and a random suffix.
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(snapshot|delta)(?:-(\d+))?-[0-9a-f]+")
# Compact an older commit only when newer commits total at least this fraction of its size.
_COMPACTION_THRESHOLD = 0.5


class _Commit(NamedTuple):
    version: int
    folder: str
    first_version: int


class VersionedTable:
    """A merge-on-read table stored as a full snapshot followed by deltas, one folder per commit.

    Commits are atomic: a folder becomes visible only once its write completes, so an interrupted
    writer leaves the previous version intact and readers never see a partial update. The amortized
    cost of an update is its row count times the logarithm of the table size, due to compaction.
    Nothing is overwritten or deleted. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_deltas: int = 32,
        precedence: Sequence[str] = (),
    ):
        """``key`` lists the non-null primary key columns; without it, deltas only append rows.

        For each key, the row with the greatest ``precedence`` values is retained, or the last one
        written if ``precedence`` is empty. After ``max_deltas`` deltas, the next upsert compacts
        the newest deltas into one. It writes a new snapshot only once the deltas reach
        ``_COMPACTION_THRESHOLD`` times the size of the current snapshot.
        """
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._max_deltas = max_deltas
        self._precedence = list(precedence)
        self._schema = StructType.fromDDL(schema)

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        live_commits = self._live_commits()
        return live_commits[-1].version if live_commits else 0

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        live_commits = self._live_commits()
        return (
            self._read(live_commits)
            if live_commits
            else create_small_dataframe(self._spark, [], self._schema.toDDL())
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents by committing ``df`` as a new snapshot."""
        self._write(df, self.version + 1, "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must contain at most one row per key."""
        live_commits = self._live_commits()
        if not live_commits:
            self._write(df, 1, "snapshot")
        elif len(live_commits) <= self._max_deltas:
            self._write(df, live_commits[-1].version + 1, "delta")
        else:
            to_compact = self._worth_folding(live_commits)
            commit_type = (
                "snapshot"
                if to_compact == live_commits
                else f"delta-{to_compact[0].first_version}"
            )
            # The merge reads the new rows twice, so materialize them: a streaming micro-batch
            # must be evaluated only once.
            with Scratch(self._spark) as scratch:
                merged_df = self._overlay(
                    self._read(to_compact), scratch.keep(df.to(self._schema))
                )
                self._write(merged_df, live_commits[-1].version + 1, commit_type)

    def superseded_folders(self) -> list[str]:
        """Return folders superseded by later commits, safe to delete once no reader uses them."""
        live_folders = [commit.folder for commit in self._live_commits()]
        names = filter(
            _COMMIT_FOLDER_PATTERN.fullmatch, list_entry_names(self._spark, self._path)
        )
        folders = (join(self._path, name) for name in names)
        return [
            folder
            for folder in folders
            if live_folders and folder < live_folders[-1] and folder not in live_folders
        ]

    def _live_commits(self) -> list[_Commit]:
        """Return the latest committed snapshot and the active deltas after it, oldest first."""
        commits = []
        names = reversed(list_entry_names(self._spark, self._path))
        for match in filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, names)):
            version = int(match[1])
            folder = join(self._path, match[0])
            is_compacted = commits and version >= commits[-1].first_version
            if not is_compacted and is_write_complete(self._spark, folder):
                commits.append(_Commit(version, folder, int(match[3] or version)))
                if match[2] == "snapshot":
                    break
        return commits[::-1]

    def _worth_folding(self, live_commits: list[_Commit]) -> list[_Commit]:
        """Select commits to compact: the oldest that meets the threshold and all later ones."""
        sizes = [get_folder_size(self._spark, commit.folder) for commit in live_commits]
        for index, size in enumerate(sizes):
            if sum(sizes[index + 1 :]) >= _COMPACTION_THRESHOLD * size:
                return live_commits[index:]
        return live_commits[-1:]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        base_df = self._spark.read.schema(self._schema).parquet(commits[0].folder)
        delta_folders = [commit.folder for commit in commits[1:]]
        if not delta_folders:
            return base_df
        deltas_df = self._spark.read.schema(self._schema).parquet(*delta_folders)
        if self._key and len(delta_folders) > 1:
            # Folder names start with the zero-padded version, so the greatest path is the newest.
            deltas_df = self._winners(
                deltas_df, self._precedence or ["_metadata.file_path"]
            )
        return self._overlay(base_df, deltas_df)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if not self._key:
            return base_df.unionByName(updates_df)
        unchanged_df = base_df.join(updates_df, self._key, "left_anti").select(
            base_df.columns
        )
        if self._precedence:
            matched_df = base_df.join(updates_df, self._key, "left_semi")
            updates_df = self._winners(
                updates_df.unionByName(matched_df), self._precedence
            )
        return unchanged_df.unionByName(updates_df)

    def _winners(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        latest_row = max_by(struct(*self._schema.names), struct(*order_by))
        return df.groupBy(self._key).agg(latest_row.alias("_row")).select("_row.*")

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        folder = join(self._path, f"{version:010d}-{commit_type}-{uuid4().hex[:8]}")
        df.to(self._schema).write.parquet(folder)
        mark_write_complete(self._spark, folder)
