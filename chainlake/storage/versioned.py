"""A table that commits each write as a new version, so failed writes cannot corrupt it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.storage import files
from chainlake.storage.frames import conform_to_schema, read_folders

_SNAPSHOT = "whole"
_CHANGES = "changes"
_MERGED = "merged"
# Commit markers are paginated to keep directory listings small for long-running streams.
_VERSIONS_PER_PAGE = 500


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of Parquet directories, each a full snapshot or a change set.

    A directory is committed once a marker of the same name appears in ``_commits``; until then
    readers see the previous version. Upserts write only the changed rows, identified by the
    non-null ``key`` columns. Once ``max_changes`` change sets accumulate they are compacted into
    one, or into a new snapshot if their size has reached ``fold_share`` of the current snapshot's.
    Assumes a single writer; a write fails if it detects a concurrent commit.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    max_changes: int = 20
    fold_share: float = 0.25

    def version(self) -> int:
        """Return the latest version number, or -1 if there are no commits."""
        return next((int(name.split("-")[0]) for name in self._commits()), -1)

    def read(self) -> DataFrame:
        """Read the latest version. Later commits do not affect the returned DataFrame."""
        snapshot, changes = self._current_folders()
        base_df = read_folders(self.spark, self.path, snapshot, self.schema)
        if not changes:
            return base_df
        changes_df = self._latest_changes(changes)
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti")
        return (
            changes_df.filter("NOT _removed")
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a full snapshot."""
        self._commit(conform_to_schema(df, self.schema), self.version() + 1, _SNAPSHOT)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``df`` and delete the ``removed`` keys in one commit. Upserts take precedence."""
        version = self.version() + 1 if version is None else version
        changes = conform_to_schema(df, self.schema).withColumn(
            "_removed", F.lit(False)
        )
        if removed is not None:
            deletions = removed.select(*self.key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(deletions, allowMissingColumns=True)
        self._commit(
            changes.withColumn("_version", F.lit(version).cast("long")),
            version,
            _CHANGES,
        )
        if len(self._current_folders()[1]) >= self.max_changes:
            self._fold(version)

    def superseded_folders(self) -> list[str]:
        """Return committed directories the latest version no longer needs, for a retention job."""
        snapshot, changes = self._current_folders()
        return [
            f"{self.path}/{name}"
            for name in self._commits()
            if name not in snapshot + changes
        ]

    def _latest_changes(self, changes: list[str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _removed boolean"
        newest_first = Window.partitionBy(*self.key).orderBy(
            F.desc("_version"), "_removed"
        )
        return (
            read_folders(self.spark, self.path, changes, schema)
            .withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _fold(self, version: int) -> None:
        def get_size_bytes(names: list[str]) -> int:
            return sum(
                files.get_total_bytes(self.spark, f"{self.path}/{name}")
                for name in names
            )

        snapshot, changes = self._current_folders()
        if get_size_bytes(changes) >= self.fold_share * get_size_bytes(snapshot):
            self._commit(self.read(), version, _SNAPSHOT)
        else:
            self._commit(self._latest_changes(changes), version, _MERGED, *snapshot)

    def _commit(
        self, df: DataFrame, version: int, commit_type: str, *base_snapshot: str
    ) -> None:
        # Names sort by version; within a version, a compaction sorts after the changes it includes.
        name = "-".join(
            [f"{version:012d}", commit_type, uuid.uuid4().hex, *base_snapshot]
        )
        latest_commit = next(self._commits(), None)
        df.write.parquet(f"{self.path}/{name}")
        if next(self._commits(), None) != latest_commit:
            raise RuntimeError(f"another job changed {self.path} during this write")
        page = f"{version // _VERSIONS_PER_PAGE:010d}"
        files.write_marker(self.spark, f"{self.path}/_commits/{page}/{name}")

    def _commits(self) -> Iterator[str]:
        """Yield the committed directory names, newest first."""
        for page in reversed(files.list_dir(self.spark, f"{self.path}/_commits")):
            yield from reversed(
                files.list_dir(self.spark, f"{self.path}/_commits/{page}")
            )

    def _current_folders(self) -> tuple[list[str], list[str]]:
        """Return the directory names of the latest snapshot, if any, and subsequent change sets."""
        changes: list[str] = []
        for name in self._commits():
            _, commit_type, _, *base_snapshot = name.split("-", 3)
            if commit_type == _SNAPSHOT:
                return [name], changes
            changes.append(name)
            if commit_type == _MERGED:
                return base_snapshot, changes
        return [], changes
