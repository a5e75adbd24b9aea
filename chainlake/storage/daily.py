"""Date-partitioned datasets that are overwritten in whole partitions."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.names import HASHED_KEY_MARKER, folder_key
from chainlake.operators.joins import join_summary
from chainlake.session import overridden
from chainlake.storage import files
from chainlake.storage.frames import conform_to_schema, list_files, read_folders

# Each file has a fixed creation cost, so keep write parallelism high even for small data volumes.
_WRITE_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}

# Internal directories next to the date partitions. Spark readers skip underscore-prefixed names.
_WRITING = "_writing-"
_COMPLETE = "_complete-"
_REPLACED = "_replaced"
_NAMES = "_names"

_BYTE_ORDER_MARK = "\ufeff"


def collect_distinct_dates(df: DataFrame, column: str = "file_date") -> list[date]:
    """Return a column's distinct dates, sorted. Dates are low-cardinality, so safe to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


@dataclass(frozen=True)
class DailyTable:
    """A Parquet or text table stored under ``<path>/<day_column>=<date>[/<split_by>=<key>]``.

    ``schema`` includes the partition columns. A text table has one additional column, ``line``.
    The line separator is LF only, so carriage returns in the data are preserved. A subpartition's
    key is the column value, or its hash if the value is not a valid directory name; a lookup table
    restores the original values on read.

    With ``rebalance``, rows are shuffled by the partition columns before writing, so Spark
    coalesces small partitions and splits skewed ones. Disable it if the input is already
    clustered by date.

    ``compression`` sets the codec for new files. Existing files stay readable regardless of codec.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    day_column: str = "file_date"
    split_by: str | None = None
    rebalance: bool = True
    compression: str | None = None

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        names = (name for names in self._locations().values() for name in names)
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in names)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all) without listing files in the others."""
        return self._open(
            days, partial(read_folders, file_format=self.file_format), self.schema
        )

    def data_files(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return each file's ``path``, ``length`` and partition columns without opening it."""
        columns = f"{self.day_column} date" + (
            f", {self.split_by} string" if self.split_by else ""
        )
        return self._open(days, list_files, columns)

    def folder_keys(self, day: date) -> list[str]:
        """Return the ``split_by`` subpartition keys for one date."""
        return [name.partition("=")[2] for name in self._children(day) if "=" in name]

    def edition(self, day: date) -> str:
        """Return a fingerprint that changes on each rewrite of ``day`` if ``split_by`` is unset."""
        return hashlib.sha256("/".join(self._children(day)).encode()).hexdigest()[:16]

    def replace(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite the partitions for ``days`` (default: the dates in ``df``) with ``df``.

        Other partitions are unchanged. Data is written once to a staging directory, which readers
        ignore until a single rename commits it. Its partitions are then moved into place. Each
        partition is replaced atomically even if the job fails; the next write finishes the move.
        """
        self._move_in_complete()
        df = conform_to_schema(df, self.schema)
        if days is not None:
            df = df.filter(F.col(self.day_column).isin(list(days)))
        write_id = uuid.uuid4().hex
        staging = f"{self.path}/{_WRITING}{write_id}"
        self._write(df, staging)
        if self.split_by and files.has_glob_match(
            self.spark, staging, f"*/*={HASHED_KEY_MARKER}*"
        ):
            values_df = df.select(self.split_by).distinct()
            lookup_df = values_df.filter(
                folder_key(self.split_by) != F.col(self.split_by)
            )
            lookup_df.write.parquet(f"{self.path}/{_NAMES}/{write_id}")
        for existing_partition in self._locations(days or [])[self.path]:
            files.make_dirs(self.spark, f"{staging}/{existing_partition}")
        files.move(self.spark, staging, f"{self.path}/{_COMPLETE}{write_id}")
        self._move_in_complete()

    def replaced_folders(self) -> list[str]:
        """Return the archive directories of overwritten partitions, for a retention job."""
        archive_dir = f"{self.path}/{_REPLACED}"
        return [
            f"{archive_dir}/{name}" for name in files.list_dir(self.spark, archive_dir)
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        partition_cols = [self.day_column]
        if self.split_by:
            partition_cols.append(self.split_by)
            df = df.withColumn(self.split_by, folder_key(self.split_by))
        if self.rebalance:
            self._save(df.hint("rebalance", *partition_cols), path, *partition_cols)
        elif self.file_format == "text" and not self.split_by:
            self._save_verbatim(df, path)
        else:
            self._save(df, path, *partition_cols)

    def _save(self, df: DataFrame, path: str, *partition_cols: str) -> None:
        writer = (
            df.write.format(self.file_format)
            .mode("append")
            .partitionBy(*partition_cols)
        )
        if self.file_format == "text":
            writer = writer.options(lineSep="\n", maxRecordsPerFile=0)
        if self.compression:
            writer = writer.options(compression=self.compression)
        with overridden(self.spark, _WRITE_PARALLELISM_CONF):
            writer.options(**files.NO_SUCCESS_FILE_OPTIONS).save(path)

    def _save_verbatim(self, df: DataFrame, path: str) -> None:
        """Write text, preserving byte-order marks (BOMs). Readers strip a file's leading BOM, so
        the rare lines that start with one go to separate files that begin with an extra BOM.
        """
        day = F.col(self.day_column)
        line = F.col("line")
        observation = Observation()
        has_bom = F.coalesce(line.startswith(_BYTE_ORDER_MARK), F.lit(False))
        observed_df = df.observe(
            observation, F.collect_set(F.when(has_bom, day.cast("string")))
        )
        self._save(observed_df.filter(~has_bom), path, self.day_column)
        (bom_days,) = observation.get.values()
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        for bom_day in map(date.fromisoformat, bom_days):
            escaped_line = F.concat(
                F.when(is_first_row, _BYTE_ORDER_MARK).otherwise(""), line
            )
            bom_df = df.filter(has_bom & (day == bom_day)).select(escaped_line)
            self._save(bom_df, f"{path}/{self._folder(bom_day)}")

    def _move_in_complete(self) -> None:
        """Move committed partitions into place and archive the ones they replace."""
        entries = files.list_dir(self.spark, self.path)
        for commit in (name for name in entries if name.startswith(_COMPLETE)):
            archive_dir = f"{self.path}/{_REPLACED}/{commit.removeprefix(_COMPLETE)}"
            for name in self._dated(
                files.list_dir(self.spark, f"{self.path}/{commit}")
            ):
                if name in entries:
                    files.move(
                        self.spark, f"{self.path}/{name}", f"{archive_dir}/{name}"
                    )
                files.move(
                    self.spark, f"{self.path}/{commit}/{name}", f"{self.path}/{name}"
                )
            files.move(self.spark, f"{self.path}/{commit}", f"{archive_dir}/_done")

    def _open(
        self, days: Sequence[date] | None, reader: Callable[..., DataFrame], schema: str
    ) -> DataFrame:
        dfs = (
            reader(self.spark, *location, schema)
            for location in self._locations(days).items()
        )
        df = reduce(DataFrame.union, dfs)
        root = f"{self.path}/{_NAMES}"
        lookup_dirs = files.list_dir(self.spark, root) if self.split_by else []
        if not lookup_dirs:
            return df
        names = read_folders(
            self.spark, root, lookup_dirs, f"{self.split_by} string"
        ).distinct()
        lookup = names.select(folder_key(self.split_by), self.split_by).toDF(
            self.split_by, "_name"
        )
        joined_df = join_summary(df, lookup, [self.split_by], "left")
        original_value = F.coalesce("_name", self.split_by)
        return joined_df.withColumn(self.split_by, original_value).select(df.columns)

    def _locations(self, days: Sequence[date] | None = None) -> dict[str, list[str]]:
        """Group partitions by parent directory: the table root or a commit not yet moved there."""
        entries = files.list_dir(self.spark, self.path)
        commits = (
            f"{self.path}/{name}" for name in entries if name.startswith(_COMPLETE)
        )
        pending = {
            path: self._dated(files.list_dir(self.spark, path), days)
            for path in commits
        }
        in_place = set(self._dated(entries, days)).difference(*pending.values())
        return {self.path: sorted(in_place), **pending}

    def _children(self, day: date) -> list[str]:
        for parent, names in self._locations([day]).items():
            if names:
                return files.list_dir(self.spark, f"{parent}/{names[0]}")
        return []

    def _dated(
        self, names: Sequence[str], days: Sequence[date] | None = None
    ) -> list[str]:
        if days is not None:
            return sorted(set(names) & {self._folder(day) for day in days})
        return [name for name in names if name.startswith(f"{self.day_column}=")]

    def _folder(self, day: date) -> str:
        return f"{self.day_column}={day.isoformat()}"
