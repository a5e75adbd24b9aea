"""A date-partitioned raw event archive that supports appends and online compaction."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.dates import utc_date
from chainlake.plans.archive import verify_copy
from chainlake.sources.tables import SCHEMAS
from chainlake.storage import files
from chainlake.storage.frames import list_files, read_folders
from chainlake.storage.scratch import ScratchDir
from chainlake.storage.versioned import VersionedTable

DEFAULT_FILE_BYTES = 256 * 1024 * 1024

_SCHEMA = f"{SCHEMAS['raw_events']}, event_date date"


def _compute_daily_checksums(df: DataFrame) -> DataFrame:
    """Compute each day's row count and an order-independent, duplicate-sensitive checksum."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    return df.groupBy("event_date").agg(
        F.count("*").alias("rows"), checksum.alias("checksum")
    )


class EventArchive:
    """Parquet files under ``<path>/data/segment=<id>/event_date=<day>``, tracked by a manifest.

    Every write creates a new segment and then commits it to the manifest. Readers see the old
    files until the commit, so an interrupted write leaves every day consistent. Replaced folders
    are kept for in-flight readers; :meth:`retired_folders` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._manifest = VersionedTable(
            spark, f"{path}/manifest", "folder string", ("folder",)
        )

    def append(self, events: DataFrame) -> None:
        """Append raw events, partitioned by the UTC date of their block time."""
        new_folders = self._write_segment(events.withColumn("event_date", utc_date()))
        self._manifest.upsert(self._listing(new_folders))

    def read(self) -> DataFrame:
        """Return all stored events with their ``event_date``."""
        return self._read(self._live_folders())

    def data_files(self) -> DataFrame:
        """List each live file's ``event_date``, ``file_name`` and ``length`` without opening it."""
        return self._list_files(self._live_folders())

    def compact(self, target_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact each day's files into files of about ``target_bytes``.

        Whole files are bin-packed by size, so no task gets much more than the target regardless of
        data skew. Days whose file count would not decrease are skipped.
        """
        if target_bytes < 1:
            raise ValueError("target_bytes must be at least 1")
        live_folders = self._live_folders()
        with ScratchDir(self._spark) as scratch:
            file_bins = scratch.hold(
                self._pack(self._list_files(live_folders), target_bytes)
            )
            counts = (
                file_bins.groupBy("event_date")
                .agg(F.count("*"), F.max("bin"))
                .collect()
            )
            bins_by_day = {
                str(day): n_bins for day, n_files, n_bins in counts if n_bins < n_files
            }
            old_folders = [
                folder
                for folder in live_folders
                if folder.rpartition("=")[2] in bins_by_day
            ]
            if not old_folders:
                return
            new_folders = self._rewrite(
                old_folders, file_bins, sum(bins_by_day.values())
            )
        verify_copy(
            _compute_daily_checksums(self._read(old_folders)),
            _compute_daily_checksums(self._read(new_folders)),
            "event_date",
        )
        self._manifest.upsert(
            self._listing(new_folders), removed=self._listing(old_folders)
        )

    def report(self, files_before: DataFrame) -> DataFrame:
        """Return daily statistics, comparing file counts with an earlier :meth:`data_files` result."""
        daily_stats = (
            self.read()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("row_count"),
                F.countDistinct("tx_id").alias("tx_count"),
                F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
            )
        )
        listings = {"files_before": files_before, "files_after": self.data_files()}
        for name, listing in listings.items():
            file_counts = listing.groupBy("event_date").agg(F.count("*").alias(name))
            daily_stats = daily_stats.join(file_counts, "event_date", "left").fillna(
                0, name
            )
        return daily_stats

    def retired_folders(self) -> list[str]:
        """List the data folders that the manifest does not reference."""
        segments = files.list_dir(self._spark, self._data)
        all_folders = {
            folder for segment in segments for folder in self._folders_of(segment)
        }
        return [
            f"{self._data}/{folder}"
            for folder in sorted(all_folders - set(self._live_folders()))
        ]

    @staticmethod
    def _pack(data_files: DataFrame, target_bytes: int) -> DataFrame:
        """Assign each file a ``bin`` by its starting byte offset, numbered from 1 within its day."""
        day_window = Window.partitionBy("event_date")
        offset = F.sum("length").over(
            day_window.orderBy("length", "file_name")
        ) - F.col("length")
        with_slots = data_files.withColumn("slot", F.floor(offset / target_bytes))
        return with_slots.select(
            "event_date",
            "file_name",
            F.dense_rank().over(day_window.orderBy("slot")).alias("bin"),
        )

    def _rewrite(
        self, folders: Sequence[str], file_bins: DataFrame, n_partitions: int
    ) -> list[str]:
        df = self._read(folders)
        # Assign a day's bins to consecutive partitions so that no two share an output file.
        partition_id = F.pmod(
            F.hash("event_date").cast("long") + F.col("bin"), F.lit(n_partitions)
        ).cast("int")
        return self._write_segment(
            df.select("*", "_metadata.file_name")
            .join(file_bins, ["event_date", "file_name"])
            .repartitionById(n_partitions, partition_id)
            .select(*df.columns)
        )

    def _write_segment(self, df: DataFrame) -> list[str]:
        segment = f"segment=s{uuid.uuid4().hex}"
        df.write.partitionBy("event_date").parquet(f"{self._data}/{segment}")
        return self._folders_of(segment)

    def _folders_of(self, segment: str) -> list[str]:
        names = files.list_dir(self._spark, f"{self._data}/{segment}")
        return [f"{segment}/{name}" for name in names if name.startswith("event_date=")]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self._spark, self._data, folders, _SCHEMA)

    def _list_files(self, folders: Sequence[str]) -> DataFrame:
        listing = list_files(self._spark, self._data, folders, "event_date date")
        file_name = F.substring_index("path", "/", -1).alias("file_name")
        return listing.select("event_date", file_name, "length")

    def _live_folders(self) -> list[str]:
        return sorted(row.folder for row in self._manifest.read().collect())

    def _listing(self, folders: Sequence[str]) -> DataFrame:
        listing = pa.table({"folder": pa.array(folders, pa.string())})
        return self._spark.createDataFrame(listing).coalesce(1)
