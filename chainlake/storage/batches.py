"""An append-only table with idempotent batch writes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainlake.storage import files
from chainlake.storage.frames import conform_to_schema, read_folders

_PREFIX = "batch="


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned as ``<path>/batch=<batch_id>[/<split_by>=<value>]``.

    Each batch has its own directory, so a retry overwrites any output from the previous attempt.
    A batch is visible to readers only after its completion marker is written.
    """

    spark: SparkSession
    path: str
    schema: str
    split_by: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id`` and mark it complete."""
        writer = conform_to_schema(df, self.schema).write
        if self.split_by:
            writer = writer.partitionBy(self.split_by)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.path}/{_PREFIX}{batch_id}")
        files.write_marker(self.spark, f"{self.path}/_complete/{batch_id}")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has a completion marker."""
        filesystem, marker = files.get_fs_and_path(
            self.spark, f"{self.path}/_complete/{batch_id}"
        )
        return filesystem.exists(marker)

    def batches(self) -> list[int]:
        """Return the IDs of completed batches in ascending order."""
        return sorted(map(int, files.list_dir(self.spark, f"{self.path}/_complete")))

    def read(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Read completed batches where ``since <= batch_id < before``."""
        batch_dirs = [
            f"{_PREFIX}{batch_id}"
            for batch_id in self.batches()
            if since <= batch_id < before
        ]
        return read_folders(self.spark, self.path, batch_dirs, self.schema)
