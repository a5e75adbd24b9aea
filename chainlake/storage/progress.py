"""Durable progress tracking for resuming interrupted jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from chainlake.storage import files

# Jobs track progress per run ID. This default is used until dates need to be reprocessed.
FIRST_RUN = "first"


@dataclass(frozen=True)
class ProgressTracker:
    """Track progress with an empty marker file per step and work unit (e.g. date, block height)."""

    spark: SparkSession
    path: str

    def finished(self, step: str) -> list[str]:
        """Return the work units marked complete for ``step``."""
        return files.list_dir(self.spark, f"{self.path}/{step}")

    def unfinished(self, step: str, days: Sequence[date]) -> list[date]:
        """Return the dates in ``days`` that ``step`` has not completed."""
        finished = set(self.finished(step))
        return [day for day in days if str(day) not in finished]

    def record(self, step: str, units: Iterable[date | int | str]) -> None:
        """Mark ``units`` complete for ``step``. Call only after their output is fully written."""
        for unit in units:
            files.write_marker(self.spark, f"{self.path}/{step}/{unit}")
