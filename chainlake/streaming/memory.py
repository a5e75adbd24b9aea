"""Table-backed streaming state, persisted between micro-batches.

Spark's stateful operators use neither map-side aggregation nor adaptive query execution, so a hot
key lands in one task. Aggregating a batch and then joining it to stored state is an ordinary
query, which benefits from both and needs only one state row per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.storage.frames import conform_to_schema, read_folders

# Directories compacted into one at each level, so a long-running stream has few to read.
_MERGE_FACTOR = 16


@dataclass(frozen=True)
class BatchStateStore:
    """Append-only state store, written in batch ID order starting from 0.

    A batch sees only the state of earlier batches, so replaying it is idempotent. Rows are stored
    roughly in arrival order, so Parquet statistics let scans skip data outside a time range.
    """

    spark: SparkSession
    path: str
    schema: str

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows written by all batches before ``batch_id``."""
        return self._read(list(_iter_covering_ranges(batch_id)))

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the batch's state and read it back. Every batch must call this."""
        self._write(df, batch_id, batch_id + 1)
        start, end = next(_iter_covering_ranges(batch_id + 1))
        if start < batch_id:
            ranges = [
                bounds
                for bounds in _iter_covering_ranges(batch_id)
                if bounds[0] >= start
            ]
            self._write(self._read([*ranges, (batch_id, end)]), start, end)
        return self._read([(batch_id, batch_id + 1)])

    def add_unseen(
        self,
        df: DataFrame,
        batch_id: int,
        key: Sequence[str],
        state_filter: Column | None = None,
    ) -> DataFrame:
        """Deduplicate ``df`` by ``key``, then store and return the rows not already in the state.

        If ``state_filter`` is given, only the state rows that match it are checked.
        """
        state = (
            self.before(batch_id)
            if state_filter is None
            else self.before(batch_id).filter(state_filter)
        )
        return self.add(
            df.dropDuplicates(list(key)).join(state, list(key), "left_anti"), batch_id
        )

    def _write(self, df: DataFrame, start: int, end: int) -> None:
        writer = conform_to_schema(df, self.schema).write.mode("overwrite")
        writer.parquet(f"{self.path}/{start}-{end}")

    def _read(self, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        return read_folders(
            self.spark,
            self.path,
            [f"{start}-{end}" for start, end in ranges],
            self.schema,
        )


def _iter_covering_ranges(end: int) -> Iterator[tuple[int, int]]:
    """Yield the fewest stored batch ID ranges that cover ``[0, end)``, latest first."""
    size = 1
    while end:
        while end % (size * _MERGE_FACTOR) == 0:
            size *= _MERGE_FACTOR
        yield end - size, end
        end -= size


def build_time_range_filter(df: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a pushdown predicate for the range of ``column`` in ``df``, widened by ``margin``."""
    lower_bound, upper_bound = df.agg(
        F.min(column) - margin, F.max(column) + margin
    ).first()
    return (
        F.lit(False)
        if lower_bound is None
        else F.col(column).between(lower_bound, upper_bound)
    )


def drop_late_rows(
    df: DataFrame, state: DataFrame, column: str, lateness: timedelta | None
) -> DataFrame:
    """If ``lateness`` is set, drop rows more than that far behind the latest time in ``state``."""
    max_event_time = None if lateness is None else state.agg(F.max(column)).first()[0]
    if max_event_time is None:
        return df
    return df.filter(F.col(column) >= max_event_time - lateness.total_seconds())
