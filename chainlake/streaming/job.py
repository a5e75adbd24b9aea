"""Base classes for streaming jobs with a root directory, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chainlake.session import overridden, runs_on_one_machine, get_unset_defaults
from chainlake.storage.batches import BatchTable
from chainlake.storage.scratch import ScratchDir
from chainlake.storage.versioned import VersionedTable

# There is no watermark by default, so state on a cluster must be able to grow beyond the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_event_time(
    df: DataFrame, name: str, event_time: Column, lateness: timedelta | None
) -> DataFrame:
    """Add an event-time column and, if ``lateness`` is set, a watermark with that delay."""
    timestamped_df = df.withColumn(name, event_time)
    if lateness is None:
        return timestamped_df
    return timestamped_df.withWatermark(name, f"{lateness.total_seconds():f} seconds")


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under ``root``.

    Restarting a job with the same root resumes it from the checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on ``streams``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        state_conf = (
            {}
            if runs_on_one_machine(self.spark)
            else get_unset_defaults(self.spark, ROCKSDB_STATE_CONF)
        )
        with overridden(self.spark, state_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""


class AppendJob(StreamJob):
    """A job with append-only output. Reprocessing a micro-batch is idempotent."""

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = BatchTable(spark, f"{root}/table", self.schema)

    @abstractmethod
    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Build the stateless streaming query."""

    @abstractmethod
    def new_rows(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir
    ) -> DataFrame:
        """Return the rows to append for one materialized micro-batch."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self.arrivals(*streams).writeStream.foreachBatch(self._append_once)

    def read(self) -> DataFrame:
        return self.table.read()

    def _append_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has(batch_id):
            with ScratchDir(self.spark) as scratch:
                output_df = self.new_rows(scratch.hold(batch_df), batch_id, scratch)
                self.table.append(output_df, batch_id)


class UpsertJob(StreamJob):
    """A job that upserts into a keyed table. Each micro-batch writes only the changed rows."""

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = VersionedTable(spark, f"{root}/table", self.schema, self.key)

    @abstractmethod
    def updates(self, events: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in update output mode."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch as table version ``batch_id``. This must be its last write."""
        self.table.upsert(batch_df, version=batch_id)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.updates(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            self.apply(batch_df, batch_id)
        else:
            # This batch is already committed, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
