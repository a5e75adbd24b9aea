"""Streaming jobs for extraction, flattening and schema inference."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chainlake.functions.column_types import merge_tags, sql_type
from chainlake.operators import flatten
from chainlake.operators.blocks import has_collections
from chainlake.operators.joins import broadcast_if_small, join_summary
from chainlake.operators.records import explode_events, drop_payloads
from chainlake.operators.schemas import FIELD_KEY
from chainlake.storage.batches import BatchTable
from chainlake.storage.scratch import ScratchDir
from chainlake.streaming.job import AppendJob, StreamJob, UpsertJob
from chainlake.streaming.memory import BatchStateStore

_RECORDED_EVENT_SCHEMA = (
    "block_id string, event_pos int, block_time bigint, tx_id string, event_type string"
)

# Broadcast a batch's transaction IDs up to this limit to avoid shuffling the stored transactions.
_MAX_IDS = 500_000


class FlattenLogs(StreamJob):
    """A stateless job that flattens raw log lines and routes invalid ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.events = BatchTable(
            spark,
            f"{root}/events",
            "event_date date, block_time bigint, block_id string, tx_id string, event_type string, "
            "field_names array<string>, field_values array<string>",
            split_by="event_date",
        )
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", "line string, cell_count int, reason string"
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        parsed_df = flatten.clear_valid_source_text(
            flatten.parse_and_validate_lines(*streams)
        )
        return parsed_df.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self.events.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = {
            "field_names": F.col("entries.name"),
            "field_values": F.col("entries.value"),
        }
        batch_df.persist()
        try:
            self.events.append(
                flatten.filter_nonempty_entries(batch_df).withColumns(columns), batch_id
            )
            self.quarantine.append(flatten.filter_invalid_lines(batch_df), batch_id)
        finally:
            batch_df.unpersist()


class ExtractRecords(AppendJob):
    """Join streams of execution records and transactions, regardless of arrival order.

    State consists of block IDs, transaction signers, and buffered unmatched events. Transactions
    have no event time, so ``lateness`` is measured in processing time: it bounds both how long a
    row waits for a match and the deduplication window.
    """

    schema = f"{_RECORDED_EVENT_SCHEMA}, proposer string, payer string"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        headers: DataFrame,
        lateness: timedelta | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._headers = headers
        self._lateness = lateness
        self._blocks, self._signed, self._waiting = (
            BatchStateStore(spark, f"{root}/{name}", f"{columns}, arrived timestamp")
            for name, columns in (
                ("blocks", "block_id string"),
                ("transactions", "tx_id string, proposer string, payer string"),
                ("waiting", _RECORDED_EVENT_SCHEMA),
            )
        )

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        records, transactions = streams
        valid_df = drop_payloads(records.filter(F.col("error").isNull()))
        union_df = valid_df.unionByName(
            transactions.drop("authorizers"), allowMissingColumns=True
        )
        return union_df.withColumn("arrived", F.current_timestamp())

    def new_rows(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir
    ) -> DataFrame:
        is_recent = self._is_recent(batch_df)
        records = batch_df.filter("block_id IS NOT NULL").drop(
            "tx_id", "proposer", "payer"
        )
        new_blocks = self._blocks.add_unseen(records, batch_id, ["block_id"], is_recent)
        transactions = batch_df.filter("tx_id IS NOT NULL")
        new_signers = self._signed.add_unseen(
            transactions, batch_id, ["tx_id"], is_recent
        )
        signers = self._signed.before(batch_id).filter(is_recent).union(new_signers)
        events = explode_events(
            records.dropDuplicates(["block_id"])
            .join(new_blocks, "block_id", "left_semi")
            .join(self._headers.filter(has_collections()), "block_id", "left_semi")
        )
        tx_ids = records.select(F.explode("events.tx_id").alias("tx_id"))
        join_keys = broadcast_if_small(tx_ids, _MAX_IDS)
        batch_signers = signers.drop("arrived").join(join_keys, "tx_id", "left_semi")
        joined_df = scratch.hold(join_summary(events, batch_signers, ["tx_id"], "left"))
        self._waiting.add(joined_df.filter("proposer IS NULL"), batch_id)
        pending_df = self._waiting.before(batch_id).filter(is_recent)
        pending_df = pending_df.join(new_signers.drop("arrived"), "tx_id")
        return pending_df.union(
            joined_df.filter("proposer IS NOT NULL").select(pending_df.columns)
        )

    def _is_recent(self, batch_df: DataFrame) -> Column:
        if self._lateness is None:
            return F.lit(True)
        (batch_time_us,) = batch_df.agg(F.unix_micros(F.max("arrived"))).first()
        return (
            F.col("arrived")
            >= F.timestamp_micros(F.lit(batch_time_us or 0)) - self._lateness
        )


class SchemaRegistry(UpsertJob):
    """Discover event types and fields, widen field types, and log schema changes to ``changes``.

    The registry table is the only state, so each micro-batch can be reduced to its distinct payload
    shapes before parsing.
    """

    schema = (
        "event_type string, field_name string, sql_type string, row_count bigint, "
        "first_time bigint, last_time bigint, tag string"
    )
    key = FIELD_KEY

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.changes = BatchTable(
            spark,
            f"{root}/changes",
            "batch_id bigint, event_type string, field_name string, old_type string, "
            "sql_type string",
        )

    def updates(self, events: DataFrame) -> DataFrame:
        return events.select("event_type", "block_time", "payload")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        shapes = flatten.aggregate_payload_shapes(batch_df)
        batch_fields = flatten.explode_fields(
            shapes, "event_type", "row_count", "first_time", "last_time"
        )
        merged_df = (
            batch_fields.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                merge_tags().alias("tag"),
                F.sum("row_count").alias("row_count"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.max("sql_type").alias("old_type"),
                F.bool_or(F.col("sql_type").isNull()).alias("in_batch"),
            )
            .filter("in_batch")
            .withColumn("sql_type", sql_type())
        )
        with ScratchDir(self.spark) as scratch:
            fields = scratch.hold(merged_df)
            changes = fields.filter("old_type IS DISTINCT FROM sql_type")
            self.changes.append(
                changes.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            super().apply(fields, batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("tag")
